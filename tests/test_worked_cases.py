"""Worked cases for the traps of the analysis: each expected value is derived by hand."""

from __future__ import annotations

import math
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from swingtake.functions import base_out_state, count_slot, grid_cell, round_hundredths, swing_flag
from swingtake.operators import cleaning, decisions, reports
from swingtake.operators.run_values import next_state_delta
from swingtake.plans import pitch_jobs
from tests.rows import pitch_rows


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_order_bounds_impute_dedup(spark):
    rows = [
        dict(src_order=1, pitch_number=1, release_speed=60.0, release_spin_rate=1500.0,
             release_extension=6.0, plate_x=-2.5, plate_z=0.0),
        dict(src_order=2, pitch_number=2, release_speed=110.0, release_spin_rate=4000.0,
             release_extension=7.0, plate_x=2.5, plate_z=6.5),
        dict(src_order=3, pitch_number=3, release_extension=None),
        dict(src_order=4, pitch_number=1, release_extension=8.0),
        dict(src_order=5, pitch_number=4, release_speed=59.9, release_extension=5.0),
        dict(src_order=6, pitch_number=5, release_spin_rate=None, release_extension=5.0),
        dict(src_order=7, pitch_number=6, pitch_type=None, release_extension=6.0),
        dict(src_order=8, pitch_number=7, pitch_type="SL", release_speed=85.0,
             release_spin_rate=2400.0, release_extension=None),
        dict(src_order=9, pitch_number=4, release_extension=None),
    ]
    out = _by(cleaning.clean_pitches(pitch_rows(spark, rows)), "src_order")
    assert sorted(out) == [1, 2, 3, 7, 8, 9]
    # Row 4 is a duplicate but still counts in the median (6, 7, 8 -> 7).
    assert out[3]["release_extension"] == 7.0
    assert out[9]["release_extension"] == 7.0
    assert out[8]["release_extension"] is None
    for c in ("release_speed", "release_spin_rate", "release_extension", "plate_x", "plate_z"):
        assert out[7][c] is None


def test_median_ignores_nan_and_takes_middle_mean(spark):
    rows = [dict(release_extension=v, pitch_number=i + 1)
            for i, v in enumerate([1.0, 2.0, float("nan"), 10.0, 4.0, None])]
    out = cleaning.group_median_impute(pitch_rows(spark, rows))
    filled = sorted(r["release_extension"] for r in out.collect())
    assert filled == [1.0, 2.0, 3.0, 3.0, 4.0, 10.0]


def test_first_delivered_keeps_smallest_src_order(spark):
    rows = [dict(src_order=5, description="foul"), dict(src_order=2, description="ball"),
            dict(src_order=9, pitch_number=2)]
    out = _by(cleaning.first_delivered(pitch_rows(spark, rows)), "pitch_number")
    assert out[1]["src_order"] == 2 and out[1]["description"] == "ball"
    assert out[2]["src_order"] == 9


def _kept_table(spark, spec, min_obs):
    """Rows of (bucket plate_x, is swing, run value) into kept rows with delta_re."""
    rows = []
    for i, (x, swing, value) in enumerate(spec):
        rows.append(dict(pitch_number=i + 1, plate_x=x, delta_run_exp=value,
                         description="foul" if swing else "ball"))
    valued = pitch_rows(spark, rows).withColumn("delta_re", F.col("delta_run_exp"))
    return decisions.kept_rows(valued)


def test_bucket_values_fallback_and_regret(spark):
    a, b, c = 0.0, 0.45, 0.9  # three separate grid cells
    spec = [(a, True, 0.25), (a, True, 0.75), (a, False, 0.0), (a, False, 0.25),
            (b, True, -0.5), (b, True, -0.5),
            (c, True, 1.0), (c, True, None), (c, False, 0.5)]
    kept = _kept_table(spark, spec, 2)
    buckets = decisions.bucket_expected_values(kept, 2).checkpoint()
    fb = decisions.sparse_bucket_fallback(buckets).first()
    # Swing fallback weighs buckets by all their rows: (4 * 0.5 + 2 * -0.5) / 6.
    assert fb["fallback_swing"] == pytest.approx(1 / 6)
    assert fb["fallback_take"] == pytest.approx(0.125)
    evs = decisions.pitch_expected_values(kept, buckets)
    regret = decisions.decision_regret_columns(evs).select("plate_x", "is_swing", "decision_delta")
    got = {(r["plate_x"], r["is_swing"]): r["decision_delta"] for r in regret.collect()}
    assert got[(a, 1)] == pytest.approx(0.0)
    assert got[(a, 0)] == pytest.approx(-0.375)
    assert got[(b, 1)] == pytest.approx(-0.625)
    assert got[(c, 1)] == pytest.approx(0.0)
    assert got[(c, 0)] == pytest.approx(-1 / 24)


def test_no_qualifying_bucket_gives_null_regret(spark):
    spec = [(0.0, True, 0.25), (0.0, True, 0.75), (0.0, False, 0.0), (0.0, False, 0.25)]
    kept = _kept_table(spark, spec, 3)
    buckets = decisions.bucket_expected_values(kept, 3).checkpoint()
    regret = decisions.decision_regret_columns(decisions.pitch_expected_values(kept, buckets))
    assert all(r["decision_delta"] is None for r in regret.collect())


def _report_rows(spark):
    spec = {1: [(0, 0, -0.01), (0, 2, -0.03)], 2: [(0, 0, -0.04), (1, 0, -0.06)],
            3: [(0, 0, -0.02), (0, 2, -0.02)], 4: [(0, 0, -0.10)], 5: [(0, 0, -0.03), (0, 2, -0.05)]}
    rows, order = [], 0
    for batter, pitches in spec.items():
        for balls, strikes, delta in pitches:
            order += 1
            rows.append((order, batter, balls, strikes, delta))
    features = spark.createDataFrame(
        rows, "src_order long, batter long, balls int, strikes int, decision_delta double")
    # Names are made up for the test; batter 3 has none.
    players = spark.createDataFrame(
        [(1, "ann", "lee"), (2, "bo", "park"), (3, None, "x"), (4, "cy", "diaz"), (5, "di", "fox")],
        "key_mlbam long, name_first string, name_last string")
    return features, players


def test_leaderboard_centring_and_boards(spark):
    features, players = _report_rows(spark)
    scored = reports.with_scores(features)
    assert scored.first()["league_mean"] == pytest.approx(-4.0)
    boards = reports.leaderboard(scored, players, min_pitches=2, top_n=2).collect()
    top = [r["batter"] for r in sorted(boards, key=lambda r: r["rank"]) if r["board"] == "top"]
    bottom = [r["batter"] for r in sorted(boards, key=lambda r: r["rank"]) if r["board"] == "bottom"]
    assert top == [1, 5] and bottom == [5, 2]
    means = {r["batter"]: r["decision_adv_per100"] for r in boards}
    assert means[1] == pytest.approx(2.0) and means[2] == pytest.approx(-1.0)


def test_batter_vs_league_by_name(spark):
    features, players = _report_rows(spark)
    named = reports.attach_names(features, players)
    batter = reports.resolve_batter(named, "Ann LEE")
    assert batter == 1
    scored = features.withColumn("pred", F.col("decision_delta") * 100)
    rows = reports.batter_vs_league(scored, batter).collect()
    assert [(r["count_label"], r["slot"], r["diff"]) for r in rows] == [("0-0", 0, 3.0), ("0-2", 9, 0.33)]
    with pytest.raises(ValueError):
        reports.resolve_batter(named, "nobody here")


def test_scalar_rules(spark):
    df = spark.createDataFrame([(-2.1,), (-0.01,), (0.0,), (0.3,), (6.5,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(grid_cell("x")).collect()] == [-8, -1, 0, 1, 21, None]
    df = spark.createDataFrame([(0.125,), (-0.125,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_hundredths("x")).collect()] == [0.12, -0.12, 0.57, 1.01]
    df = spark.createDataFrame([("foul",), ("foul_bunt",), ("ball",), (None,), ("Foul",), ("foul ",)],
                               "d string")
    assert [r[0] for r in df.select(swing_flag("d")).collect()] == [1, 0, 0, 0, 0, 0]
    df = spark.createDataFrame([(7, None, 9, 2), (None, 0, None, 0)], "a long, b long, c long, o int")
    assert [r[0] for r in df.select(base_out_state("a", "b", "c", "o")).collect()] == ["101_2", "000_0"]
    df = spark.createDataFrame([("3-2",), ("2-0",), ("0-0",)], "l string")
    assert [r[0] for r in df.select(count_slot("l")).collect()] == [8, 9, 0]


def test_next_state_delta_ends_half_inning_at_zero(spark):
    states = [(b1, b2, b3, outs, (3 - outs) * (2 + b1 + 2 * b2 + 3 * b3) / 16)
              for b1 in (0, 1) for b2 in (0, 1) for b3 in (0, 1) for outs in (0, 1, 2)]
    re = spark.createDataFrame([(f"{a}{b}{c}", o, v) for a, b, c, o, v in states],
                               "base_state string, outs int, run_exp double")
    rows = [dict(at_bat_number=1, pitch_number=1),
            dict(at_bat_number=2, pitch_number=1, on_1b=5),
            dict(at_bat_number=3, pitch_number=1, on_1b=5, outs_when_up=1)]
    out = next_state_delta(pitch_rows(spark, rows), re).orderBy("at_bat_number").collect()
    assert [r["delta_re"] for r in out] == pytest.approx([0.1875, -0.1875, -0.375])


def test_run_expectancy_table_is_checked(spark):
    from swingtake.sources.tables import run_expectancy_states

    bad = spark.createDataFrame([("000", 0, 0.5), ("000", 0, 0.5)], "base_state string, outs int, run_exp double")
    with pytest.raises(ValueError):
        run_expectancy_states(bad)


def test_stage_rounding_is_half_even_not_half_up(spark):
    df = spark.createDataFrame([(1.015,)], "x double")
    assert df.select(F.round("x", 2)).first()[0] == 1.02
    assert df.select(round_hundredths("x")).first()[0] == 1.01
    assert not math.isnan(df.select(round_hundredths("x")).first()[0])


def test_redelivered_pitches_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="swingtake-worked-", dir="/tmp")
    pitch_rows(spark, [
        {"pitch_number": 1}, {"pitch_number": 1},                               # an exact copy
        {"pitch_number": 2}, {"pitch_number": 2, "release_speed": 90.0},        # a correction
        {"pitch_number": 3},
        {"pitch_number": None, "des": None}, {"pitch_number": None, "des": "late text"},
    ]).write.parquet(f"{folder}/pitches.parquet")
    got = {r["pitch_number"]: (r["n_records"], r["n_versions"], r["first_src_order"], r["corrected"])
           for r in pitch_jobs.redelivered_pitches(spark, folder).collect()}
    assert got == {1: (2, 1, 1, False), 2: (2, 2, 3, True), None: (2, 2, 6, True)}


@pytest.mark.parametrize("max_distinct", [0, 10_000])
def test_group_medians_of_unrounded_values(spark, max_distinct):
    rng = random.Random(5)
    rows = [(g, rng.choice([rng.gauss(0, 3), rng.randint(-2, 2) / 10, 0.25, None, float("nan")]), rng.random() / 50)
            for g, n in (("a", 500), ("b", 501), ("c", 2), ("d", 1), (None, 9)) for _ in range(n)] + [("e", None, 1.0), ("e", None, 4.0)]
    made = spark.createDataFrame(rows, "g string, x double, y double")
    got = cleaning.group_medians(made, "g", ["x", "y"], max_distinct).collect()
    assert len(got) == 5

    def median(group, at):
        values = [r[at] for r in rows if r[0] == group and r[at] is not None and r[at] == r[at]]
        return pytest.approx(statistics.median(values)) if values else None

    for r in got:
        assert (r["_fill_x"], r["_fill_y"]) == (median(r["_grp"], 1), median(r["_grp"], 2))
