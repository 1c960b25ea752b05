"""Feed line typing and quarantine, resumable stages, and the landing stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from swingtake.operators.cleaning import bounds_filter, first_delivered
from swingtake.operators.decisions import bucket_expected_values, decision_features, kept_rows
from swingtake.operators.run_values import with_run_value
from swingtake.plans.stages import StageStore, input_token
from swingtake.sources.csv_tables import PITCH_TYPES, read_pitch_csv, write_pitch_csv
from swingtake.streaming import jobs as sj
from tests.rows import pitch_rows

GOOD = ["900", "2023-04-01", "1", "1", "10", "20", "FF", "R", "L", "93.1", "2300", "6.1",
        "0.1", "2.5", "0", "1", "2", "", "", "", "3", "Top", "ball", "0.01"]


def test_pitch_csv_returns_every_value(spark):
    """Made-up texts with everything that can break a CSV file, in files with other column orders."""
    texts = ['a,b', '"', 'say "x", then', 'back\\slash\\', 'two\nlines', 'r\r\nn', '\rcr', ' blanks ', 'é—ñ', "", None, ",", '\\"', '#']
    rows = [{"des": t, "description": t, "plate_x": 0.1 + i * 1e-7, "delta_run_exp": -1.5e-9 * i, "on_1b": None if i % 2 else 8000001,
             "loaded_at": dt.datetime(2023, 5, 2, 3, 0, 0, i), "release_speed": float("nan") if i == 3 else 95.5}
            for i, t in enumerate(texts)]
    pitches = pitch_rows(spark, rows)
    work = tempfile.mkdtemp(prefix="swingtake-csv-", dir="/tmp")
    columns = list(PITCH_TYPES)
    write_pitch_csv(pitches.where("src_order % 2 = 0"), f"{work}/a", columns[::-1])
    write_pitch_csv(pitches.where("src_order % 2 = 1"), f"{work}/b", columns[5:] + columns[:5])
    clean = pitches.replace(float("nan"), None).replace("", None)
    for paths in ([f"{work}/a", f"{work}/b"], [f"{work}/b", f"{work}/a"], f"{work}/*"):
        read = read_pitch_csv(spark, paths)
        assert read.dtypes == pitches.dtypes
        assert sorted(map(repr, read.collect())) == sorted(map(repr, clean.collect()))


def test_large_partitions_become_several_csv_files(spark):
    work = tempfile.mkdtemp(prefix="swingtake-csv-", dir="/tmp") + "/csv"
    write_pitch_csv(spark.range(600_000).coalesce(1).withColumnRenamed("id", "src_order"), work)
    read = read_pitch_csv(spark, work)
    per_file = read.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) > 1 and max(r["count"] for r in per_file) <= 250_000
    assert read.agg(F.count("src_order"), F.count_distinct("src_order"), F.max("src_order")).first()[:] == (600_000, 600_000, 599_999)


def test_stage_is_reused_after_completion(spark):
    store = StageStore(spark, "tests", root=tempfile.mkdtemp(prefix="swingtake-st-", dir="/tmp"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    _, n1, reused1 = store.ensure("numbers", "t1", build)
    _, n2, reused2 = store.ensure("numbers", "t1", build)
    assert (n1, reused1, n2, reused2, len(calls)) == (5, False, 5, True, 1)


def _land(spark, df, folder, index):
    df.coalesce(1).write.parquet(f"{folder}/{index:04d}")
    stamp = time.time() - 1000 + index
    for name in os.listdir(f"{folder}/{index:04d}"):
        if name.endswith(".parquet"):
            os.utime(f"{folder}/{index:04d}/{name}", (stamp, stamp))


def _same_rows(got, expected):
    return got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("valued", [True, False])
def test_landing_stream_matches_batch_and_survives_restart(spark, valued):
    """All final tables equal the batch figures, for a feed with run values and for one without."""
    work = tempfile.mkdtemp(prefix="swingtake-stream-", dir="/tmp")
    rows = []
    for i in range(40):
        rows.append(dict(src_order=i + 1, at_bat_number=1 + i // 4, pitch_number=1 + i % 4, outs_when_up=i // 4 % 3,
                         description="foul" if i % 3 else "ball", plate_x=0.1 * (i % 5),
                         batter=10 + i % 3, delta_run_exp=0.01 * (i % 7) - 0.03))
    # Re-deliveries: a copy, corrections (one of the date) and an out-of-bounds first record.
    rows.append(dict(src_order=41, at_bat_number=1, pitch_number=1, description="ball"))
    rows.append(dict(src_order=42, at_bat_number=2, pitch_number=2, plate_x=0.4,
                     description="swinging_strike"))
    rows.append(dict(src_order=43, at_bat_number=11, pitch_number=1, release_speed=0.0))
    rows.append(dict(src_order=44, at_bat_number=11, pitch_number=1))
    rows.append(dict(src_order=45, at_bat_number=3, pitch_number=1, game_date=dt.date(2023, 5, 3)))
    table = pitch_rows(spark, rows if valued else [r | {"delta_run_exp": None} for r in rows])
    states = spark.createDataFrame([(f"{b:03b}", o, 0.1 * b + 0.5 - 0.2 * o) for b in range(8) for o in range(3)],
                                   "base_state string, outs int, run_exp double")
    landing = f"{work}/landing"
    _land(spark, table.where("src_order <= 20"), landing, 0)
    _land(spark, table.where("src_order > 20 AND src_order <= 42"), landing, 1)
    schema = table.schema
    run = partial(sj.pitch_landing_job, spark, f"{landing}/*", schema, f"{work}/t", f"{work}/c", files_per_trigger=1)
    assert sj.first_records_table(run(), schema).count() == 40
    # A file lands after a stop; the restarted stream picks up only the new file.
    _land(spark, table.where("src_order > 42"), landing, 2)
    tables = run()
    assert _same_rows(sj.first_records_table(tables, schema), first_delivered(table))
    bounded = first_delivered(bounds_filter(table))
    assert _same_rows(sj.first_records_table(tables, schema, bounded=True), bounded)

    daily = [tuple(r)[1:4] for r in sj.daily_decisions(tables).orderBy("game_date").collect()]
    swings = first_delivered(table).where("description = 'foul'").count()
    assert daily == [(44, 41, swings), (1, 0, 0)]

    kept = kept_rows(with_run_value(bounded, table, states)[0])
    if valued:
        expected = {tuple(r[:8]): r[8:] for r in bucket_expected_values(kept, 2).collect()}
        for r in sj.bucket_values(tables, 2).collect():
            assert r[8:] == pytest.approx(expected.pop(tuple(r[:8])))
        assert not expected
    features = decision_features(kept, 2)
    batters = {r[0]: r[1:] for r in features.groupBy("batter").agg(
        F.count("*"), F.count("decision_delta"), F.sum("decision_delta"), 100 * F.avg("decision_delta")).collect()}
    found = {r[0]: r[1:] for r in sj.batter_regret(tables, schema, states, 2).collect()}
    assert found.keys() == batters.keys() and any(b[1] for b in batters.values())
    assert all(found[b] == pytest.approx(batters[b]) for b in batters)


def test_pitch_stream_state_holds_no_whole_records(spark):
    """Long texts, made up for the test, take no room in the state; the first records keep them."""
    work = tempfile.mkdtemp(prefix="swingtake-stream-", dir="/tmp")
    rows = pitch_rows(spark, [dict(src_order=i, pitch_number=i) for i in range(200)])
    text = F.concat(*[F.sha2(F.concat_ws("-", "src_order", F.lit(part)), 512) for part in range(40)])
    table = rows.withColumn("des", text)
    _land(spark, table, f"{work}/landing", 0)
    tables = sj.pitch_landing_job(spark, f"{work}/landing/*", table.schema, f"{work}/t", f"{work}/c")
    assert _same_rows(sj.first_records_table(tables, table.schema), table)
    state = [os.path.join(folder, f) for folder, _, files in os.walk(f"{work}/c/firsts/state") for f in files]
    assert 0 < sum(map(os.path.getsize, state)) < 200 * 40 * 64


def test_refresh_resumes_after_a_stop(spark, small_dir):
    from swingtake.plans.chain import DecisionChain
    from swingtake.plans.report_jobs import refresh_chain

    root = tempfile.mkdtemp(prefix="swingtake-refresh-", dir="/tmp")
    stopped = DecisionChain(spark, small_dir, root=root)
    stopped.raw()
    stopped.cleaned()
    assert stopped.reused == {"raw": False, "cleaned": False}
    resumed = DecisionChain(spark, small_dir, root=root)
    resumed.raw()
    resumed.cleaned()
    resumed.feature_table()
    assert resumed.reused == {"raw": True, "cleaned": True, "features": False}
    boards = refresh_chain(resumed).collect()
    again = DecisionChain(spark, small_dir, root=root)
    assert refresh_chain(again).collect() == boards
    assert all(again.reused.values())


def test_replaced_input_file_gives_a_new_token(spark, tmp_path):
    path = str(tmp_path / "pitches.parquet")
    tokens = []
    for n in (5, 6):
        spark.range(n).coalesce(1).write.mode("overwrite").parquet(path)
        tokens += [input_token(spark, [path]), input_token(spark, [path])]
    assert tokens[0] == tokens[1] != tokens[2] == tokens[3]
