"""Model pieces: scaling, one-hot slots, folds, fit and reload, attributions."""

from __future__ import annotations

import itertools
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from swingtake.operators import model as mdl
from swingtake.operators.ordering import positions


def _features(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        balls, strikes = rng.randint(0, 3), rng.randint(0, 2)
        x, z = rng.uniform(-2, 2), rng.uniform(0.5, 4.5)
        label = -0.01 * balls + 0.02 * strikes - 0.03 * abs(x) + rng.gauss(0, 0.005)
        rows.append((i, 1 + i % 12, rng.choice(["FF", "SL", "CH", None]), rng.choice("LR"),
                     rng.choice("LR"), rng.uniform(80, 99), rng.uniform(1800, 2600),
                     rng.choice([None, rng.uniform(5.5, 7.0)]), x, z, balls, strikes,
                     rng.randint(0, 2), label))
    return spark.createDataFrame(rows, (
        "src_order long, batter long, pitch_type string, stand string, p_throws string, "
        "release_speed double, release_spin_rate double, release_extension double, "
        "plate_x double, plate_z double, balls int, strikes int, outs_when_up int, "
        "decision_delta double"))


def test_standard_scale_population_std_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    prep = mdl.fit_preprocessing(df, numeric=("a", "b"), categorical=())
    out = mdl.scaled_columns(df, prep).select("num__a", "num__b").collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_one_hot_slots_sorted_with_unseen_all_zero(spark):
    fit = spark.createDataFrame([("SL",), ("FF",)], "pitch_type string")
    prep = mdl.fit_preprocessing(fit, numeric=(), categorical=("pitch_type",))
    assert prep.slot_names == ["cat__pitch_type_FF", "cat__pitch_type_SL"]
    rows = spark.createDataFrame([("FF",), ("SL",), ("CH",)], "pitch_type string")
    out = mdl.design_transformer(prep).transform(rows).select(*prep.slot_columns).collect()
    assert [list(r) for r in out] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_values_of_any_spelling_get_their_own_slot(spark):
    values = ["FF", "ff", "F.F", "a`b'c\\", None]
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)], "pitch_type string, a double")
    prep = mdl.fit_preprocessing(df, numeric=("a",), categorical=("pitch_type",))
    wide = mdl.design_transformer(prep, null_as=None).transform(df)
    rows = wide.orderBy("a").select(mdl.design_array(wide, prep)).collect()
    slots = [r[0][1:] for r in rows]
    assert all(sum(s) == 1.0 and len(s) == 5 for s in slots)
    assert [prep.slot_names[1 + s.index(1.0)] for s in slots] == [f"cat__pitch_type_{v or 'nan'}" for v in values]


def test_null_category_is_last_slot(spark):
    fit = spark.createDataFrame([("SL",), (None,), ("FF",)], "pitch_type string")
    prep = mdl.fit_preprocessing(fit, numeric=(), categorical=("pitch_type",))
    assert prep.slot_names[-1] == "cat__pitch_type_nan"


def _greedy(sizes, k):
    loads, out = [0] * k, {}
    for i, c in sorted(enumerate(sizes), key=lambda x: (-x[1], x[0])):
        f = min(range(k), key=lambda j: (loads[j], j))
        out[i] = f
        loads[f] += c
    return out


def test_positions_are_a_total_order_in_groups(spark):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(
        [(1, 3.0), (1, 3.0), (1, 1.0), (2, 5.0), (2, 4.0), (None, 0.0)])], "g int, v double, id int")
    out = positions(df.repartition(3), [F.col("v").desc(), F.col("id").asc()], ["g"], "pos")
    got = sorted((r["g"] if r["g"] is not None else -1, r["id"], r["pos"]) for r in out.collect())
    assert got == [(-1, 5, 1), (1, 0, 1), (1, 1, 2), (1, 2, 3), (2, 3, 1), (2, 4, 2)]


def test_null_label_is_an_error(spark):
    df = _features(spark, 50).withColumn("decision_delta", F.lit(None).cast("double"))
    with pytest.raises(ValueError):
        mdl.fit_model(df, mdl.BoostSettings(n_trees=2))


@pytest.fixture(scope="module")
def fitted(spark):
    train = _features(spark, 800, seed=3)
    model = mdl.fit_model(train, mdl.BoostSettings(n_trees=8, max_depth=4, learning_rate=0.3))
    path = tempfile.mkdtemp(prefix="swingtake-model-", dir="/tmp") + "/model"
    model.write().save(path)
    return train, model, path


def test_reloaded_model_predicts_the_same(spark, fitted):
    train, model, path = fitted
    again = PipelineModel.load(path)
    a = mdl.predict(model, train, keep=("src_order",)).withColumnRenamed("pred", "a")
    b = mdl.predict(again, train, keep=("src_order",)).withColumnRenamed("pred", "b")
    assert a.join(b, "src_order").where(F.col("a") != F.col("b")).count() == 0
    unseen = train.limit(3).withColumn("pitch_type", F.lit("ZZ"))
    assert all(math.isfinite(r["pred"]) for r in mdl.predict(again, unseen).collect())


def test_held_out_error_beats_the_mean(spark, fitted):
    _, model, _ = fitted
    test = _features(spark, 400, seed=11)
    scored = mdl.predict(model, test, keep=("decision_delta",))
    mae = scored.agg(F.avg(F.abs(F.col("pred") - F.col("decision_delta")))).first()[0]
    mean = test.agg(F.avg("decision_delta")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("decision_delta") - F.lit(mean)))).first()[0]
    assert mae < base


def test_grouped_cross_validation_partitions_rows(spark, data_root):
    from swingtake.plans.model_jobs import ModelChain

    chain = ModelChain(spark, f"{data_root}/sf0.1",
                       settings=mdl.BoostSettings(n_trees=3, max_depth=3, learning_rate=0.3))
    folds = chain.fold_results().orderBy("fold").collect()
    assert [r["fold"] for r in folds] == [0, 1, 2, 3, 4]
    assert sum(r["n_test"] for r in folds) == chain.features().count()
    assignment = chain.folds()
    assert assignment.groupBy("batter").count().where(F.col("count") > 1).count() == 0
    assert sum(r["n_batters"] for r in folds) == assignment.count()
    maes = [r["mae"] for r in folds]
    assert all(math.isfinite(m) and m >= 0 for m in maes)
    summary = chain.fold_results().agg(F.avg("mae").alias("m"), F.stddev_pop("mae").alias("s")).first()
    assert min(maes) <= summary["m"] <= max(maes) and summary["s"] >= 0


def test_season_backtest_trains_on_the_past_only(spark, data_root):
    from swingtake.plans import model_jobs as mj

    few = mdl.BoostSettings(n_trees=3, max_depth=3, learning_rate=0.3)
    rows = mj.season_backtest(spark, f"{data_root}/sf0.1", settings=few).orderBy("season").collect()
    sizes = dict(mj.ModelChain(spark, f"{data_root}/sf0.1", few).chain.feature_table()
                 .groupBy(F.year("game_date")).count().collect())
    assert [r["season"] for r in rows] == sorted(sizes)[1:]
    for r in rows:
        assert r["n_train"] == sum(n for season, n in sizes.items() if season < r["season"]) and r["n_test"] == sizes[r["season"]]
        assert math.isfinite(r["mae"]) and 0 <= r["mae"] and r["baseline_mae"] > 0
    # A made-up table whose label is the same in all seasons: both errors are 0.
    flat = mj.ModelChain(spark, f"{data_root}/sf0.001", few).features().limit(300).withColumn("decision_delta", F.lit(-0.5))
    flat = flat.withColumn("season", (2020 + F.col("src_order") % 2).cast("int"))
    (season, n_train, n_test, mae, baseline), = mj.backtest_seasons(flat, few)
    assert season == 2021 and n_train + n_test == 300 and mae == pytest.approx(0) and baseline == pytest.approx(0)


def test_model_jobs_keep_their_laws(spark, data_root):
    from swingtake.plans import model_jobs as mj

    folder = f"{data_root}/sf0.1"
    few = mdl.BoostSettings(n_trees=3, max_depth=3, learning_rate=0.3)
    n_rows = mj.ModelChain(spark, folder, few).features().count()

    scored = mj.batch_score(spark, folder, settings=few)
    assert scored.count() == n_rows
    assert scored.where("pred IS NULL OR abs(pred100 - 100 * pred) > 1e-9").count() == 0

    both = mj.model_roundtrip(spark, folder, settings=few)
    assert both.columns == ["src_order", "pred_before", "pred_after"]
    assert both.count() == n_rows and both.where("NOT pred_before <=> pred_after").count() == 0

    compared = mj.model_vs_observed_scores(spark, folder, settings=few).orderBy("model_rank").collect()
    assert [r["model_rank"] for r in compared] == list(range(1, len(compared) + 1))
    assert all(r["gap"] == pytest.approx(r["model_score"] - r["observed_score"]) for r in compared)

    board = mj.batter_leaderboard(spark, folder, settings=few).collect()
    assert {r["batter_name"] for r in board} <= {r["batter_name"] for r in compared}

    gains = mj.gain_importance(spark, folder, settings=few).orderBy("rank").collect()
    assert gains and all(a["gain"] >= b["gain"] > 0 for a, b in zip(gains, gains[1:]))

    explained = mj.explain_model(spark, folder, settings=few)
    sums = explained.where("measure = 'attribution'").groupBy("src_order").agg(F.sum("value").alias("added"))
    # Attributions and one base value make up each prediction.
    base = sums.join(scored, "src_order").agg(F.min(F.col("pred") - F.col("added")), F.max(F.col("pred") - F.col("added")),
                                              F.count(F.lit(1))).first()
    assert base[0] == pytest.approx(base[1], abs=1e-9) and base[2] == min(n_rows, mj.EXPLAIN_SAMPLE_ROWS)
    ranked = explained.where("measure = 'mean_abs_attribution'").orderBy("rank").collect()
    assert all(a["value"] >= b["value"] for a, b in zip(ranked, ranked[1:]))
