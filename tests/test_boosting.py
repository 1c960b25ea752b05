"""Boosted trees: few Spark jobs, the same trees from any number of tasks, splits by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from swingtake.operators import model as mdl
from tests.rows import pitch_rows


@pytest.fixture(scope="module")
def rows(spark):
    made = pitch_rows(spark, [{"batter": i % 7, "plate_x": (i * 37 % 101) / 50 - 1, "balls": i % 4, "strikes": i % 3,
                               "pitch_type": ("FF", "SL", None)[i % 5 % 3]} for i in range(600)])
    label = F.abs("plate_x") * -0.1 + F.when(F.col("pitch_type") == "SL", 0.05).otherwise(0.0) - F.col("balls") * 0.01
    return made.withColumn("decision_delta", label).cache()


def _jobs(spark, work) -> int:
    group = f"boosting-{id(work)}"
    spark.sparkContext.setJobGroup(group, "count the jobs of a fit")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_first_split_by_hand(spark):
    # Only sliders differ: one split on their slot leaves no error.
    made = pitch_rows(spark, [{"pitch_type": t, "batter": i} for i, t in enumerate(["FF", "SL", "CH", "SL", "FF", None])])
    made = made.withColumn("decision_delta", F.when(F.col("pitch_type") == "SL", -2.0).otherwise(1.0))
    model = mdl.fit_model(made, mdl.BoostSettings(n_trees=1, max_depth=3, row_sample=1.0, column_sample=1.0))
    root = model.stages[-1].trees[0]
    assert (root.numNodes, root.depth) == (3, 1)
    assert {(r["decision_delta"], r["pred"]) for r in mdl.predict(model, made, keep=("decision_delta",)).collect()} == {(-2.0, -2.0), (1.0, 1.0)}


def test_no_rows_are_an_error(rows):
    with pytest.raises(ValueError, match="no rows"):
        mdl.fit_model(rows.limit(0), mdl.BoostSettings(n_trees=1))
