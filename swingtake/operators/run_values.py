"""Run value of each pitch: the feed's value, or the change in run expectancy.

The state-table value needs the base-out state of the *next* pitch of the
half-inning.  It is taken from deduplicated but otherwise unfiltered pitches,
so a pitch removed by bounds still marks the state change, and then joined
back to the cleaned pitches on the pitch key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swingtake.functions import base_out_state
from swingtake.operators.cleaning import first_delivered
from swingtake.operators.small import bounded_broadcast
from swingtake.sources.tables import PITCH_KEY, run_expectancy_states

HALF_INNING = ("game_pk", "inning", "inning_topbot")


def _state_values(run_expectancy: DataFrame) -> DataFrame:
    """``state -> run_exp`` of a validated 24-row table, broadcast."""
    states = run_expectancy_states(run_expectancy).select("state", "run_exp")
    return bounded_broadcast(states)


def next_state_delta(pitches: DataFrame, run_expectancy: DataFrame,
                     deduplicate: bool = True) -> DataFrame:
    """Change in run expectancy from each pitch's state to the next pitch's.

    The windows are partitioned by pitch key and by half-inning (a few dozen
    pitches each), so the work spreads evenly.  The last pitch of a
    half-inning moves to an expectancy of 0.  Runs scored are not added.
    """
    # Both windows (pitch key, half-inning) are clustered on game_pk, so one
    # shuffle on the game (a few hundred pitches, never skewed) serves both.
    base = first_delivered(pitches, spread_by=["game_pk"]) if deduplicate else pitches.repartition("game_pk")
    w = Window.partitionBy(*HALF_INNING).orderBy("at_bat_number", "pitch_number")
    staged = (base.select("src_order", *PITCH_KEY, *[c for c in HALF_INNING if c != "game_pk"],
                          base_out_state().alias("pre_state"))
                  .withColumn("post_state", F.lead("pre_state").over(w)))
    values = _state_values(run_expectancy)
    pre = values.select(F.col("state").alias("_s1"), F.col("run_exp").alias("re_pre"))
    post = values.select(F.col("state").alias("_s2"), F.col("run_exp").alias("_re_next"))
    joined = (staged.join(pre, staged["pre_state"] == pre["_s1"], "left")
                    .join(post, staged["post_state"] == post["_s2"], "left"))
    re_post = F.when(F.col("post_state").isNull(), F.lit(0.0)).otherwise(F.col("_re_next"))
    return joined.select(
        "src_order", *PITCH_KEY, "pre_state", "post_state", "re_pre",
        re_post.alias("re_post"), (re_post - F.col("re_pre")).alias("delta_re"),
    )


def run_expectancy_lookup(cleaned: DataFrame, pitches: DataFrame,
                          run_expectancy: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per cleaned pitch: its state, the state's expectancy and the state delta.

    ``keep`` names further columns of ``cleaned`` to carry along.

    Both inputs are large, so the join back on the pitch key is a shuffle
    join on a key with at most one row per side.
    """
    deltas = next_state_delta(pitches, run_expectancy).select(
        *PITCH_KEY, F.col("delta_re"))
    values = _state_values(run_expectancy)
    with_state = cleaned.select("src_order", *PITCH_KEY, *keep, base_out_state().alias("state"))
    return (with_state.join(values, "state", "left")
                      .join(deltas, list(PITCH_KEY), "left")
                      .select("src_order", *PITCH_KEY, *keep, "state",
                              F.col("run_exp").alias("re_pre"), "delta_re"))


def feed_has_run_values(cleaned: DataFrame, column: str = "delta_run_exp") -> bool:
    """True when ``column`` exists and has a non-null value anywhere.

    A ``limit(1)`` probe: the scan stops at the first non-null value.
    """
    if column not in cleaned.columns:
        return False
    return not cleaned.where(F.col(column).isNotNull()).select(column).limit(1).isEmpty()


def with_run_value(cleaned: DataFrame, pitches: DataFrame | None,
                   run_expectancy: DataFrame | None, column: str = "delta_run_exp"):
    """Add ``delta_re`` and return ``(table, source)``.

    The source is chosen once for the whole table: ``'feed'`` copies the
    feed column (single nulls stay null); ``'states'`` uses the state delta.
    """
    if feed_has_run_values(cleaned, column):
        return cleaned.withColumn("delta_re", F.col(column).cast("double")), "feed"
    if pitches is None or run_expectancy is None:
        raise ValueError("the feed has no run values; pass the raw pitches and "
                         "the run expectancy table to derive them")
    deltas = next_state_delta(pitches, run_expectancy).select(*PITCH_KEY, "delta_re")
    return cleaned.join(deltas, list(PITCH_KEY), "left"), "states"
