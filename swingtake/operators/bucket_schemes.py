"""Which way of pooling plate locations predicts the run values of unseen seasons best.

The pitch table is aggregated once, to counts, means and variances per season and
cell; those give every scheme's bucket values and, without another look at the
pitches, the squared errors of predicting a season from all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.operators.decisions import GRID_FT, MIN_OBS
from swingtake.operators.small import bounded_broadcast, freeze

# Edges of the strike zone, in feet from the middle of the plate and from the ground.
ZONE_HALF_WIDTH, ZONE_BOTTOM, ZONE_TOP = 0.83, 1.5, 3.5

PLACE = ("outside", "u", "v")                   # a location in one of the schemes
BUCKET = (*PLACE, "pitch_type", "balls", "strikes")


def zone_distance() -> Column:
    """How far outside the strike zone a pitch crosses the plate; 0 inside it."""
    dx = F.greatest(F.abs("plate_x") - ZONE_HALF_WIDTH, F.lit(0.0))
    dz = F.greatest(ZONE_BOTTOM - F.col("plate_z"), F.col("plate_z") - ZONE_TOP, F.lit(0.0))
    return F.sqrt(dx * dx + dz * dz)


def _schemes() -> Column:
    """The place of a cell in each scheme; ``band`` is null inside the zone."""
    def place(scheme: str, outside, u, v) -> Column:
        return F.struct(F.lit(scheme).alias("scheme"), F.lit(outside).alias("outside"),
                        u.cast("long").alias("u"), v.cast("long").alias("v"))

    def pooled(scheme: str, u: Column) -> Column:
        return F.when(F.col("band").isNull(), place(scheme, False, F.col("g_x"), F.col("g_z"))).otherwise(
            place(scheme, True, u, F.lit(0)))

    return F.array(place("grid", False, F.col("g_x"), F.col("g_z")),
                   pooled("single", F.lit(0)), pooled("bands", F.col("band")))


def scheme_backtest(kept: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """Errors of each scheme in each season, predicted from all other seasons.

    ``kept`` has ``season``, the grid cell, ``is_swing`` and ``delta_re``.  Schemes:
    ``grid`` keeps the cells, ``single`` pools all pitches outside the strike zone,
    ``bands`` pools them by their distance from it.  A bucket needs ``min_obs`` values
    of an action; else the league's fallback predicts, and without one nothing does.
    """
    value = F.when(~F.isnan("delta_re"), F.col("delta_re"))
    distance = zone_distance()
    cells = (kept.withColumn("band", F.when(distance > 0, F.floor(distance / GRID_FT)))
             .groupBy("season", "g_x", "g_z", "band", "pitch_type", "balls", "strikes", "is_swing")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n"), F.avg(value).alias("mean"),
                  F.var_pop(value).alias("spread")))
    cells = freeze(cells.select("*", F.explode(_schemes()).alias("place")).select(
        "season", "place.*", "pitch_type", "balls", "strikes", "is_swing", "n_rows", "n", "mean", "spread"))

    seasons = F.array(*[F.lit(r["season"]) for r in cells.select("season").distinct().collect()])
    tested = F.explode(F.filter(seasons, lambda s: s != F.col("season")))

    def learned(action: int) -> Column:
        mine = F.col("is_swing") == action
        n = F.sum(F.when(mine, F.col("n")))
        return F.when(n >= min_obs, F.sum(F.when(mine, F.col("n") * F.col("mean"))) / n)

    # Bucket values learned for each tested season; a null part of the key never forms a bucket.
    buckets = freeze(cells.withColumn("season", tested).dropna(subset=list(BUCKET))
                     .groupBy("scheme", "season", *BUCKET)
                     .agg(F.sum("n_rows").alias("weight"), learned(1).alias("swing"), learned(0).alias("take")))

    def league(ev: str) -> Column:
        known = F.col(ev).isNotNull()
        return F.try_divide(F.sum(F.when(known, F.col("weight") * F.col(ev))), F.sum(F.when(known, F.col("weight"))))

    fallback = buckets.groupBy("scheme", "season").agg(league("swing").alias("any_swing"), league("take").alias("any_take"))

    def action_value(swing: str, take: str) -> Column:
        return F.when(F.col("is_swing") == 1, F.col(swing)).otherwise(F.col(take))

    own = action_value("swing", "take")
    predicted = F.coalesce(own, action_value("any_swing", "any_take"))
    off = F.col("mean") - F.col("predicted")
    scored = (cells.join(bounded_broadcast(buckets.drop("weight")), ["scheme", "season", *BUCKET], "left")
              .join(F.broadcast(fallback), ["scheme", "season"], "left")      # one row for each scheme and season
              .withColumns({"own": own, "predicted": predicted}))

    def rows_where(known: Column) -> Column:
        return F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("long")

    n_predicted = rows_where(F.col("predicted").isNotNull())
    return scored.groupBy("scheme", "season").agg(
        F.sum("n").alias("n_rows"), n_predicted.alias("n_predicted"), rows_where(F.col("own").isNotNull()).alias("n_own"),
        F.try_divide(F.sum(F.col("n") * (F.col("spread") + off * off)), n_predicted).alias("mse"))
