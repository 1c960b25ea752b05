"""Expected value of swinging and taking per bucket, and the cost of each choice.

A bucket is a 0.3 ft plate-location cell, the pitch type and the count.  The
bucket table is an aggregate bounded by that key domain (about 400 cells
inside the location bounds x pitch types x 12 counts), so it is frozen once,
counted and broadcast back to the pitches; the pitch rows are never shuffled
for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.functions import SWING_LABELS, grid_cell, is_missing, swing_flag
from swingtake.operators.small import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, freeze
from swingtake.sources.tables import PITCH_KEY

BUCKET_KEY = ("g_x", "g_z", "pitch_type", "balls", "strikes")
MIN_OBS = 30
GRID_FT = 0.3

# Columns of the feature table, after src_order and the pitch key.
FEATURE_COLUMNS = (
    "pitch_type", "batter", "pitcher", "stand", "p_throws", "release_speed",
    "release_spin_rate", "release_extension", "plate_x", "plate_z", "balls",
    "strikes", "outs_when_up", "on_1b", "on_2b", "on_3b", "inning", "inning_topbot",
)


def kept_rows(valued: DataFrame, grid: float = GRID_FT,
              swing_labels=SWING_LABELS) -> DataFrame:
    """Rows with a plate location, with ``is_swing``, ``g_x`` and ``g_z``.

    ``valued`` must already carry ``delta_re``.
    """
    return (valued.where(~is_missing("plate_x") & ~is_missing("plate_z"))
                  .withColumn("is_swing", swing_flag("description", swing_labels))
                  .withColumn("g_x", grid_cell("plate_x", grid))
                  .withColumn("g_z", grid_cell("plate_z", grid)))


def bucket_expected_values(kept: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """One row per bucket: row counts and the mean run value of each action.

    Both actions come from one aggregation with conditional columns; each
    needs ``min_obs`` non-null values.  Rows with a null key part are left
    out, so such buckets never qualify.
    """
    not_null = None
    for c in BUCKET_KEY:
        term = F.col(c).isNotNull()
        not_null = term if not_null is None else not_null & term
    swing_v = F.when(F.col("is_swing") == 1, F.col("delta_re"))
    take_v = F.when(F.col("is_swing") == 0, F.col("delta_re"))
    agg = (kept.where(not_null).groupBy(*BUCKET_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(swing_v).alias("n_swing"),
        F.count(take_v).alias("n_take"),
        F.avg(swing_v).alias("_mean_swing"),
        F.avg(take_v).alias("_mean_take"),
    ))
    return agg.select(
        *BUCKET_KEY, "n_rows", "n_swing", "n_take",
        F.when(F.col("n_swing") >= min_obs, F.col("_mean_swing")).alias("ev_swing"),
        F.when(F.col("n_take") >= min_obs, F.col("_mean_take")).alias("ev_take"),
    )


def sparse_bucket_fallback(buckets: DataFrame) -> DataFrame:
    """One row: the league values used for buckets without their own.

    Each qualifying bucket's value is weighted by all its kept rows, both
    actions and null run values included.
    """
    def weighted(ev: str) -> F.Column:
        num = F.sum(F.when(F.col(ev).isNotNull(), F.col("n_rows") * F.col(ev)))
        den = F.sum(F.when(F.col(ev).isNotNull(), F.col("n_rows")))
        return F.try_divide(num, den.cast("double"))

    return buckets.agg(
        weighted("ev_swing").alias("fallback_swing"),
        weighted("ev_take").alias("fallback_take"),
        F.count("ev_swing").alias("n_swing_buckets"),
        F.count("ev_take").alias("n_take_buckets"),
    )


def pitch_expected_values(kept: DataFrame, buckets: DataFrame,
                          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``ev_swing``/``ev_take`` (own bucket or fallback) to every kept row.

    ``buckets`` should be frozen; it is broadcast when its row count allows.
    The two league fallbacks are one aggregate row read once and applied as
    literals.  Adds ``swing_own`` and ``take_own`` flags.
    """
    fb = sparse_bucket_fallback(buckets).first()
    fallback_swing = F.lit(fb["fallback_swing"]).cast("double")
    fallback_take = F.lit(fb["fallback_take"]).cast("double")
    evs = bounded_broadcast(
        buckets.select(*[F.col(c).alias(f"_b_{c}") for c in BUCKET_KEY],
                       F.col("ev_swing").alias("_own_swing"), F.col("ev_take").alias("_own_take")),
        max_broadcast_rows)
    cond = [kept[c] == evs[f"_b_{c}"] for c in BUCKET_KEY]
    joined = kept.join(evs, cond, "left")
    return (joined
            .withColumn("ev_swing", F.coalesce(F.col("_own_swing"), fallback_swing))
            .withColumn("ev_take", F.coalesce(F.col("_own_take"), fallback_take))
            .withColumn("swing_own", F.col("_own_swing").isNotNull())
            .withColumn("take_own", F.col("_own_take").isNotNull())
            .drop(*[f"_b_{c}" for c in BUCKET_KEY], "_own_swing", "_own_take"))


def decision_regret_columns(df: DataFrame) -> DataFrame:
    """Add ``chosen_ev``, ``best_ev`` and ``decision_delta`` (never positive).

    ``greatest`` skips nulls, so a missing value for either action makes the
    best value and the regret null instead of silently 0.
    """
    chosen = F.when(F.col("is_swing") == 1, F.col("ev_swing")).otherwise(F.col("ev_take"))
    both = F.col("ev_swing").isNotNull() & F.col("ev_take").isNotNull()
    best = F.when(both, F.greatest("ev_swing", "ev_take"))
    return (df.withColumn("chosen_ev", chosen)
              .withColumn("best_ev", best)
              .withColumn("decision_delta", F.col("chosen_ev") - F.col("best_ev")))


def decision_features(valued: DataFrame, min_obs: int = MIN_OBS, grid: float = GRID_FT,
                      swing_labels=SWING_LABELS,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      carry=()) -> DataFrame:
    """Feature rows: the pitch attributes, ``is_swing`` and ``decision_delta``.

    ``valued`` is the cleaned pitch table with ``delta_re``.  The bucket
    table is computed once (frozen) and joined back.  ``carry`` names extra
    columns of ``valued`` to keep at the end.
    """
    kept = kept_rows(valued, grid, swing_labels)
    buckets = freeze(bucket_expected_values(kept, min_obs))
    scored = decision_regret_columns(pitch_expected_values(kept, buckets, max_broadcast_rows))
    return scored.select("src_order", *PITCH_KEY, *FEATURE_COLUMNS, "is_swing", "decision_delta",
                         *carry)
