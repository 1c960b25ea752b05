"""Cleaning of raw pitch records: bounds, per-pitch-type imputation, dedup.

The order matters and follows the analysis: bounds first (a missing value
fails them), medians over the bounded rows with re-deliveries included, and
deduplication last, keeping the first delivered record of each pitch key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingtake.functions import is_missing, nan_to_null
from swingtake.operators.small import small_lookup
from swingtake.sources.tables import MEASUREMENTS, PITCH_KEY

# Valid ranges of the pitch measurements, bounds included.
PITCH_BOUNDS = {
    "release_speed": (60.0, 110.0),
    "release_spin_rate": (1500.0, 4000.0),
    "plate_x": (-2.5, 2.5),
    "plate_z": (0.0, 6.5),
}


# Different values of a column up to which a group's counts are kept in one task (a few MB).
MEDIAN_MAX_DISTINCT = 100_000


def within_bounds(bounds: Mapping[str, tuple[float, float]] = PITCH_BOUNDS) -> Column:
    """True where every bounded column lies in range; null or NaN fails."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        c = F.col(col)
        cond = cond & c.isNotNull() & ~F.isnan(c) & c.between(F.lit(lo), F.lit(hi))
    return cond


def bounds_filter(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = PITCH_BOUNDS) -> DataFrame:
    """Keep rows whose bounded columns all lie in range.

    One conjunction of ``between`` predicates, which the Parquet scan can use
    to skip row groups.
    """
    return df.where(within_bounds(bounds))


def _fill_from_lookup(df: DataFrame, lookup: DataFrame, group: str,
                      columns: Iterable[str]) -> DataFrame:
    """Replace missing values by the group's value; null groups get nulls."""
    columns = list(columns)
    joined = df.join(lookup, df[group] == lookup["_grp"], "left")
    filled = {}
    for c in columns:
        value = F.coalesce(nan_to_null(df[c]), F.col(f"_fill_{c}"))
        filled[c] = F.when(df[group].isNull(), F.lit(None).cast("double")).otherwise(value).alias(c)
    return joined.select(*[filled.get(c, df[c]) for c in df.columns])


def _reaching_middle(counts: DataFrame, keys: Iterable[str], value: str, below: Column) -> DataFrame:
    """Rows of ``counts`` that hold a middle value of their ``keys``, in order of ``value``.

    Each row stands for ``n`` values; ``below`` of the key's values come before all its
    rows and ``total`` is the number of all its values.  Adds ``before``, the number of
    values before the row.  The running sum sorts a key's rows and can spill them.
    """
    order = Window.partitionBy(*keys).orderBy(value)
    return (counts.withColumn("before", below + F.sum("n").over(order) - F.col("n"))
            .where((F.col("before") <= F.floor(F.col("total") / 2))
                   & (F.col("before") + F.col("n") > F.floor((F.col("total") - 1) / 2))))


def _counted_medians(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Medians in two counting passes.

    The first counts the values per tenth of a unit, the second the different values of
    only those tenths that hold a middle value.  No task keeps a group's values in memory.
    """
    values = (df.where(F.col(group).isNotNull())
              .select(F.col(group).alias("_grp"), F.posexplode(F.array(*[nan_to_null(c).cast("double") for c in columns]))
                      .alias("column", "value"))
              .where(F.col("value").isNotNull()).withColumn("tenth", F.bround("value", 1)))
    keys = ["_grp", "column"]
    tenths = (values.groupBy(*keys, "tenth").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("total", F.sum("n").over(Window.partitionBy(*keys))))
    middle = small_lookup(_reaching_middle(tenths, keys, "tenth", F.lit(0)).select(
        *keys, "tenth", "total", F.min("before").over(Window.partitionBy(*keys)).alias("below")))
    counts = (values.join(middle, [*keys, "tenth"]).groupBy(*keys, "value", "total", "below")
              .agg(F.count(F.lit(1)).alias("n")))
    # One row holds both middle values, or two rows hold one each.
    medians = _reaching_middle(counts, keys, "value", F.col("below"))
    return medians.groupBy("_grp").agg(*[
        F.avg(F.when(F.col("column") == i, F.col("value"))).alias(f"_fill_{c}") for i, c in enumerate(columns)])


def group_medians(df: DataFrame, group: str, columns: Iterable[str],
                  max_distinct: int = MEDIAN_MAX_DISTINCT) -> DataFrame:
    """The exact median of each column per ``group`` value: ``_grp`` and ``_fill_<column>``.

    ``median`` is fastest but keeps a count for every different value of a group in one
    task.  Rounded measurements have a few thousand; where a column has more than about
    ``max_distinct``, the values are counted in two passes instead, with the same result.
    Null and NaN do not count, and null groups have no row.
    """
    columns = list(columns)
    per_group = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_grp"))
    if max(df.agg(*[F.approx_count_distinct(nan_to_null(c)) for c in columns]).first()) > max_distinct:
        return _counted_medians(df, group, columns)
    return per_group.agg(*[F.median(nan_to_null(c)).alias(f"_fill_{c}") for c in columns])


def group_median_impute(df: DataFrame, group: str = "pitch_type",
                        columns: Iterable[str] = MEASUREMENTS) -> DataFrame:
    """Fill null or NaN with the exact median of the column within ``group``.

    A group with no values stays null, and rows with a null group get nulls.
    """
    columns = list(columns)
    return _fill_from_lookup(df, small_lookup(group_medians(df, group, columns)), group, columns)


# Approximate medians use exact values below this many values per group.
EXACT_BELOW = 100
# percentile_approx accuracy: rank error at most count / accuracy (1% here).
APPROX_ACCURACY = 100


def approx_group_median_impute(df: DataFrame, group: str = "pitch_type",
                               columns: Iterable[str] = MEASUREMENTS,
                               exact_below: int = EXACT_BELOW,
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`group_median_impute` with an approximate median per group.

    ``percentile_approx`` keeps a bounded sketch per group instead of the
    value map; its rank error is at most ``count / accuracy``.  Groups with
    fewer than ``exact_below`` values still get the exact median, so the
    first pass counts values per group and the exact aggregate only sees the
    rows of the small groups.
    """
    columns = list(columns)
    counts = small_lookup(
        df.where(F.col(group).isNotNull())
          .groupBy(F.col(group).alias("_grp"))
          .agg(*[F.count(nan_to_null(c)).alias(f"_n_{c}") for c in columns]))
    tagged = df.where(F.col(group).isNotNull()).join(counts, df[group] == counts["_grp"], "inner")
    aggs = []
    for c in columns:
        small_values = F.when(F.col(f"_n_{c}") < exact_below, nan_to_null(c))
        aggs.append(F.first(F.col(f"_n_{c}")).alias(f"_cnt_{c}"))
        aggs.append(F.median(small_values).alias(f"_exact_{c}"))
        aggs.append(F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(f"_approx_{c}"))
    stats = tagged.groupBy("_grp").agg(*aggs)
    fills = stats.select(
        "_grp",
        *[F.when(F.col(f"_cnt_{c}") < exact_below, F.col(f"_exact_{c}"))
           .otherwise(F.col(f"_approx_{c}")).alias(f"_fill_{c}") for c in columns])
    return _fill_from_lookup(df, small_lookup(fills), group, columns)


def first_delivered(df: DataFrame, key: Iterable[str] = PITCH_KEY,
                    order_col: str = "src_order", spread_by: Iterable[str] | None = None) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key, columns unchanged.

    One shuffle on the pitch key, which has a handful of records at most, so
    it never skews; ``spread_by`` names fewer columns of the key where later steps
    need their rows together.  The shuffle comes before any sort: Spark would
    otherwise sort each part of a file as well, which holds many more rows in
    memory than a shuffle partition, to drop a few duplicates early.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).asc())
    return (df.repartition(*(spread_by or key)).withColumn("_first", F.row_number().over(w))
              .where(F.col("_first") == 1)
              .drop("_first"))


def drop_missing_location(df: DataFrame) -> DataFrame:
    """Drop rows whose plate_x or plate_z is null or NaN."""
    return df.where(~is_missing("plate_x") & ~is_missing("plate_z"))


def clean_pitches(raw: DataFrame, bounds=PITCH_BOUNDS, group: str = "pitch_type",
                  columns: Iterable[str] = MEASUREMENTS, approximate: bool = False) -> DataFrame:
    """Bounds, then per-group median imputation, then first-record dedup."""
    bounded = bounds_filter(raw, bounds)
    impute = approx_group_median_impute if approximate else group_median_impute
    return first_delivered(impute(bounded, group, columns))
