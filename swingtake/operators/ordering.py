"""Row positions in a total order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted across the cluster, frozen,
and numbered with per-partition offsets: only one count per partition (and
per group) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.operators.small import freeze, small_lookup

# monotonically_increasing_id() puts the partition id above bit 33 and the
# record number within the partition in the low 33 bits.
_ROW_BITS = 33


def positions(df: DataFrame, order_by: Sequence[Column | str],
              partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: position of the row in ``order_by``.

    With ``partition_by`` the position restarts at 1 in every group.  The
    order must be total (end it with a unique column) for positions to be
    reproducible.
    """
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c
                                                for c in order_by]
    ordered = freeze(df.orderBy(*keys))
    tagged = (ordered
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    sizes = sorted((r["_pid"], r["n"]) for r in
                   tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    n_parts = max(offsets) + 1
    offset_array = F.array(*[F.lit(offsets.get(i, 0)).cast("long") for i in range(n_parts)])
    indexed = tagged.withColumn("_gidx", F.element_at(offset_array, F.col("_pid") + 1) + F.col("_row"))
    if partition_by:
        renamed = [F.col(c).alias(f"_k{i}") for i, c in enumerate(partition_by)]
        starts = small_lookup(indexed.groupBy(*renamed).agg(F.min("_gidx").alias("_start")))
        cond = [indexed[c].eqNullSafe(starts[f"_k{i}"]) for i, c in enumerate(partition_by)]
        indexed = (indexed.join(starts, cond, "inner")
                   .withColumn("_gidx", F.col("_gidx") - F.col("_start")))
    out_cols = [F.col(c) for c in df.columns] + [(F.col("_gidx") + 1).cast("int").alias(name)]
    return indexed.select(*out_cols)
