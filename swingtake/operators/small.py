"""Small lookup tables: freeze them once, broadcast them only when proven small.

Lookups derived from the pitch table (medians per pitch type, bucket values,
per-count league means) are aggregates whose size is bounded by their key
domain, not by the number of pitches.  They are still counted before being
broadcast: above ``max_rows`` the join falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.session import ensure_checkpoint_dir

# Largest lookup broadcast to every executor (rows).  The lookups here have a
# few dozen narrow columns, so this keeps a broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def freeze(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to ``spark.checkpoint.dir`` so a lost executor does
    not force the aggregation behind it to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``df`` should already be frozen (or be a plain scan) so that the count
    does not recompute it.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def small_lookup(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Freeze an aggregate and return it ready for a size-checked join."""
    return bounded_broadcast(freeze(df), max_rows)
