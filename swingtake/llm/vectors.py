"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` (array<double>) and ``size`` of the rows with finite vectors.

    Rows without an id, and vectors that are null, empty or hold a null, NaN or
    infinite component, are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (df.where(F.col(id_column).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                    F.size(vector).alias("size")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column whose rows all have ``size`` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
