"""What the text operators share: the package on the workers, and settled tables."""

from __future__ import annotations

import math
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swingtake.session import work_root

BATCH_ROWS = 1000           # rows that go to Python at once; texts can be long
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_PACKAGE = Path(__file__).resolve().parent.parent


def ship_package(spark: SparkSession) -> None:
    """Send this package to every Python worker, once per application, and keep batches small."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    context = spark.sparkContext
    if getattr(context, "_swingtake_on_workers", False):
        return
    archive = Path(tempfile.mkdtemp(prefix="swingtake-ship-")) / f"{_PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for module in sorted(_PACKAGE.rglob("*.py")):
            z.write(module, module.relative_to(_PACKAGE.parent))
    context.addPyFile(str(archive))
    context._swingtake_on_workers = True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared work folder."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the stored table.

    Later steps read the stored rows, so neither a lost executor nor a second
    use runs the work behind them again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(rows: int, rows_per_part: int) -> int:
    """Partitions (or groups) that hold about ``rows_per_part`` rows each."""
    return max(1, math.ceil(rows / rows_per_part))
