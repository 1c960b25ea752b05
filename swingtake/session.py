"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# shuffle partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A task writes a few seasons side by side instead of sorting all its rows by season first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Shuffles start with at least this many partitions.  Adaptive execution joins small
# ones but does not split large ones, which would spill when they are sorted.  Up to
# 200, Spark writes rows straight to files instead of collecting them in memory first.
FIRST_PARTITIONS = 200


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(FIRST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))


def _single_process(master: str) -> bool:
    """Whether driver and executors are one JVM and so share local folders."""
    return master == "local" or master.startswith("local[")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, checkpoints, models and streaming state live below it, so
    it must be a folder every executor can reach (HDFS, S3, a shared mount).
    Only a session that runs inside one local JVM gets a temporary folder when
    none is set; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext
        if not context.getCheckpointDir() and _single_process(context.master):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="swingtake-work-"))
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext appends a per-application id; stages outlive it.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions run on executors (``mapInPandas``, stateful streaming) are
    otherwise pickled by reference and need the package installed on every
    worker; by value they only need NumPy, pandas and PySpark there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
