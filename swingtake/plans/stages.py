"""Resumable stage tables under the shared work folder.

Each stage of a chain (raw, cleaned, features, ...) is written once per
*token*: a hash of the input files, the parameters and the tokens of the
stages it reads.  A stage writes into a fresh attempt folder and is published
by a small marker written only after the table is complete, so a stop
part-way leaves no marker and the stage is redone into a new attempt; a
partial table is never read.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swingtake.session import work_root

STAGE_FOLDER = "stages"
_MARKER_SCHEMA = "stage string, token string, path string, n_rows long"


def input_token(spark: SparkSession, paths: Sequence[str], params=None) -> str:
    """Hash of the files behind ``paths`` (name, length and time of change) and of ``params``.

    Only file metadata is read, and it is added up on the executors.
    """
    files = []
    for p in paths:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        row = listed.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                                  .cast("decimal(38,0)"))).first()
        files.append([p, *map(str, row)])
    blob = json.dumps({"files": files, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:20]


def derive_token(*parts) -> str:
    blob = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:20]


class StageStore:
    """Stage tables of one chain, keyed by name and token."""

    def __init__(self, spark: SparkSession, chain: str, root: str | None = None):
        self.spark = spark
        self.base = f"{(root or work_root(spark))}/{STAGE_FOLDER}/{chain}"

    def _marker(self, name: str, token: str) -> str:
        return f"{self.base}/{name}/{token}/_complete"

    def completed(self, name: str, token: str) -> dict | None:
        """The marker of a finished stage, or None.

        Markers are written per attempt; a marker folder left without data
        by a stop during its own write reads as no rows.
        """
        try:
            rows = (self.spark.read.schema(_MARKER_SCHEMA).json(self._marker(name, token))
                    .where(F.col("path").isNotNull()).limit(1).collect())
        except AnalysisException:
            return None
        return rows[0].asDict() if rows else None

    def table(self, name: str, token: str) -> DataFrame:
        done = self.completed(name, token)
        if done is None:
            raise LookupError(f"stage {name} ({token}) has not completed")
        return self.spark.read.parquet(done["path"])

    def ensure_artifact(self, name: str, token: str, write: Callable[[str], int]
                        ) -> tuple[str, bool]:
        """Return ``(path, reused)`` of a folder written by ``write(path)``.

        ``write`` must fully write the folder (a saved model, a small table)
        and return a row count to record; the marker follows it.
        """
        done = self.completed(name, token)
        if done is not None:
            return done["path"], True
        path = f"{self.base}/{name}/{token}/attempt={uuid.uuid4().hex}"
        n_rows = int(write(path))
        marker = self.spark.createDataFrame([(name, token, path, n_rows)], _MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self._marker(name, token)}/attempt={uuid.uuid4().hex}")
        return path, False

    def ensure(self, name: str, token: str, build: Callable[[], DataFrame],
               partition_by: Sequence[str] = ()) -> tuple[DataFrame, int, bool]:
        """Return ``(table, n_rows, reused)``, building the stage if needed."""
        done = self.completed(name, token)
        if done is not None:
            return self.spark.read.parquet(done["path"]), int(done["n_rows"]), True
        path = f"{self.base}/{name}/{token}/attempt={uuid.uuid4().hex}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df = build().observe(obs, F.count(F.lit(1)).alias("n"))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        n_rows = int(obs.get["n"])
        marker = self.spark.createDataFrame([(name, token, path, n_rows)], _MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self._marker(name, token)}/attempt={uuid.uuid4().hex}")
        return self.spark.read.parquet(path), n_rows, False
