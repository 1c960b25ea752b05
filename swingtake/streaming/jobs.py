"""Structured Streaming versions of the landing jobs.

Pitch records (or feed lines) arrive as Parquet files in a landing folder,
oldest first.

* ``pitch_landing_job`` keeps every pitch key seen so far in Spark's checkpointed
  state, with the place of its first record in the landed files.  A batch updates only
  the keys it holds, so its cost does not grow with the history.  What is new in a batch, and what it adds to
  the sums per bucket, batter and day, is appended to tables of their own; the
  sums over all batches are taken when the figures are read.
* ``feed_line_stream`` types and validates feed lines one by one, into one table
  whose accepted and rejected lines lie apart.

Every query runs with ``trigger(availableNow=True)`` by default, processing
what has landed and stopping; run it with a processing-time trigger to keep
it going.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swingtake.functions import grid_cell, swing_flag
from swingtake.operators.cleaning import within_bounds
from swingtake.operators.decisions import (
    BUCKET_KEY,
    MIN_OBS,
    decision_features,
    decision_regret_columns,
    pitch_expected_values,
)
from swingtake.operators.run_values import feed_has_run_values, with_run_value
from swingtake.operators.small import freeze
from swingtake.sources import feed
from swingtake.sources.tables import PITCH_KEY

# Keeps large state on the executors' disks instead of in their memory.  A batch saves only
# what it changed, and a restart needs no more than the last versions.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "3",
}


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   files_per_trigger: int = 4) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def _run(writers, available_now: bool = True) -> list[StreamingQuery]:
    """Start the queries; those that only process what has landed are awaited."""
    queries = [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
    if available_now:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    return queries


class BatchTables:
    """Tables to which every micro-batch appends once.

    ``foreachBatch`` may hand over a batch again after a stop.  Each attempt writes a
    folder of its own and then a mark, and readers take one marked attempt per batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def append(self, name: str, batch: int, df: DataFrame) -> DataFrame:
        """Write the rows that a batch adds, and return them as written."""
        attempt = "a" + uuid.uuid4().hex
        path = f"{self.root}/{name}/batch={batch}/attempt={attempt}"
        df.write.parquet(path)
        (self.spark.createDataFrame([(batch, attempt)], "batch long, attempt string")
             .coalesce(1).write.mode("append").json(f"{self.root}/{name}-marks"))
        return self.spark.read.schema(df.schema).parquet(path)

    def rows(self, name: str, schema: str) -> DataFrame:
        """The rows of all batches, with their ``batch``."""
        whole = schema + ", batch long, attempt string"
        try:
            rows = self.spark.read.schema(whole).parquet(f"{self.root}/{name}")
            marks = self.spark.read.schema("batch long, attempt string").json(f"{self.root}/{name}-marks")
        except AnalysisException:       # no batch yet
            return self.spark.createDataFrame([], schema + ", batch long")
        chosen = marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return rows.join(F.broadcast(chosen), ["batch", "attempt"]).drop("attempt")


# Pitches ------------------------------------------------------------------------------------

BUCKET_SUMS = ("g_x int, g_z int, pitch_type string, balls int, strikes int, n_rows long, "
               "n_swing long, n_take long, sum_swing double, sum_take double")
BATTER_COUNTS = "batter long, g_x int, g_z int, pitch_type string, balls int, strikes int, is_swing int, n long"
DAILY_RECORDS = "game_date date, n_records long, last_loaded_at timestamp"
DAILY_FIRSTS = "game_date date, n_pitches long, n_swings long"


def _place() -> tuple[Column, Column]:
    """Where a landed record lies: its ``file``, as a hash of the path, and its ``row`` in it."""
    return F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")


def first_records(stream: DataFrame) -> DataFrame:
    """Where each pitch key's first record lies, of all and of those within the valid bounds.

    The state holds these places instead of whole records.  ``new`` and ``new_bounded``
    tell whether the batch at hand brought the key's first one: its time is then the
    latest at which the key was seen.
    """
    place, now = F.struct("src_order", *_place()), F.col("_now")
    good = F.col("_good")
    return (stream.select(*PITCH_KEY, place.alias("_place"), within_bounds().alias("_good"), F.current_timestamp().alias("_now"))
            .groupBy(*PITCH_KEY)
            .agg(F.min("_place").alias("first"), F.min(F.when(good, F.col("_place"))).alias("bounded"),
                 F.min(now).alias("_first_at"), F.min(F.when(good, now)).alias("_bounded_at"), F.max(now).alias("_last_at"))
            .select("first", "bounded", (F.col("_first_at") == F.col("_last_at")).alias("new"),
                    F.coalesce(F.col("_bounded_at") == F.col("_last_at"), F.lit(False)).alias("new_bounded")))


def new_places(firsts: DataFrame) -> DataFrame:
    """The places that a batch adds: ``is_first`` of all records of a key, ``is_first_bounded`` of those in bounds."""
    both = F.col("new") & F.col("new_bounded") & F.col("first").eqNullSafe(F.col("bounded"))
    return firsts.select(F.inline(F.array(*[
        F.struct(F.col(f"{at}.file"), F.col(f"{at}.row"), first.alias("is_first"), bounded.alias("is_first_bounded"))
        for at, first, bounded in (("first", F.col("new"), both), ("bounded", F.lit(False), F.col("new_bounded") & ~both))
    ]))).where("is_first OR is_first_bounded")


def records_at(places: DataFrame, landed: DataFrame) -> DataFrame:
    """The whole landed records at ``places``; only the files named there are read."""
    files = [r["file"] for r in places.select("file").distinct().collect()]
    file, row = _place()
    return landed.where(file.isin(files)).select("*", file, row).join(places, ["file", "row"]).drop("file", "row")


def pitch_landing_job(spark: SparkSession, landing_dir: str, schema: StructType, root: str,
                      checkpoint: str, files_per_trigger: int = 4, available_now: bool = True) -> BatchTables:
    """Run the pitch landing streams: first records, and what each batch adds to the figures."""
    tables = BatchTables(spark, root)
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)

    def add_firsts(updated: DataFrame, batch: int) -> None:
        places = tables.append("places", batch, new_places(updated))
        landed = spark.read.schema(schema).parquet(landing_dir)
        records = tables.append("records", batch, records_at(places, landed))
        bounded = records.where("is_first_bounded")
        tables.append("buckets", batch, bucket_sums(bounded))
        tables.append("batter_buckets", batch, batter_bucket_counts(bounded))
        tables.append("daily_firsts", batch, daily_first_records(records.where("is_first")))

    def add_days(updated: DataFrame, batch: int) -> None:
        tables.append("daily_records", batch, updated)

    days = daily_records(landing_stream(spark, landing_dir, schema, files_per_trigger))
    firsts = first_records(landing_stream(spark, landing_dir, schema, files_per_trigger))
    _run([rows.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(add)
          for name, rows, add in (("firsts", firsts, add_firsts), ("days", days, add_days))], available_now)
    return tables


def first_records_table(tables: BatchTables, schema: StructType, bounded: bool = False) -> DataFrame:
    """Every first record so far, as it landed."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    records = tables.rows("records", f"{ddl}, is_first boolean, is_first_bounded boolean")
    return records.where("is_first_bounded" if bounded else "is_first").select(*schema.fieldNames())


def _kept(first_bounded: DataFrame) -> DataFrame:
    return (first_bounded.where(F.col("pitch_type").isNotNull())
            .withColumn("is_swing", swing_flag("description"))
            .withColumn("g_x", grid_cell("plate_x"))
            .withColumn("g_z", grid_cell("plate_z")))


def bucket_sums(first_bounded: DataFrame) -> DataFrame:
    """Per bucket: kept rows and the count and sum of run values of each action."""
    swing_v = F.when(F.col("is_swing") == 1, F.col("delta_run_exp"))
    take_v = F.when(F.col("is_swing") == 0, F.col("delta_run_exp"))
    return _kept(first_bounded).groupBy(*BUCKET_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(swing_v).alias("n_swing"), F.count(take_v).alias("n_take"),
        F.sum(swing_v).alias("sum_swing"), F.sum(take_v).alias("sum_take"))


def bucket_values(tables: BatchTables, min_obs: int = MIN_OBS) -> DataFrame:
    """Bucket expected values from what all batches added."""
    sums = tables.rows("buckets", BUCKET_SUMS).groupBy(*BUCKET_KEY).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_swing", "n_take", "sum_swing", "sum_take")])
    return sums.select(
        *BUCKET_KEY, "n_rows", "n_swing", "n_take",
        F.when(F.col("n_swing") >= min_obs, F.col("sum_swing") / F.col("n_swing")).alias("ev_swing"),
        F.when(F.col("n_take") >= min_obs, F.col("sum_take") / F.col("n_take")).alias("ev_take"))


def batter_bucket_counts(first_bounded: DataFrame) -> DataFrame:
    """Per batter, bucket and action: kept rows."""
    return _kept(first_bounded).groupBy("batter", *BUCKET_KEY, "is_swing").agg(F.count(F.lit(1)).alias("n"))


def batter_regret(tables: BatchTables, schema: StructType, run_expectancy: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """Per batter: rows, costed rows, total regret and mean per 100 pitches.

    A row's regret depends only on its bucket and action, so the totals are the
    regret of each times the batter's rows.  A feed that never had a run value is
    valued by base-out states instead, from the first records.
    """
    firsts = first_records_table(tables, schema, bounded=True)
    if feed_has_run_values(firsts):
        counts = tables.rows("batter_buckets", BATTER_COUNTS).groupBy("batter", *BUCKET_KEY, "is_swing").agg(F.sum("n").alias("n"))
        regret = decision_regret_columns(pitch_expected_values(counts, freeze(bucket_values(tables, min_obs))))
    else:
        valued, _ = with_run_value(firsts.where(F.col("pitch_type").isNotNull()), first_records_table(tables, schema), run_expectancy)
        regret = decision_features(valued, min_obs).withColumn("n", F.lit(1).cast("long"))
    costed = F.col("decision_delta").isNotNull()
    per = regret.groupBy("batter").agg(
        F.sum("n").alias("n_pitches"),
        F.sum(F.when(costed, F.col("n")).otherwise(0)).alias("n_costed"),
        F.sum(F.col("n") * F.col("decision_delta")).alias("total_runs"))
    return per.select(
        "batter", F.col("n_pitches").cast("long"), F.col("n_costed").cast("long"), "total_runs",
        F.when(F.col("n_costed") > 0,
               F.lit(100.0) * F.col("total_runs") / F.col("n_costed")).alias("mean_per100"))


def daily_records(stream: DataFrame) -> DataFrame:
    """Per game date: every landed record and the latest landing time."""
    return stream.groupBy("game_date").agg(F.count(F.lit(1)).alias("n_records"),
                                           F.max("loaded_at").alias("last_loaded_at"))


def daily_first_records(firsts: DataFrame) -> DataFrame:
    """Per game date: distinct pitch keys and those whose first record is a swing."""
    return firsts.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.sum(swing_flag("description")).cast("long").alias("n_swings"))


def daily_decisions(tables: BatchTables) -> DataFrame:
    """One row per game date: its latest record counts, and the pitches that all batches added."""
    latest = tables.rows("daily_records", DAILY_RECORDS).groupBy("game_date").agg(
        F.max_by("n_records", "batch").alias("n_records"), F.max_by("last_loaded_at", "batch").alias("last_loaded_at"))
    firsts = tables.rows("daily_firsts", DAILY_FIRSTS).groupBy(F.col("game_date").alias("_date")).agg(
        F.sum("n_pitches").alias("n_pitches"), F.sum("n_swings").alias("n_swings"))
    return (latest.join(firsts, F.col("game_date").eqNullSafe(F.col("_date")), "left")
            .select("game_date", "n_records", F.coalesce("n_pitches", F.lit(0)).alias("n_pitches"),
                    F.coalesce("n_swings", F.lit(0)).alias("n_swings"), "last_loaded_at"))


# Feed lines -------------------------------------------------------------------------------

def feed_line_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                     checkpoint: str, files_per_trigger: int = 4, available_now: bool = True) -> None:
    """Type and validate landed feed lines; accepted and rejected ones lie apart in one table.

    Each line is judged once and on its own, and the file sink's log gives every
    line exactly once.
    """
    lines = feed.judged_lines(landing_stream(spark, landing_dir, schema, files_per_trigger))
    _run([lines.withColumn("accepted", F.col("reason").isNull())
          .writeStream.format("parquet").outputMode("append").partitionBy("accepted")
          .option("checkpointLocation", checkpoint).option("path", out_dir)], available_now)


def streamed_lines(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accepted lines and the quarantine of ``feed_line_stream``."""
    lines = spark.read.parquet(out_dir)
    return (lines.where("accepted = 'true'").select(*feed.LINE_COLUMNS, *feed.CELL_NAMES),
            lines.where("accepted = 'false'").select(*feed.LINE_COLUMNS, "reason", "bad_column", "raw_value"))
