"""The raw pitch table as headed CSV files, read and written without loss.

Cells may hold commas, quotes, backslashes and line breaks.  Files may order their
columns differently: columns are found by the names in each file's own header.
Every column has a declared type; none is inferred.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.sources.tables import union_by_name

PITCH_TYPES = {
    "src_order": "bigint", "game_pk": "bigint", "game_date": "date", "game_type": "string", "at_bat_number": "int",
    "pitch_number": "int", "batter": "bigint", "pitcher": "bigint", "stand": "string", "p_throws": "string",
    "pitch_type": "string", "release_speed": "double", "release_spin_rate": "double", "release_extension": "double",
    "plate_x": "double", "plate_z": "double", "pitch_zone": "int", "balls": "int", "strikes": "int", "outs_when_up": "int",
    "on_1b": "bigint", "on_2b": "bigint", "on_3b": "bigint", "inning": "int", "inning_topbot": "string",
    "description": "string", "pa_result": "string", "des": "string", "delta_run_exp": "double", "home_team": "string",
    "away_team": "string", "loaded_at": "timestamp",
}
# Quotes are doubled, and every cell is quoted, so a lone carriage return is kept too.
_CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file whose cells may hold line breaks is read by one task, so written files stay small.
RECORDS_PER_FILE = 250_000


def write_pitch_csv(pitches: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``pitches`` to a new folder of headed CSV files, columns in the given order.

    No file has more than ``RECORDS_PER_FILE`` records, however large the partitions are.
    """
    columns = columns or pitches.columns
    (pitches.select(*[F.col(c).cast("string") for c in columns])
     .write.options(**_CSV, quoteAll="true", maxRecordsPerFile=RECORDS_PER_FILE).csv(path))


def _typed(name: str, kind: str) -> Column:
    """A cell as its type; a missing cell, and one that is no such value, is null."""
    cell = F.when(F.length(name) > 0, F.col(name))
    if kind == "string":
        return cell
    if kind in ("int", "bigint"):       # some writers give ids of nullable columns as 123.0
        return F.regexp_replace(F.trim(cell), r"\.0+\z", "").try_cast(kind)
    value = F.trim(cell).try_cast(kind)
    return F.when(~F.isnan(value), value) if kind == "double" else value


def _header_groups(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Files with the same first line, together."""
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
             .where("block = 0"))
    first = lines.withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = defaultdict(list)
    for file, header in first.collect():        # one row for each file
        groups[header].append(file)
    return [sorted(files) for _, files in sorted(groups.items())]


def read_pitch_csv(spark: SparkSession, paths: str | list[str], types: dict[str, str] | None = None) -> DataFrame:
    """The records of headed CSV files as typed rows, one for each record.

    A column that a file lacks is null and other columns are left out.  Null, NaN
    and empty text come back as null; all other text is kept as it is, blanks and
    line breaks included.  Files without a header line give no rows.
    """
    types = types or PITCH_TYPES
    parts = []
    for files in _header_groups(spark, [paths] if isinstance(paths, str) else list(paths)):
        read = spark.read.options(**_CSV, multiLine="true", inferSchema="false").csv(files)
        parts.append(read.select(*[_typed(c, kind).alias(c) if c in read.columns else F.lit(None).cast(kind).alias(c)
                                   for c, kind in types.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in types.items()))
    return union_by_name(parts)
