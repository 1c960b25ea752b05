"""Readers for the pitch feed and its lookups, and date-range scans.

Tables are Parquet and are read with their stored schema; filters and column
choices made later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order of the typed raw pitch table.
PITCH_COLUMNS = (
    "src_order", "game_pk", "game_date", "game_type", "at_bat_number", "pitch_number",
    "batter", "pitcher", "stand", "p_throws", "pitch_type", "release_speed",
    "release_spin_rate", "release_extension", "plate_x", "plate_z", "pitch_zone",
    "balls", "strikes", "outs_when_up", "on_1b", "on_2b", "on_3b", "inning",
    "inning_topbot", "description", "pa_result", "des", "delta_run_exp",
    "home_team", "away_team", "loaded_at",
)

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

MEASUREMENTS = ("release_speed", "release_spin_rate", "release_extension", "plate_x", "plate_z")

# Regular-season date ranges of the three seasons the analysis covers.
DEFAULT_SEASON_RANGES = (
    ("2022-03-31", "2022-10-15"),
    ("2023-03-30", "2023-10-01"),
    ("2024-03-28", "2024-10-01"),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitches")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def read_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_expectancy")


def read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def season_range(pitches: DataFrame, lo="2022-03-31", hi="2022-10-15") -> DataFrame:
    """Rows with ``lo <= game_date <= hi``; every column and row kept as is.

    On a table partitioned by season or date the range prunes partitions.
    """
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    if lo_d > hi_d:
        raise ValueError(f"empty date range: {lo_d} is after {hi_d}")
    return pitches.where(F.col("game_date").between(F.lit(lo_d), F.lit(hi_d)))


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    """Append row sets by column name; a column a part lacks becomes null."""
    if not parts:
        raise ValueError("nothing to union: the list of parts is empty")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def season_union(pitches: DataFrame, parts=None) -> DataFrame:
    """Union of date-range parts, each projected on its own columns.

    ``parts`` is a list of ``(lo, hi, columns)``; ``columns=None`` keeps all.
    Output columns are ordered by first appearance across the parts and keep
    the types of ``pitches``.
    """
    if parts is None:
        parts = [(lo, hi, None) for lo, hi in DEFAULT_SEASON_RANGES]
    if not parts:
        raise ValueError("season_union needs at least one part")
    frames = []
    for lo, hi, cols in parts:
        part = season_range(pitches, lo, hi)
        frames.append(part if cols is None else part.select(*cols))
    return union_by_name(frames)


def ingest_seasons(pitches: DataFrame, ranges=DEFAULT_SEASON_RANGES) -> DataFrame:
    """Raw pitch table of several game-date ranges, appended in turn.

    A row in two overlapping ranges appears once per range, as a union of
    separate fetches would give.
    """
    ranges = list(ranges)
    if not ranges:
        raise ValueError("ingest_seasons needs at least one date range")
    return union_by_name([season_range(pitches, lo, hi) for lo, hi in ranges])


def write_raw_by_season(raw: DataFrame, path: str) -> None:
    """Write the raw table partitioned by season, replacing an earlier run."""
    (raw.withColumn("season", F.year("game_date"))
        .repartition("season", "game_pk")
        .write.mode("overwrite").partitionBy("season").parquet(path))


def run_expectancy_states(run_expectancy: DataFrame, check: bool = True) -> DataFrame:
    """The base-out table keyed by ``state`` (``base_state`` + '_' + outs).

    With ``check`` the 24-row table is validated first; the check reads the
    table once, which is cheap for a lookup of this size.
    """
    out = run_expectancy.select(
        F.concat(F.col("base_state"), F.lit("_"), F.col("outs").cast("string")).alias("state"),
        F.col("base_state"),
        F.col("outs").cast("int").alias("outs"),
        F.col("run_exp").cast("double").alias("run_exp"),
    )
    if check:
        validate_run_expectancy(out)
    return out


def validate_run_expectancy(states: DataFrame) -> None:
    """Fail unless all 24 base-out states occur exactly once with a value."""
    row = states.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("base_state", "outs").alias("n_states"),
        F.sum(F.when(~F.col("base_state").rlike("^[01]{3}$") | F.col("base_state").isNull(), 1)
              .otherwise(0)).alias("bad_base"),
        F.sum(F.when(~F.col("outs").isin(0, 1, 2) | F.col("outs").isNull(), 1)
              .otherwise(0)).alias("bad_outs"),
        F.sum(F.when(F.col("run_exp").isNull(), 1).otherwise(0)).alias("null_values"),
    ).first()
    problems = []
    if row["n"] != 24:
        problems.append(f"{row['n']} rows instead of 24")
    if row["n_states"] != row["n"]:
        problems.append("a (base_state, outs) pair is repeated")
    if row["bad_base"]:
        problems.append("base_state must be three characters of 0 or 1")
    if row["bad_outs"]:
        problems.append("outs must be 0, 1 or 2")
    if row["null_values"]:
        problems.append("run_exp is missing")
    if not problems and row["n_states"] != 24:
        problems.append("a base-out state is missing")
    if problems:
        raise ValueError("invalid run expectancy table: " + "; ".join(problems))
