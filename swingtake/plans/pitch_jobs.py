"""Jobs over the raw pitch records: scans, cleaning steps and scalar labels.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``pitches``, ``players``, ``run_expectancy`` and ``feed_rows``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingtake.functions import base_out_state, count_label, count_slot, grid_cell, swing_flag
from swingtake.operators import cleaning
from swingtake.operators.reports import player_names
from swingtake.operators.run_values import next_state_delta as state_delta_op
from swingtake.operators.run_values import run_expectancy_lookup as state_lookup_op
from swingtake.operators.run_values import with_run_value
from swingtake.plans.chain import DecisionChain
from swingtake.plans.sql import (
    BOUNDED_CTE,
    CLEANED_CTE,
    RAW_IMPUTED_CTE,
    STATE_DELTA_CTE,
    SWING_LABELS_SQL,
    VALUED_CTE,
)
from swingtake.sources import tables

log = logging.getLogger("swingtake")


# Bounds ----------------------------------------------------------------------

def bounds_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose speed, spin and plate location are within bounds."""
    return cleaning.bounds_filter(tables.read_pitches(spark, data_dir))


BOUNDS_FILTER_SQL = "WITH " + BOUNDED_CTE + " SELECT * FROM bounded"


def group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw records with missing measurements filled by the pitch type's median."""
    return cleaning.group_median_impute(tables.read_pitches(spark, data_dir))


GROUP_MEDIAN_IMPUTE_SQL = "WITH " + RAW_IMPUTED_CTE + " SELECT * FROM raw_imputed"


def approx_group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As group_median_impute with sketch-based medians for large groups."""
    return cleaning.approx_group_median_impute(tables.read_pitches(spark, data_dir))


def dedup_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered record (smallest src_order) of every pitch key."""
    return cleaning.first_delivered(tables.read_pitches(spark, data_dir))


DEDUP_PITCHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                               ORDER BY src_order) AS rn FROM pitches) WHERE rn = 1
"""


def drop_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that have both plate coordinates."""
    return cleaning.drop_missing_location(tables.read_pitches(spark, data_dir))


DROP_MISSING_LOCATION_SQL = """
SELECT * FROM pitches
WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL AND NOT isnan(plate_x) AND NOT isnan(plate_z)
"""


def clean_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded, imputed, deduplicated pitches, written as a stage table."""
    chain = DecisionChain(spark, data_dir)
    cleaned = chain.cleaned()
    log.info("cleaned pitches: %d rows", chain.counts["cleaned"])
    return cleaned


CLEAN_PITCHES_SQL = "WITH " + CLEANED_CTE + " SELECT * FROM cleaned"


# Labels ----------------------------------------------------------------------

def swing_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swing (1) or take (0) of every raw record from its exact result label."""
    p = tables.read_pitches(spark, data_dir)
    return p.select("src_order", "description", swing_flag("description").alias("is_swing"))


SWING_FLAG_SQL = f"""
SELECT src_order, description,
  CASE WHEN description IN ({SWING_LABELS_SQL}) THEN 1 ELSE 0 END AS is_swing
FROM pitches
"""


def base_out_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-out state key of every raw record, e.g. 101_2."""
    p = tables.read_pitches(spark, data_dir)
    return p.select("src_order", base_out_state().alias("state"))


BASE_OUT_STATE_SQL = """
SELECT src_order,
  (CASE WHEN on_1b IS NOT NULL AND on_1b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN on_2b IS NOT NULL AND on_2b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN on_3b IS NOT NULL AND on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
  CAST(outs_when_up AS VARCHAR) AS state
FROM pitches
"""


def grid_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.3 ft grid cell of every raw record's plate location."""
    p = tables.read_pitches(spark, data_dir)
    return p.select("src_order", grid_cell("plate_x").alias("g_x"), grid_cell("plate_z").alias("g_z"))


GRID_BUCKET_SQL = """
SELECT src_order,
  CASE WHEN isnan(plate_x) THEN NULL ELSE CAST(floor(plate_x / 0.3) AS INTEGER) END AS g_x,
  CASE WHEN isnan(plate_z) THEN NULL ELSE CAST(floor(plate_z / 0.3) AS INTEGER) END AS g_z
FROM pitches
"""


def count_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball-strike count text of every raw record, e.g. 3-2."""
    p = tables.read_pitches(spark, data_dir)
    return p.select("src_order", "balls", "strikes", count_label().alias("count_label"))


COUNT_LABEL_SQL = """
SELECT src_order, balls, strikes, CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count_label
FROM pitches
"""


def count_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display slot of each ball-strike count that occurs in the pitches."""
    p = tables.read_pitches(spark, data_dir).select("balls", "strikes").distinct()
    label = count_label()
    return p.select("balls", "strikes", label.alias("count_label"), count_slot(label).alias("slot"))


COUNT_DISPLAY_ORDER_SQL = """
SELECT balls, strikes, CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count_label,
  CAST(coalesce(list_position(['0-0', '1-0', '0-1', '1-1', '2-1', '1-2', '3-1', '2-2', '3-2'],
       CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR)) - 1, 9) AS INTEGER) AS slot
FROM (SELECT DISTINCT balls, strikes FROM pitches)
"""


def player_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and case-folded name of every registered player."""
    return player_names(tables.read_players(spark, data_dir))


PLAYER_FULL_NAME_SQL = """
SELECT key_mlbam, name_first || ' ' || name_last AS full_name,
  lower(name_first || ' ' || name_last) AS name_lower
FROM players
"""


# Scans -----------------------------------------------------------------------

def season_range_scan(spark: SparkSession, data_dir: str,
                      lo: str = "2022-03-31", hi: str = "2022-10-15") -> DataFrame:
    """Raw records of a game-date range, both ends included; by default the 2022 season."""
    return tables.season_range(tables.read_pitches(spark, data_dir), lo, hi)


SEASON_RANGE_SCAN_SQL = """
SELECT * FROM pitches WHERE game_date BETWEEN DATE '2022-03-31' AND DATE '2022-10-15'
"""


def season_union(spark: SparkSession, data_dir: str, parts=None) -> DataFrame:
    """Date ranges appended by column name; ``parts`` lists (from, to, columns), by default the three seasons."""
    return tables.season_union(tables.read_pitches(spark, data_dir), parts)


SEASON_UNION_SQL = """
SELECT * FROM pitches WHERE game_date BETWEEN DATE '2022-03-31' AND DATE '2022-10-15'
UNION ALL SELECT * FROM pitches WHERE game_date BETWEEN DATE '2023-03-30' AND DATE '2023-10-01'
UNION ALL SELECT * FROM pitches WHERE game_date BETWEEN DATE '2024-03-28' AND DATE '2024-10-01'
"""


def ingest_seasons(spark: SparkSession, data_dir: str, ranges=tables.DEFAULT_SEASON_RANGES) -> DataFrame:
    """Raw pitch table of several date ranges, written partitioned by season."""
    chain = DecisionChain(spark, data_dir, ranges=ranges)
    raw = chain.raw()
    log.info("raw pitch table: %d rows", chain.counts["raw"])
    return raw.select(*tables.PITCH_COLUMNS)


INGEST_SEASONS_SQL = SEASON_UNION_SQL


def run_expectancy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated base-out run expectancy table keyed by state."""
    return tables.run_expectancy_states(tables.read_run_expectancy(spark, data_dir))


RUN_EXPECTANCY_SCAN_SQL = """
SELECT base_state || '_' || CAST(outs AS VARCHAR) AS state, base_state, outs, run_exp
FROM run_expectancy
"""


# Run values ------------------------------------------------------------------

def next_state_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-expectancy change to the next pitch's state in the half-inning."""
    return state_delta_op(tables.read_pitches(spark, data_dir),
                          tables.read_run_expectancy(spark, data_dir))


NEXT_STATE_DELTA_SQL = "WITH " + STATE_DELTA_CTE + """
SELECT src_order, game_pk, at_bat_number, pitch_number, pre_state, post_state,
  re_pre, re_post, delta_re FROM state_deltas
"""


def run_expectancy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned pitch: state, its run expectancy and the state-based run value."""
    chain = DecisionChain(spark, data_dir)
    return state_lookup_op(chain.cleaned(), chain.pitches(), chain.run_expectancy()).select(
        "src_order", "state", "re_pre", "delta_re")


RUN_EXPECTANCY_LOOKUP_SQL = "WITH " + CLEANED_CTE + "," + STATE_DELTA_CTE + """
SELECT c.src_order,
  (CASE WHEN c.on_1b IS NOT NULL AND c.on_1b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN c.on_2b IS NOT NULL AND c.on_2b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN c.on_3b IS NOT NULL AND c.on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
  CAST(c.outs_when_up AS VARCHAR) AS state,
  s.run_exp AS re_pre, d.delta_re
FROM cleaned c
LEFT JOIN re_states s ON s.state = (CASE WHEN c.on_1b IS NOT NULL AND c.on_1b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN c.on_2b IS NOT NULL AND c.on_2b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN c.on_3b IS NOT NULL AND c.on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
  CAST(c.outs_when_up AS VARCHAR)
LEFT JOIN state_deltas d ON c.game_pk = d.game_pk AND c.at_bat_number = d.at_bat_number
  AND c.pitch_number = d.pitch_number
"""


def run_value_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value of every cleaned pitch and the table-wide source it came from."""
    chain = DecisionChain(spark, data_dir)
    valued, source = with_run_value(chain.cleaned(), chain.pitches(), chain.run_expectancy())
    return valued.select("src_order", "delta_re", F.lit(source).alias("source"))


RUN_VALUE_SOURCE_SQL = "WITH " + VALUED_CTE + " SELECT src_order, delta_re, source FROM valued"


def run_value_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed run value against state-table run value, per base-out state."""
    chain = DecisionChain(spark, data_dir)
    both = state_lookup_op(chain.cleaned(), chain.pitches(), chain.run_expectancy(), keep=["delta_run_exp"])
    has_both = F.col("delta_run_exp").isNotNull() & F.col("delta_re").isNotNull()
    return both.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.count("delta_run_exp").alias("n_feed"),
        F.count("delta_re").alias("n_states"),
        F.avg("delta_run_exp").alias("mean_feed"),
        F.avg("delta_re").alias("mean_states"),
        F.avg(F.when(has_both, F.abs(F.col("delta_run_exp") - F.col("delta_re")))).alias("mean_abs_diff"),
    )


RUN_VALUE_SOURCE_COMPARISON_SQL = "WITH " + CLEANED_CTE + "," + STATE_DELTA_CTE + """,
looked AS (
  SELECT c.src_order, c.delta_run_exp,
    (CASE WHEN c.on_1b IS NOT NULL AND c.on_1b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN c.on_2b IS NOT NULL AND c.on_2b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN c.on_3b IS NOT NULL AND c.on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
    CAST(c.outs_when_up AS VARCHAR) AS state, d.delta_re
  FROM cleaned c LEFT JOIN state_deltas d ON c.game_pk = d.game_pk
    AND c.at_bat_number = d.at_bat_number AND c.pitch_number = d.pitch_number
)
SELECT state, count(*) AS n_pitches, count(delta_run_exp) AS n_feed, count(delta_re) AS n_states,
  avg(delta_run_exp) AS mean_feed, avg(delta_re) AS mean_states,
  avg(CASE WHEN delta_run_exp IS NOT NULL AND delta_re IS NOT NULL
      THEN abs(delta_run_exp - delta_re) END) AS mean_abs_diff
FROM looked GROUP BY state
"""


# Audits ----------------------------------------------------------------------

_VERSION_COLUMNS = [c for c in tables.PITCH_COLUMNS if c not in ("src_order", "loaded_at")]


def redelivered_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch keys delivered more than once: records, versions, landing times.

    Versions are distinct structs of all columns but ``src_order`` and
    ``loaded_at``; Spark compares struct fields with null equal to null and
    NaN equal to NaN.  One shuffle brings the records of a key together; there
    they are counted, and only those of repeated keys are compared.
    """
    key = list(tables.PITCH_KEY)
    version = F.struct(*[F.col(c) for c in _VERSION_COLUMNS if c not in key])
    counted = (tables.read_pitches(spark, data_dir).repartition(*key)
               .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key))))
    return (counted.where(F.col("_n") >= 2).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct(version).alias("n_versions"),
                 F.min("src_order").alias("first_src_order"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .withColumn("corrected", F.col("n_versions") > 1))


REDELIVERED_PITCHES_SQL = f"""
WITH versions AS (
  SELECT game_pk, at_bat_number, pitch_number, count(*) AS n_versions
  FROM (SELECT DISTINCT {", ".join(_VERSION_COLUMNS)} FROM pitches)
  GROUP BY game_pk, at_bat_number, pitch_number
)
SELECT p.game_pk, p.at_bat_number, p.pitch_number, count(*) AS n_records,
  any_value(v.n_versions) AS n_versions, min(p.src_order) AS first_src_order,
  min(p.loaded_at) AS first_loaded_at, max(p.loaded_at) AS last_loaded_at,
  any_value(v.n_versions) > 1 AS corrected
FROM pitches p JOIN versions v USING (game_pk, at_bat_number, pitch_number)
GROUP BY p.game_pk, p.at_bat_number, p.pitch_number
HAVING count(*) >= 2
"""


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from game to landing, split into first deliveries and re-deliveries."""
    p = tables.read_pitches(spark, data_dir).select(*tables.PITCH_KEY, "src_order",
                                                    "game_date", "loaded_at")
    # One shuffle on the pitch key (a handful of records each) marks first deliveries.
    first = F.min("src_order").over(Window.partitionBy(*tables.PITCH_KEY))
    tagged = p.withColumn("_is_first", F.col("src_order") == first)
    lag = F.datediff(F.to_date("loaded_at"), F.col("game_date")).cast("int")
    return tagged.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("_is_first"), 1)).alias("n_first"),
        F.count(F.when(~F.col("_is_first"), 1)).alias("n_redelivered"),
    )


LATE_ARRIVAL_LAG_SQL = """
SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - game_date AS INTEGER) AS lag_days,
  count(*) AS n_records,
  count(CASE WHEN rn = 1 THEN 1 END) AS n_first,
  count(CASE WHEN rn > 1 THEN 1 END) AS n_redelivered
FROM (SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                                   ORDER BY src_order) AS rn FROM pitches)
GROUP BY 1
"""


def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct batters and pitchers per season and game type."""
    p = tables.read_pitches(spark, data_dir)
    return p.groupBy(F.year("game_date").alias("season"), "game_type").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("batter", 0.01).alias("batters"),
        F.approx_count_distinct("pitcher", 0.01).alias("pitchers"),
    )
