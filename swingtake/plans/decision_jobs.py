"""Jobs of the decision stage: bucket values, fallbacks, regret and features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.functions import grid_cell
from swingtake.operators import decisions as dec
from swingtake.operators.bucket_schemes import scheme_backtest
from swingtake.operators.cleaning import within_bounds
from swingtake.operators.reports import MIN_PITCHES
from swingtake.operators.reports import qualified_batters as qualified_op
from swingtake.operators.reports import qualified_pitches as qualified_pitches_op
from swingtake.operators.run_values import with_run_value
from swingtake.operators.small import freeze
from swingtake.plans.chain import DecisionChain
from swingtake.plans.sql import KEPT_CTE
from swingtake.sources.tables import DEFAULT_SEASON_RANGES, PITCH_KEY

log = logging.getLogger("swingtake")


def _kept(chain: DecisionChain) -> DataFrame:
    valued, _ = with_run_value(chain.cleaned(), chain.pitches(), chain.run_expectancy())
    return dec.kept_rows(valued)


def _buckets(chain: DecisionChain) -> DataFrame:
    return freeze(dec.bucket_expected_values(_kept(chain), chain.min_obs))


def bucket_expected_values(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """Per location-pitch type-count bucket: row counts and swing/take values."""
    return _buckets(DecisionChain(spark, data_dir, min_obs))


BUCKET_EXPECTED_VALUES_SQL = "WITH " + KEPT_CTE + " SELECT * FROM buckets"


def sparse_bucket_fallback(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """League fallback values: qualifying bucket values weighted by their rows."""
    return dec.sparse_bucket_fallback(_buckets(DecisionChain(spark, data_dir, min_obs)))


SPARSE_BUCKET_FALLBACK_SQL = "WITH " + KEPT_CTE + " SELECT * FROM fallback"


def pitch_expected_values(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """Every kept pitch with the swing and take values of its bucket or the fallback."""
    chain = DecisionChain(spark, data_dir, min_obs)
    kept = _kept(chain)
    evs = dec.pitch_expected_values(kept, freeze(dec.bucket_expected_values(kept, chain.min_obs)))
    return evs.select("src_order", *PITCH_KEY, "is_swing", "ev_swing", "ev_take",
                      "swing_own", "take_own")


PITCH_EXPECTED_VALUES_SQL = "WITH " + KEPT_CTE + """
SELECT src_order, game_pk, at_bat_number, pitch_number, is_swing, ev_swing, ev_take,
  swing_own, take_own FROM pitch_evs
"""


def decision_regret(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """Cost of each kept pitch's choice against the better action."""
    chain = DecisionChain(spark, data_dir, min_obs)
    kept = _kept(chain)
    evs = dec.pitch_expected_values(kept, freeze(dec.bucket_expected_values(kept, chain.min_obs)))
    return dec.decision_regret_columns(evs).select(
        *PITCH_KEY, "chosen_ev", "best_ev", "decision_delta")


DECISION_REGRET_SQL = "WITH " + KEPT_CTE + """
SELECT game_pk, at_bat_number, pitch_number, chosen_ev, best_ev,
  chosen_ev - best_ev AS decision_delta FROM regret
"""


def decision_features(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """The feature table, written as a stage table and read back."""
    chain = DecisionChain(spark, data_dir, min_obs)
    features = chain.features()
    log.info("feature rows: %d", chain.counts["features"])
    return features


DECISION_FEATURES_SQL = "WITH " + KEPT_CTE + " SELECT * FROM features"


def distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batters of the feature table with their row counts."""
    f = DecisionChain(spark, data_dir).features()
    return f.groupBy("batter").agg(F.count(F.lit(1)).alias("n_rows"))


DISTINCT_BATTERS_SQL = "WITH " + KEPT_CTE + """
SELECT batter, count(*) AS n_rows FROM features GROUP BY batter
"""


def bucket_coverage(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """Buckets and rows with their own swing/take values, per pitch type and count."""
    b = _buckets(DecisionChain(spark, data_dir, min_obs))
    both = F.col("ev_swing").isNotNull() & F.col("ev_take").isNotNull()
    return b.groupBy("pitch_type", "balls", "strikes").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count("ev_swing").alias("n_swing_ev"),
        F.count("ev_take").alias("n_take_ev"),
        F.count(F.when(both, 1)).alias("n_both"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(both, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_both"),
    )


BUCKET_COVERAGE_SQL = "WITH " + KEPT_CTE + """
SELECT pitch_type, balls, strikes, count(*) AS n_buckets, count(ev_swing) AS n_swing_ev,
  count(ev_take) AS n_take_ev,
  count(CASE WHEN ev_swing IS NOT NULL AND ev_take IS NOT NULL THEN 1 END) AS n_both,
  CAST(sum(n_rows) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(CASE WHEN ev_swing IS NOT NULL AND ev_take IS NOT NULL THEN n_rows END), 0)
       AS BIGINT) AS rows_both
FROM buckets GROUP BY pitch_type, balls, strikes
"""


def bucket_scheme_backtest(spark: SparkSession, data_dir: str, min_obs: int = dec.MIN_OBS) -> DataFrame:
    """Whether pooling pitches outside the strike zone predicts unseen seasons better than the grid."""
    kept = _kept(DecisionChain(spark, data_dir, min_obs)).withColumn("season", F.year("game_date"))
    return scheme_backtest(kept, min_obs)


BUCKET_SCHEME_BACKTEST_SQL = "WITH " + KEPT_CTE + """,
sides AS (SELECT *, greatest(abs(plate_x) - 0.83, 0) AS dx, greatest(1.5 - plate_z, plate_z - 3.5, 0) AS dz FROM kept),
dated AS (SELECT *, CAST(year(game_date) AS INTEGER) AS season, sqrt(dx * dx + dz * dz) AS d FROM sides),
placed AS (
  SELECT *, 'grid' AS scheme, g_x || '/' || g_z AS place FROM dated
  UNION ALL SELECT *, 'single', CASE WHEN d > 0 THEN 'outside' ELSE g_x || '/' || g_z END FROM dated
  UNION ALL SELECT *, 'bands', CASE WHEN d > 0 THEN 'band ' || CAST(floor(d / 0.3) AS INTEGER) ELSE g_x || '/' || g_z END FROM dated),
learned AS (
  SELECT scheme, t.season, place, pitch_type, balls, strikes, count(*) AS weight,
    CASE WHEN count(delta_re) FILTER (is_swing = 1) >= 30 THEN avg(delta_re) FILTER (is_swing = 1) END AS swing,
    CASE WHEN count(delta_re) FILTER (is_swing = 0) >= 30 THEN avg(delta_re) FILTER (is_swing = 0) END AS take
  FROM placed p JOIN (SELECT DISTINCT season FROM dated) t ON p.season <> t.season
  WHERE pitch_type IS NOT NULL AND balls IS NOT NULL AND strikes IS NOT NULL GROUP BY ALL),
league AS (
  SELECT scheme, season, sum(weight * swing) / sum(weight) FILTER (swing IS NOT NULL) AS any_swing,
    sum(weight * take) / sum(weight) FILTER (take IS NOT NULL) AS any_take FROM learned GROUP BY ALL),
scored AS (
  SELECT scheme, season, delta_re, CASE WHEN is_swing = 1 THEN swing ELSE take END AS own,
    coalesce(own, CASE WHEN is_swing = 1 THEN any_swing ELSE any_take END) AS predicted
  FROM placed LEFT JOIN learned USING (scheme, season, place, pitch_type, balls, strikes) LEFT JOIN league USING (scheme, season))
SELECT scheme, season, count(delta_re) AS n_rows, count(delta_re) FILTER (predicted IS NOT NULL) AS n_predicted,
  count(delta_re) FILTER (own IS NOT NULL) AS n_own, avg((delta_re - predicted) * (delta_re - predicted)) AS mse
FROM scored GROUP BY scheme, season
"""


def qualified_batters(spark: SparkSession, data_dir: str, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Batters with at least ``min_pitches`` feature rows."""
    return qualified_op(DecisionChain(spark, data_dir).features(), min_pitches)


QUALIFIED_BATTERS_SQL = "WITH " + KEPT_CTE + """
SELECT batter, count(*) AS n_pitches FROM features GROUP BY batter HAVING count(*) >= 1000
"""


def qualified_pitches(spark: SparkSession, data_dir: str, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Feature rows of batters with at least ``min_pitches`` feature rows."""
    return qualified_pitches_op(DecisionChain(spark, data_dir).features(), min_pitches)


QUALIFIED_PITCHES_SQL = "WITH " + KEPT_CTE + """
SELECT * FROM features WHERE batter IN (
  SELECT batter FROM features GROUP BY batter HAVING count(*) >= 1000)
"""


def stage_counts(spark: SparkSession, data_dir: str, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Row counts at each stage from raw pitches to qualified batters.

    The raw table is read once, and the features once by batter and once by bucket.
    """
    chain = DecisionChain(spark, data_dir)
    features = chain.features()
    # A row in two overlapping ranges counts once per range, as in the raw season table.
    ranges = [F.count(F.when(F.col("game_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")), 1))
              for lo, hi in DEFAULT_SEASON_RANGES]
    raw = chain.pitches().agg(
        F.count(F.lit(1)).alias("raw"), sum(ranges[1:], ranges[0]).alias("in_seasons"),
        F.count(F.when(within_bounds(), 1)).alias("bounded")).first()
    chain.cleaned()
    per_batter = features.groupBy("batter").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_swing") == 1, 1)).alias("swings"))
    kept = per_batter.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("features"), F.coalesce(F.sum("swings"), F.lit(0)).alias("swings"),
        F.count(F.when(F.col("n") >= min_pitches, 1)).alias("qualified")).first()
    buckets = (features.select(grid_cell("plate_x").alias("g_x"), grid_cell("plate_z").alias("g_z"),
                               "pitch_type", "balls", "strikes").distinct().count())
    rows = [("raw", raw["raw"]), ("in_seasons", raw["in_seasons"]), ("bounded", raw["bounded"]),
            ("cleaned", chain.counts["cleaned"]), ("features", kept["features"]), ("swings", kept["swings"]),
            ("buckets", buckets), ("qualified_batters", kept["qualified"])]
    for stage, n in rows:
        log.info("stage %s: %d rows", stage, n)
    return spark.createDataFrame(rows, "stage string, n_rows long")


STAGE_COUNTS_SQL = "WITH " + KEPT_CTE + """
SELECT 'raw' AS stage, count(*) AS n_rows FROM pitches
UNION ALL SELECT 'in_seasons', count(*) FROM pitches
  WHERE game_date BETWEEN DATE '2022-03-31' AND DATE '2022-10-15'
     OR game_date BETWEEN DATE '2023-03-30' AND DATE '2023-10-01'
     OR game_date BETWEEN DATE '2024-03-28' AND DATE '2024-10-01'
UNION ALL SELECT 'bounded', count(*) FROM bounded
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'features', count(*) FROM features
UNION ALL SELECT 'swings', count(*) FROM features WHERE is_swing = 1
UNION ALL SELECT 'buckets', count(*) FROM (
  SELECT DISTINCT CAST(floor(plate_x / 0.3) AS INTEGER), CAST(floor(plate_z / 0.3) AS INTEGER),
    pitch_type, balls, strikes FROM features)
UNION ALL SELECT 'qualified_batters', count(*) FROM (
  SELECT batter FROM features GROUP BY batter HAVING count(*) >= 1000)
"""
