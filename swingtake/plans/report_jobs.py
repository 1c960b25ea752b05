"""Observed decision reports: centred scores, boards, count comparisons, breakdowns.

The score of a pitch is ``pred = 100 * decision_delta`` (runs per 100
pitches); no model is involved.  All reports read the feature stage table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.functions import base_out_state, grid_cell, round_hundredths
from swingtake.operators import reports as rep
from swingtake.operators.ordering import positions
from swingtake.operators.small import freeze, small_lookup
from swingtake.plans.chain import DecisionChain
from swingtake.plans.sql import KEPT_CTE, SCORED_CTE
from swingtake.session import work_root
from swingtake.sources.export import read_board_lines, write_boards

log = logging.getLogger("swingtake")

_PRED_SQL = "WITH " + KEPT_CTE + ", scored AS (SELECT *, 100.0 * decision_delta AS pred FROM features)"


def _scored(chain: DecisionChain) -> DataFrame:
    return rep.with_scores(chain.features())


def busiest_batter(features: DataFrame, named_only: DataFrame | None = None) -> int:
    """The batter with the most feature rows, ties to the smaller id.

    Used as the default subject of the single-batter reports.  With
    ``named_only`` (a ``batter, batter_name`` table) only named batters count.
    """
    per = features.groupBy("batter").agg(F.count(F.lit(1)).alias("n"))
    if named_only is not None:
        per = per.join(named_only.where(F.col("batter_name").isNotNull()).select("batter"),
                       "batter", "left_semi")
    row = per.orderBy(F.desc("n"), F.asc("batter")).select("batter").first()
    if row is None:
        raise ValueError("no feature rows")
    return int(row["batter"])


def default_lookup_name(chain: DecisionChain) -> str:
    """A name to look up: the busiest named batter's."""
    features = chain.features()
    named = rep.attach_names(features.select("batter").distinct(), chain.players())
    batter = busiest_batter(features, named)
    name = named.where(F.col("batter") == batter).select("batter_name").first()["batter_name"]
    return name


# Per-row scores ------------------------------------------------------------------

def per100_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's decision cost per 100 pitches, and rounded to hundredths."""
    f = DecisionChain(spark, data_dir).features()
    per100 = F.col("decision_delta") * F.lit(100.0)
    return f.select("src_order", per100.alias("per100"), round_hundredths(per100).alias("rounded"))


PER100_ROUNDING_SQL = "WITH " + KEPT_CTE + """
SELECT src_order, 100.0 * decision_delta AS per100,
  round_even(100.0 * decision_delta * 100, 0) / 100 AS rounded FROM features
"""


def league_centering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's per-100 value centred on the league mean and rounded."""
    s = _scored(DecisionChain(spark, data_dir))
    return s.select("src_order", "batter", "pred", "league_mean", "score")


LEAGUE_CENTERING_SQL = "WITH " + SCORED_CTE + """
SELECT src_order, batter, pred, league_mean, score FROM centred
"""


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's batter name from the player register."""
    chain = DecisionChain(spark, data_dir)
    f = chain.features().select("src_order", "batter")
    return rep.attach_names(f, chain.players()).select("src_order", "batter", "batter_name")


ATTACH_NAMES_SQL = "WITH " + SCORED_CTE + """
SELECT f.src_order, f.batter, n.batter_name FROM features f LEFT JOIN names n ON f.batter = n.key_mlbam
"""


# Batter means and boards ---------------------------------------------------------

def batter_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean centred observed value per named batter, no pitch threshold."""
    chain = DecisionChain(spark, data_dir)
    return rep.batter_mean_scores(_scored(chain), chain.players())


BATTER_MEAN_SCORE_SQL = "WITH " + SCORED_CTE + """
SELECT batter, batter_name, n_pitches, decision_adv_per100 FROM batter_means
"""


def _ranked(chain: DecisionChain, min_pitches: int = rep.MIN_PITCHES) -> DataFrame:
    return rep.rank_batters(rep.batter_mean_scores(_scored(chain), chain.players()), min_pitches)


def ranked_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All qualified named batters ranked by mean centred value, best first."""
    r = _ranked(DecisionChain(spark, data_dir))
    return r.select("rank", "batter", "batter_name", "decision_adv_per100")


RANKED_BATTERS_SQL = "WITH " + SCORED_CTE + " SELECT * FROM ranked"


def top_batters(spark: SparkSession, data_dir: str, top_n: int = rep.TOP_N) -> DataFrame:
    """The best ``top_n`` ranked batters."""
    r = _ranked(DecisionChain(spark, data_dir))
    return (r.where(F.col("rank") <= top_n)
             .select("rank", "batter", "batter_name", "decision_adv_per100").orderBy("rank"))


TOP_BATTERS_SQL = "WITH " + SCORED_CTE + " SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank"


def bottom_batters(spark: SparkSession, data_dir: str, top_n: int = rep.TOP_N) -> DataFrame:
    """The worst ``top_n`` ranked batters, listed best first."""
    b = rep.top_and_bottom(_ranked(DecisionChain(spark, data_dir)), top_n)
    return (b.where(F.col("board") == "bottom")
             .select("rank", "batter", "batter_name", "decision_adv_per100").orderBy("rank"))


BOTTOM_BATTERS_SQL = "WITH " + SCORED_CTE + """
SELECT * FROM ranked WHERE rank > (SELECT count(*) FROM ranked) - 10 ORDER BY rank
"""


def publish_boards(boards: DataFrame, name: str) -> DataFrame:
    """Write both boards as ordered CSV files below the work folder, over earlier ones."""
    boards = freeze(boards)
    if not write_boards(boards, boards_folder(boards.sparkSession, name)):
        log.info("no batter qualifies; nothing written")
    return boards


def boards_folder(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/exports/{name}"


def observed_leaderboard(spark: SparkSession, data_dir: str, min_pitches: int = rep.MIN_PITCHES,
                         top_n: int = rep.TOP_N) -> DataFrame:
    """Top and bottom boards of qualified batters by observed decision value."""
    chain = DecisionChain(spark, data_dir)
    return publish_boards(rep.leaderboard(_scored(chain), chain.players(), min_pitches, top_n), "observed")


OBSERVED_LEADERBOARD_SQL = "WITH " + SCORED_CTE + """
SELECT 'top' AS board, rank, batter, batter_name, decision_adv_per100 FROM ranked WHERE rank <= 10
UNION ALL
SELECT 'bottom', rank, batter, batter_name, decision_adv_per100 FROM ranked
WHERE rank > (SELECT count(*) FROM ranked) - 10
"""


def season_leaderboards(spark: SparkSession, data_dir: str, min_pitches: int = rep.MIN_PITCHES
                        ) -> DataFrame:
    """Per season, qualified named batters ranked on season-centred observed value.

    Season means (one row per season) are broadcast; the per-season ranking
    uses the distributed position helper, not a window per season.
    """
    chain = DecisionChain(spark, data_dir)
    f = (chain.feature_table()
         .withColumn("season", F.year("game_date"))
         .withColumn("pred", F.col("decision_delta") * F.lit(100.0)))
    means = small_lookup(f.groupBy("season").agg(F.avg("pred").alias("season_mean")))
    scored = (f.join(means, "season", "inner")
               .withColumn("score", round_hundredths(F.col("pred") - F.col("season_mean"))))
    per = scored.groupBy("season", "batter").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.count("score").alias("_n"),
        F.sum(F.rint(F.col("score") * 100).cast("long")).alias("_cents"),
    ).where((F.col("_n") > 0) & (F.col("n_pitches") >= min_pitches))
    named = rep.attach_names(per, chain.players()).where(F.col("batter_name").isNotNull())
    means_b = named.withColumn("decision_adv_per100", F.col("_cents") / F.col("_n") / F.lit(100.0))
    ranked = positions(means_b, [F.col("decision_adv_per100").desc(), F.col("batter").asc()],
                       partition_by=["season"], name="rank")
    return ranked.select(F.col("season").cast("int"), "rank", "batter", "batter_name", "n_pitches",
                         "decision_adv_per100")


SEASON_LEADERBOARDS_SQL = "WITH " + SCORED_CTE + """,
f_season AS (
  SELECT f.*, year(c.game_date) AS season FROM scored f
  JOIN cleaned c ON f.game_pk = c.game_pk AND f.at_bat_number = c.at_bat_number
   AND f.pitch_number = c.pitch_number
),
s_means AS (SELECT season, avg(pred) AS season_mean FROM f_season GROUP BY season),
s_scored AS (
  SELECT f.*, round_even((f.pred - m.season_mean) * 100, 0) / 100 AS s_score
  FROM f_season f JOIN s_means m USING (season)
),
s_batters AS (
  SELECT s.season, s.batter, n.batter_name, count(*) AS n_pitches,
    CAST(sum(CAST(round_even(s.s_score * 100, 0) AS BIGINT)) AS DOUBLE)
      / count(s.s_score) / 100 AS decision_adv_per100
  FROM s_scored s LEFT JOIN names n ON s.batter = n.key_mlbam
  GROUP BY s.season, s.batter, n.batter_name
  HAVING count(s.s_score) > 0 AND count(*) >= 1000 AND n.batter_name IS NOT NULL
)
SELECT CAST(season AS INTEGER) AS season,
  CAST(row_number() OVER (PARTITION BY season ORDER BY decision_adv_per100 DESC, batter) AS INTEGER)
    AS rank, batter, batter_name, n_pitches, decision_adv_per100
FROM s_batters
"""


# Single batter and counts ----------------------------------------------------------

def resolve_batter(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Batter id of a typed name (default: the busiest named batter)."""
    chain = DecisionChain(spark, data_dir)
    name = default_lookup_name(chain) if name is None else name
    named = rep.attach_names(chain.features().select("src_order", "batter"), chain.players())
    batter = rep.resolve_batter(named, name)
    return spark.createDataFrame([(name, batter)], "name string, batter long")


RESOLVE_BATTER_SQL = "WITH " + SCORED_CTE + """,
per AS (
  SELECT f.batter, count(*) AS n FROM features f JOIN names nm ON f.batter = nm.key_mlbam
  WHERE nm.batter_name IS NOT NULL GROUP BY f.batter
),
pick AS (
  SELECT nm.batter_name AS name FROM per JOIN names nm ON per.batter = nm.key_mlbam
  ORDER BY per.n DESC, per.batter LIMIT 1
)
SELECT (SELECT name FROM pick) AS name, arg_min(f.batter, f.src_order) AS batter
FROM features f JOIN names nm ON f.batter = nm.key_mlbam
WHERE lower(nm.batter_name) = lower((SELECT name FROM pick))
"""


def count_state_means(spark: SparkSession, data_dir: str, batter: int | None = None) -> DataFrame:
    """Per count: league and one batter's mean observed value (default: busiest batter)."""
    chain = DecisionChain(spark, data_dir)
    f = chain.features()
    batter = busiest_batter(f) if batter is None else batter
    s = f.withColumn("pred", F.col("decision_delta") * F.lit(100.0))
    return rep.count_state_means(s, batter).select(
        "balls", "strikes", "league", "player", "n_league", "n_player")


_BUSIEST_SQL = """
busiest AS (SELECT batter FROM features GROUP BY batter ORDER BY count(*) DESC, batter LIMIT 1)"""

COUNT_STATE_MEANS_SQL = _PRED_SQL + "," + _BUSIEST_SQL + """
SELECT balls, strikes, avg(pred) AS league,
  avg(CASE WHEN batter = (SELECT batter FROM busiest) THEN pred END) AS player,
  count(pred) AS n_league,
  count(CASE WHEN batter = (SELECT batter FROM busiest) THEN pred END) AS n_player
FROM scored GROUP BY balls, strikes
"""


def count_comparison(spark: SparkSession, data_dir: str, batter: int | None = None) -> DataFrame:
    """The busiest batter's per-count means beside the league's, with rounded difference."""
    chain = DecisionChain(spark, data_dir)
    f = chain.features()
    batter = busiest_batter(f) if batter is None else batter
    s = f.withColumn("pred", F.col("decision_delta") * F.lit(100.0))
    return rep.count_comparison(rep.count_state_means(s, batter))


COUNT_COMPARISON_SQL = "WITH m AS (" + COUNT_STATE_MEANS_SQL + """)
SELECT balls, strikes, player, league, round_even((player - league) * 100, 0) / 100 AS diff
FROM m WHERE player IS NOT NULL
"""


def observed_batter_vs_league(spark: SparkSession, data_dir: str, name: str | None = None
                              ) -> DataFrame:
    """A named batter's observed per-count value beside the league's, display order."""
    chain = DecisionChain(spark, data_dir)
    name = default_lookup_name(chain) if name is None else name
    f = chain.features()
    named = rep.attach_names(f.select("src_order", "batter"), chain.players())
    batter = rep.resolve_batter(named, name)
    s = f.withColumn("pred", F.col("decision_delta") * F.lit(100.0))
    return rep.batter_vs_league(s, batter)


OBSERVED_BATTER_VS_LEAGUE_SQL = "WITH r AS (" + RESOLVE_BATTER_SQL + "), m AS (" + _PRED_SQL + """
SELECT balls, strikes, avg(pred) AS league,
  avg(CASE WHEN batter = (SELECT batter FROM r) THEN pred END) AS player
FROM scored GROUP BY balls, strikes)
SELECT balls, strikes, CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count_label,
  CAST(coalesce(list_position(['0-0', '1-0', '0-1', '1-1', '2-1', '1-2', '3-1', '2-2', '3-2'],
       CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR)) - 1, 9) AS INTEGER) AS slot,
  player, league, round_even((player - league) * 100, 0) / 100 AS diff
FROM m WHERE player IS NOT NULL ORDER BY slot, balls, strikes
"""


def all_batters_vs_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batter's observed per-count value beside the league's."""
    f = DecisionChain(spark, data_dir).features()
    return rep.all_batters_vs_league(f.withColumn("pred", F.col("decision_delta") * F.lit(100.0)))


ALL_BATTERS_VS_LEAGUE_SQL = _PRED_SQL + """,
league AS (SELECT balls, strikes, avg(pred) AS league FROM scored GROUP BY balls, strikes),
per AS (
  SELECT batter, balls, strikes, count(*) AS n_pitches, avg(pred) AS player
  FROM scored GROUP BY batter, balls, strikes HAVING avg(pred) IS NOT NULL
)
SELECT p.batter, p.balls, p.strikes,
  CAST(p.balls AS VARCHAR) || '-' || CAST(p.strikes AS VARCHAR) AS count_label,
  CAST(coalesce(list_position(['0-0', '1-0', '0-1', '1-1', '2-1', '1-2', '3-1', '2-2', '3-2'],
       CAST(p.balls AS VARCHAR) || '-' || CAST(p.strikes AS VARCHAR)) - 1, 9) AS INTEGER) AS slot,
  p.n_pitches, p.player, l.league, round_even((p.player - l.league) * 100, 0) / 100 AS diff
FROM per p JOIN league l USING (balls, strikes)
"""


# Breakdowns ------------------------------------------------------------------------

def _pred_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = DecisionChain(spark, data_dir).features()
    return f.withColumn("pred", F.col("decision_delta") * F.lit(100.0))


def zone_count_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed decision cost per 0.3 ft grid cell and count, pitch types pooled."""
    s = _pred_features(spark, data_dir)
    return rep.decision_breakdown(
        s, [grid_cell("plate_x").alias("g_x"), grid_cell("plate_z").alias("g_z"), "balls", "strikes"])


ZONE_COUNT_REGRET_SQL = _PRED_SQL + """
SELECT CAST(floor(plate_x / 0.3) AS INTEGER) AS g_x, CAST(floor(plate_z / 0.3) AS INTEGER) AS g_z,
  balls, strikes, count(*) AS n_pitches, avg(CAST(is_swing AS DOUBLE)) AS swing_rate,
  avg(pred) AS mean_per100, sum(decision_delta) AS total_runs
FROM scored GROUP BY 1, 2, 3, 4
"""


def batter_pitch_type_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed decision cost of each batter against each pitch type."""
    return rep.decision_breakdown(_pred_features(spark, data_dir), ["batter", "pitch_type"])


BATTER_PITCH_TYPE_REGRET_SQL = _PRED_SQL + """
SELECT batter, pitch_type, count(*) AS n_pitches, avg(CAST(is_swing AS DOUBLE)) AS swing_rate,
  avg(pred) AS mean_per100, sum(decision_delta) AS total_runs
FROM scored GROUP BY batter, pitch_type
"""


def pitcher_induced_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed decision cost induced by each pitcher and pitch type."""
    s = _pred_features(spark, data_dir)
    out = rep.decision_breakdown(s, ["pitcher", "pitch_type"],
                                 extra=[F.count_distinct("batter").alias("n_batters")])
    return out.select("pitcher", "pitch_type", "n_pitches", "n_batters", "swing_rate",
                      "mean_per100", "total_runs")


PITCHER_INDUCED_REGRET_SQL = _PRED_SQL + """
SELECT pitcher, pitch_type, count(*) AS n_pitches, count(DISTINCT batter) AS n_batters,
  avg(CAST(is_swing AS DOUBLE)) AS swing_rate, avg(pred) AS mean_per100,
  sum(decision_delta) AS total_runs
FROM scored GROUP BY pitcher, pitch_type
"""


def platoon_split_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed decision cost of each batter by batting side and pitcher hand."""
    s = _pred_features(spark, data_dir)
    return rep.decision_breakdown(s, ["batter", "stand", "p_throws"]).drop("total_runs")


PLATOON_SPLIT_REGRET_SQL = _PRED_SQL + """
SELECT batter, stand, p_throws, count(*) AS n_pitches, avg(CAST(is_swing AS DOUBLE)) AS swing_rate,
  avg(pred) AS mean_per100
FROM scored GROUP BY batter, stand, p_throws
"""


def zone_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter: chase and in-zone swing rates and the runs each habit costs.

    The feed's zone is 1-9 inside the strike zone and 11-14 outside.  A chase
    is a swing outside the zone; its cost is the decision cost of those
    swings.  Takes inside the zone are costed the same way.
    """
    f = DecisionChain(spark, data_dir).feature_table()
    inside = F.col("pitch_zone").between(1, 9)
    outside = F.col("pitch_zone").between(11, 14)
    swing = F.col("is_swing") == 1
    per = f.groupBy("batter").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.count(F.when(inside, 1)).alias("n_in_zone"),
        F.count(F.when(outside, 1)).alias("n_out_zone"),
        F.count(F.when(inside & swing, 1)).alias("_in_swings"),
        F.count(F.when(outside & swing, 1)).alias("_out_swings"),
        F.sum(F.when(outside & swing, F.col("decision_delta"))).alias("chase_runs"),
        F.sum(F.when(inside & ~swing, F.col("decision_delta"))).alias("zone_take_runs"),
    )
    return per.select(
        "batter", "n_pitches", "n_in_zone", "n_out_zone",
        F.try_divide(F.col("_in_swings").cast("double"), F.col("n_in_zone")).alias("zone_swing_rate"),
        F.try_divide(F.col("_out_swings").cast("double"), F.col("n_out_zone")).alias("chase_rate"),
        "chase_runs", "zone_take_runs")


ZONE_DISCIPLINE_SQL = "WITH " + KEPT_CTE + """,
zoned AS (
  SELECT f.*, c.pitch_zone FROM features f JOIN cleaned c ON f.src_order = c.src_order
)
SELECT batter, count(*) AS n_pitches,
  count(CASE WHEN pitch_zone BETWEEN 1 AND 9 THEN 1 END) AS n_in_zone,
  count(CASE WHEN pitch_zone BETWEEN 11 AND 14 THEN 1 END) AS n_out_zone,
  CASE WHEN count(CASE WHEN pitch_zone BETWEEN 1 AND 9 THEN 1 END) > 0 THEN
    CAST(count(CASE WHEN pitch_zone BETWEEN 1 AND 9 AND is_swing = 1 THEN 1 END) AS DOUBLE)
    / count(CASE WHEN pitch_zone BETWEEN 1 AND 9 THEN 1 END) END AS zone_swing_rate,
  CASE WHEN count(CASE WHEN pitch_zone BETWEEN 11 AND 14 THEN 1 END) > 0 THEN
    CAST(count(CASE WHEN pitch_zone BETWEEN 11 AND 14 AND is_swing = 1 THEN 1 END) AS DOUBLE)
    / count(CASE WHEN pitch_zone BETWEEN 11 AND 14 THEN 1 END) END AS chase_rate,
  sum(CASE WHEN pitch_zone BETWEEN 11 AND 14 AND is_swing = 1 THEN decision_delta END) AS chase_runs,
  sum(CASE WHEN pitch_zone BETWEEN 1 AND 9 AND is_swing = 0 THEN decision_delta END) AS zone_take_runs
FROM zoned GROUP BY batter
"""


def base_out_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed decision cost of swings and takes in each base-out state."""
    s = _pred_features(spark, data_dir)
    costed = F.col("decision_delta").isNotNull()
    return s.groupBy(base_out_state().alias("state"), "is_swing").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.avg("pred").alias("mean_per100"),
        F.try_divide(F.count(F.when(F.col("decision_delta") < 0, 1)).cast("double"),
                     F.count(F.when(costed, 1)).cast("double")).alias("share_costly"),
    )


BASE_OUT_REGRET_SQL = _PRED_SQL + """
SELECT
  (CASE WHEN on_1b IS NOT NULL AND on_1b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN on_2b IS NOT NULL AND on_2b <> 0 THEN '1' ELSE '0' END) ||
  (CASE WHEN on_3b IS NOT NULL AND on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
  CAST(outs_when_up AS VARCHAR) AS state, is_swing, count(*) AS n_pitches, avg(pred) AS mean_per100,
  CASE WHEN count(decision_delta) > 0 THEN
    CAST(count(CASE WHEN decision_delta < 0 THEN 1 END) AS DOUBLE) / count(decision_delta) END
    AS share_costly
FROM scored GROUP BY 1, 2
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of pitch-level centred scores and of ranked batters' means."""
    chain = DecisionChain(spark, data_dir)
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    scored = _scored(chain)
    ranked = rep.rank_batters(rep.batter_mean_scores(scored, chain.players()))

    def level(df: DataFrame, col: str, name: str) -> DataFrame:
        est = df.where(F.col(col).isNotNull()).agg(
            F.percentile_approx(col, qs, 10000).alias("v"), F.count(F.lit(1)).alias("n"))
        levels = F.array(*[F.lit(q) for q in qs])
        return (est.where(F.col("n") > 0)
                   .select(F.lit(name).alias("level"),
                           F.posexplode("v").alias("i", "quantile_value"))
                   .select("level", F.element_at(levels, F.col("i") + 1).alias("q"),
                           "quantile_value"))

    return level(scored, "score", "pitch").unionByName(level(ranked, "decision_adv_per100", "batter"))


# Export and the refresh entry point ----------------------------------------------------

def leaderboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the observed boards as headed CSV files and read their lines back."""
    chain = DecisionChain(spark, data_dir)
    boards = freeze(rep.leaderboard(_scored(chain), chain.players(), rep.MIN_PITCHES, rep.TOP_N))
    out_dir = out_dir or boards_folder(spark, "leaderboards")
    written = write_boards(boards, out_dir)
    if not written:
        log.info("no batter qualifies; nothing written")
    return read_board_lines(spark, out_dir, written)


LEADERBOARD_EXPORT_SQL = "WITH " + SCORED_CTE + """
SELECT 'top10' AS file, CAST(rank AS INTEGER) AS line, batter, batter_name, decision_adv_per100
FROM ranked WHERE rank <= 10
UNION ALL
SELECT 'bottom10', CAST(rank - ((SELECT count(*) FROM ranked) - least(10, (SELECT count(*) FROM ranked)))
  AS INTEGER), batter, batter_name, decision_adv_per100
FROM ranked WHERE rank > (SELECT count(*) FROM ranked) - 10
"""


def decision_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw -> cleaned -> features -> observed boards, resuming finished stages.

    Each stage table is published only after it is completely written, so a
    restart after a stop skips finished stages and redoes the stopped one.
    """
    return refresh_chain(DecisionChain(spark, data_dir))


def refresh_chain(chain: DecisionChain) -> DataFrame:
    """Bring every stage of ``chain`` up to date, then build the observed boards."""
    chain.raw()
    chain.cleaned()
    chain.feature_table()
    for stage in ("raw", "cleaned", "features"):
        log.info("stage %s: %d rows (%s)", stage, chain.counts[stage],
                 "reused" if chain.reused[stage] else "written")
    boards = rep.leaderboard(_scored(chain), chain.players(), rep.MIN_PITCHES, rep.TOP_N)
    return publish_boards(boards, "refreshed")


DECISION_REPORT_REFRESH_SQL = OBSERVED_LEADERBOARD_SQL
