"""League-centred scores, qualification, names, rankings and count comparisons.

A score is a per-pitch value in runs per 100 pitches (observed
``decision_delta`` or a model prediction, times 100).  Everything here
aggregates per batter or per count before any join with names, so the pitch
rows are shuffled at most once and the hot batter is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.functions import count_label, count_slot, full_name, round_hundredths
from swingtake.operators.ordering import positions
from swingtake.operators.small import bounded_broadcast, small_lookup

MIN_PITCHES = 1000
TOP_N = 10


def player_names(players: DataFrame) -> DataFrame:
    """``key_mlbam``, display name and its lower-case form for matching."""
    name = full_name("name_first", "name_last")
    return players.select("key_mlbam", name.alias("full_name"), F.lower(name).alias("name_lower"))


def name_lookup(players: DataFrame) -> DataFrame:
    """``batter -> batter_name``, checked to be unique per id."""
    names = player_names(players).select(F.col("key_mlbam").alias("_key"),
                                         F.col("full_name").alias("batter_name"))
    dup = names.groupBy("_key").count().where(F.col("count") > 1).limit(1)
    if not dup.isEmpty():
        raise ValueError("the player register repeats a key_mlbam")
    return names


def attach_names(df: DataFrame, players: DataFrame, batter: str = "batter") -> DataFrame:
    """Left-join ``batter_name``; unknown ids and incomplete names give null.

    If ``df`` already has a ``batter_name`` with any value it is kept as is.
    The register is broadcast when small; otherwise it is a shuffle join in
    which adaptive execution splits the hot batter's partition.
    """
    if "batter_name" in df.columns:
        if not df.where(F.col("batter_name").isNotNull()).limit(1).isEmpty():
            return df
        df = df.drop("batter_name")
    names = bounded_broadcast(name_lookup(players))
    return (df.join(names, df[batter] == names["_key"], "left").drop("_key"))


def with_scores(df: DataFrame, value: str = "decision_delta") -> DataFrame:
    """Add ``pred`` (100 x value), ``league_mean`` and the rounded ``score``.

    The league mean is over all non-null ``pred`` of ``df``, every batter
    included; it is one aggregate value, read once and applied as a literal.
    """
    scored = df.withColumn("pred", F.col(value).cast("double") * F.lit(100.0))
    league = scored.agg(F.avg("pred")).first()[0]
    return (scored.withColumn("league_mean", F.lit(league).cast("double"))
                  .withColumn("score", round_hundredths(F.col("pred") - F.col("league_mean"))))


def qualified_batters(features: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Batters with at least ``min_pitches`` rows (null scores count)."""
    return (features.groupBy("batter").agg(F.count(F.lit(1)).alias("n_pitches"))
                    .where(F.col("n_pitches") >= min_pitches))


def qualified_pitches(features: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Rows of qualified batters; a left semi join on the per-batter table.

    The qualified list has one row per batter; it is frozen and broadcast
    when small enough.
    """
    qualified = small_lookup(qualified_batters(features, min_pitches).select("batter"))
    return features.join(qualified, "batter", "left_semi").select(*features.columns)


def batter_mean_scores(scored: DataFrame, players: DataFrame) -> DataFrame:
    """Per named batter: all rows, and the mean of non-null ``score``.

    Aggregated before the names are joined, so the join sees one row per
    batter.  Scores are rounded hundredths, so they are summed as integers
    and divided once.
    """
    per_batter = scored.groupBy("batter").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.count("score").alias("_n_scored"),
        F.sum(F.rint(F.col("score") * 100).cast("long")).alias("_cents"),
    ).where(F.col("_n_scored") > 0)
    named = attach_names(per_batter, players).where(F.col("batter_name").isNotNull())
    return named.select(
        "batter", "batter_name", "n_pitches",
        (F.col("_cents") / F.col("_n_scored") / F.lit(100.0)).alias("decision_adv_per100"))


def rank_batters(means: DataFrame, min_pitches: int = MIN_PITCHES,
                 score: str = "decision_adv_per100") -> DataFrame:
    """Rank qualified batters, highest score first, ties by smaller id."""
    qualified = means.where(F.col("n_pitches") >= min_pitches)
    return positions(qualified, [F.col(score).desc(), F.col("batter").asc()], name="rank")


def top_and_bottom(ranked: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rows ``board`` 'top' (ranks 1..top_n) and 'bottom' (last top_n ranks)."""
    total = ranked.count()
    top = ranked.where(F.col("rank") <= top_n).withColumn("board", F.lit("top"))
    bottom = ranked.where(F.col("rank") > total - top_n).withColumn("board", F.lit("bottom"))
    cols = ["board", "rank", "batter", "batter_name", "decision_adv_per100"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def leaderboard(scored: DataFrame, players: DataFrame, min_pitches: int = MIN_PITCHES,
                top_n: int = TOP_N) -> DataFrame:
    """Top and bottom boards of league-centred scores among qualified named batters."""
    ranked = rank_batters(batter_mean_scores(scored, players), min_pitches)
    return top_and_bottom(ranked, top_n)


def resolve_batter(named: DataFrame, name: str) -> int:
    """Batter id for a typed name, matched ignoring letter case only.

    Among matching rows the one with the smallest ``src_order`` wins; the
    search is one aggregate, so only one row reaches the driver.
    """
    row = (named.where(F.lower(F.col("batter_name")) == F.lower(F.lit(name)))
                .agg(F.min_by("batter", "src_order").alias("batter")).first())
    if row is None or row["batter"] is None:
        raise ValueError(f"no batter named {name!r} in the feature rows")
    return int(row["batter"])


def count_state_means(scored: DataFrame, batter_id: int, value: str = "pred") -> DataFrame:
    """Per count: league and one batter's mean ``value`` and row counts."""
    mine = F.col("batter") == F.lit(batter_id)
    return scored.groupBy("balls", "strikes").agg(
        F.avg(value).alias("league"),
        F.avg(F.when(mine, F.col(value))).alias("player"),
        F.count(F.col(value)).alias("n_league"),
        F.count(F.when(mine, F.col(value))).alias("n_player"),
    )


def count_comparison(means: DataFrame) -> DataFrame:
    """Counts the batter saw, with ``diff = player - league`` rounded."""
    return (means.where(F.col("player").isNotNull())
                 .select("balls", "strikes", "player", "league",
                         round_hundredths(F.col("player") - F.col("league")).alias("diff")))


def with_count_display(df: DataFrame) -> DataFrame:
    """Add ``count_label`` and ``slot`` for display."""
    label = count_label("balls", "strikes")
    return df.withColumn("count_label", label).withColumn("slot", count_slot(label))


def batter_vs_league(scored: DataFrame, batter_id: int, value: str = "pred") -> DataFrame:
    """One batter's per-count mean beside the league's, in display order."""
    cmp = with_count_display(count_comparison(count_state_means(scored, batter_id, value)))
    return (cmp.select("balls", "strikes", "count_label", "slot", "player", "league", "diff")
               .orderBy("slot", "balls", "strikes"))


def all_batters_vs_league(scored: DataFrame, value: str = "pred") -> DataFrame:
    """Every batter's per-count mean beside the league's, in one pass.

    The league table has one row per count and is broadcast.
    """
    league = small_lookup(scored.groupBy("balls", "strikes").agg(F.avg(value).alias("league")))
    per = (scored.groupBy("batter", "balls", "strikes")
                 .agg(F.count(F.lit(1)).alias("n_pitches"), F.avg(value).alias("player"))
                 .where(F.col("player").isNotNull()))
    joined = per.join(league, ["balls", "strikes"], "inner")
    return with_count_display(joined).select(
        "batter", "balls", "strikes", "count_label", "slot", "n_pitches", "player", "league",
        round_hundredths(F.col("player") - F.col("league")).alias("diff"))


def decision_breakdown(scored: DataFrame, keys: list[str | Column], extra=()) -> DataFrame:
    """Per group: rows, swing share, mean non-null ``pred`` and total runs."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pitches"),
        *extra,
        F.avg(F.col("is_swing").cast("double")).alias("swing_rate"),
        F.avg("pred").alias("mean_per100"),
        F.sum("decision_delta").alias("total_runs"),
    )
