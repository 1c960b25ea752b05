"""Connected components of a link table, by repeated joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.llm.runtime import settle


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id that has a link to another one.

    ``component`` is the smallest id reachable.  In each turn every id points
    its neighbours at the smallest id it knows (alternating between all and the
    smaller neighbours), so chains shorten fast and all rows of a component end
    at its smallest id.  Minima are added up before they are shuffled, which
    keeps ids with very many links cheap.
    """
    edges = settle(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a > b").distinct())
        edges = settle(small, "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())
