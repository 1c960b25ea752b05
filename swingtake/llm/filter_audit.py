"""How text filters interact: what each removes in every order they can run in.

Five filters can run in 120 orders.  What happens to a document depends only on
which filters it fails, so documents are counted by that set (a bit mask) first.
With the orders ranked lexicographically, all orders that begin alike are
neighbours.  A mask is therefore removed at a given step in whole intervals of
ranks: the document counts are added where an interval begins and taken off where
it ends, and running sums over the ranks give the figures of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = tuple("".join(p) for p in permutations(FILTERS))      # in lexicographic order

WORD_GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"

_SUMS = ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Bit mask of the filters A to D that a text fails; E needs the other texts.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 3 %
    capital letters; D: holds a symbol of ``SYMBOLS``.
    """
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (F.size(words) < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
             text.rlike(SYMBOLS))
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def rank_intervals() -> list[tuple[int, int, bool, int, int]]:
    """(mask, step, first, start, end): orders ``start`` to ``end`` - 1 whose filter at ``step`` the mask fails.

    ``first`` tells whether no earlier filter of these orders has removed the mask.
    """
    found = []
    for mask in range(1, 1 << len(FILTERS)):
        for step in range(1, len(FILTERS) + 1):
            width = factorial(len(FILTERS) - step)
            for start in range(0, len(ORDERS), width):
                fails = [mask >> FILTERS.index(f) & 1 for f in ORDERS[start][:step]]
                if not fails[-1]:
                    continue
                first = sum(fails) == 1
                if found and found[-1][:3] == (mask, step, first) and found[-1][4] == start:
                    found[-1] = (*found[-1][:4], start + width)
                else:
                    found.append((mask, step, first, start, start + width))
    return found


def _masks(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """Documents of each part and mask: ``n``, and those labelled ``good`` and ``toxic``.

    A text is looked at once; what travels on is its mask and digest.  Copies are
    added up before they meet, so a text that very many documents share is no burden.
    """
    text = F.coalesce(text_column, F.lit(""))
    judged = (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(part_column, F.lit("")).alias("part"),
                          text.alias("text"))
              .select("doc_id", "part", text_failures(F.col("text")).alias("mask"),
                      F.unhex(F.sha2("text", 256)).alias("digest")))
    marks = (labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("doc_id"))
             .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    same = ["digest", "part", "mask", "good", "toxic"]
    no = {"good": False, "toxic": False}
    counted = (judged.join(marks, "doc_id", "left").fillna(no).groupBy("doc_id", *same).agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least")))
    # All documents of a text but those with its smallest id fail filter E, as copies.
    first = (F.col("least.doc_id") == F.min("least.doc_id").over(Window.partitionBy("digest")))
    originals = F.when(first, F.col("least.n")).otherwise(0)
    copy = 1 << FILTERS.index("E")
    return (counted.withColumn("originals", F.coalesce(originals, F.lit(0)))
            .select("part", "good", "toxic", F.explode(F.array(
                F.struct("mask", F.col("originals").alias("n")),
                F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))).alias("x"))
            .groupBy("part", "x.mask")
            .agg(F.sum("x.n").alias("n"), F.sum(F.when(F.col("good"), F.col("x.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("x.n")).otherwise(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang") -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of ``docs``.

    Counts of documents: ``kept`` after the step; ``removed`` by it; ``redundant``,
    failing its filter but removed before; ``unique_fails``, failing no other
    filter; ``good_lost`` and ``toxic_lost``, removed ones with quality 1 and toxic
    1 in ``labels``; ``shapley``, what the filter removes over all orders together.

    A null text is an empty one and a null part the part ''.  Filter E fails every
    document whose text another one with a smaller id has, in any part; rows that
    share the smallest id all pass, and rows without an id count as copies if
    another row has the text.  Of repeated label rows any 1 counts.
    """
    spark = docs.sparkSession
    masks = _masks(docs, labels, id_column, text_column, part_column)
    ends = [(mask, step, at, sign, first, mask & (mask - 1) == 0)
            for mask, step, first, start, end in rank_intervals() for at, sign in ((start, 1), (end, -1))]
    steps = F.broadcast(spark.createDataFrame(ends, "mask int, step int, rank int, sign int, first boolean, alone boolean"))
    n = F.col("sign") * F.col("n")
    changes = masks.join(steps, "mask").select(
        "part", "step", "rank", F.when(F.col("first"), n).alias("removed"), F.when(~F.col("first"), n).alias("redundant"),
        F.when(F.col("alone"), n).alias("unique_fails"),
        F.when(F.col("first"), F.col("sign") * F.col("good")).alias("good_lost"),
        F.when(F.col("first"), F.col("sign") * F.col("toxic")).alias("toxic_lost"))
    sizes = masks.groupBy("part").agg(F.sum("n").alias("n_docs"))
    every = (sizes.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    at_rank = (every.select("part", "step", "rank", "n_docs")
               .unionByName(changes, allowMissingColumns=True)
               .groupBy("part", "step", "rank").agg(F.max("n_docs").alias("n_docs"), *[F.sum(c).alias(c) for c in _SUMS]))
    up_to = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    order = F.element_at(F.array(*map(F.lit, ORDERS)), F.col("rank") + 1)
    figures = (at_rank.withColumns({c: F.coalesce(F.sum(c).over(up_to), F.lit(0)) for c in _SUMS})
               .where(F.col("rank") < len(ORDERS)).withColumn("filter_order", order))
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    of_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return figures.select(
        "part", "filter_order", "step", (F.col("n_docs") - F.sum("removed").over(so_far)).alias("kept"),
        *_SUMS, F.sum("removed").over(of_filter).alias("shapley"))
