"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations are learned so that the signs of the rotated components are close to
the components themselves; the signs are the code of a vector.  The code bits are
dealt to many tables, and vectors that agree on all bits of one table meet in a
bucket.  There a short code shows which of them may be near; only those fetch their
original components and are compared by them.  Each pair is counted in the first
table that it meets in.

The bits of a table grow with the logarithm of the rows, so buckets stay small,
and the number of tables follows from the recall that is asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.llm.components import components
from swingtake.llm.runtime import parts_for, settle, ship_package
from swingtake.llm.vectors import matrix, usable

SIMILAR = 0.9
FIT_ROWS = 10_000           # vectors the rotations are learned on, at most
RECALL = 0.93               # share of the pairs at cosine SIMILAR that must meet in some table
BLOCK_ROWS = 2000           # rows of a bucket compared at once
GROUP_ROWS = 20_000         # rows of small buckets handled together
CODE_BITS = 256             # bits of the short code that vectors of a bucket are first compared by
CODE_RECALL = 0.999         # share of the pairs at cosine SIMILAR that the short code must let through


def table_shape(rows: int) -> tuple[int, int]:
    """Number of tables and bits of each for so many vectors."""
    bits = min(48, max(8, math.ceil(math.log2(max(rows, 2))) + 2))
    agree = (1 - math.acos(SIMILAR) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log(1 - agree)), bits


def learn_rotations(sample: np.ndarray, number: int, turns: int = 15) -> np.ndarray:
    """``number`` orthogonal matrices, side by side, that balance the signs of ``sample``.

    Each starts from a random rotation of the principal axes and alternates
    between the signs and the best rotation towards them.
    """
    size = sample.shape[1]
    random, found = np.random.default_rng(7), []
    axes = np.linalg.eigh(sample.T @ sample)[1]
    projected = sample @ axes
    for _ in range(number):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = left @ right
        found.append(axes @ rotation)
    return np.hstack(found)


def code_radius(sample: np.ndarray, rotations: np.ndarray) -> int:
    """Differing bits within which the codes of nearly all pairs at cosine SIMILAR lie.

    Measured on vectors made from the sample: each is turned towards another one
    until its cosine to its origin is SIMILAR.
    """
    random, differing = np.random.default_rng(11), []
    for _ in range(5):
        away = sample[random.permutation(len(sample))] + 1e-3 * random.normal(size=sample.shape)
        away -= (away * sample).sum(axis=1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        turned = SIMILAR * sample + math.sqrt(1 - SIMILAR ** 2) * away
        differing.append(((sample @ rotations > 0) != (turned @ rotations > 0)).sum(axis=1))
    return math.ceil(np.quantile(np.concatenate(differing), CODE_RECALL))


def _suspects(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """The rows with a code in their bucket that differs in at most ``radius`` bits."""
    rows = rows.sort_values(["bucket", "i", "j"], kind="stable", ignore_index=True)
    marks, side = rows[["bucket", "i", "j"]].to_numpy(), rows["side"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
    whole = marks[:, 1] == marks[:, 2]
    group = np.cumsum(np.concatenate(([True], (marks[1:] != marks[:-1]).any(axis=1))))
    near, at, step = np.zeros(len(rows), bool), np.arange(len(rows)), 0
    while len(at):                                  # each row with the next one, the one after it, ...
        step += 1
        at = at[at + step < len(rows)]
        at = at[group[at] == group[at + step]]
        pair = at[whole[at] | (side[at] != side[at + step])]
        pair = pair[np.bitwise_count(codes[pair] ^ codes[pair + step]).sum(axis=1, dtype=np.int64) <= radius]
        near[pair] = near[pair + step] = True
    return rows.loc[near, ["group", "bucket", "i", "j", "side", "id"]]


def _compare(rows: pd.DataFrame, size: int, bits: int) -> pd.DataFrame:
    """Links of every row, and a smaller row it hangs together with, bucket by bucket."""
    rows = rows.sort_values(["bucket", "i", "j"], kind="stable")
    ids, weights = rows["id"].to_numpy(), rows["copies"].to_numpy()
    side, table = rows["side"].to_numpy(), rows["bucket"].to_numpy() >> bits
    vectors = np.vstack(rows["vector"].to_numpy()).reshape(-1, size)
    keys = np.vstack(rows["buckets"].to_numpy())
    marks = rows[["bucket", "i", "j"]].to_numpy()
    first = np.flatnonzero(np.concatenate(([True], (marks[1:] != marks[:-1]).any(axis=1))))
    links, roots = np.zeros(len(rows), np.int64), ids.copy()
    for a, b in zip(first, np.append(first[1:], len(rows))):
        near = vectors[a:b] @ vectors[a:b].T >= SIMILAR
        np.fill_diagonal(near, False)
        if rows["i"].iat[a] != rows["j"].iat[a]:    # two parts of a large bucket
            near &= side[a:b, None] != side[None, a:b]
        if not near.any():
            continue
        root = ids[a:b].copy()
        while True:
            lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        roots[a:b] = root
        for t in range(table[a]):
            near &= keys[a:b, t][:, None] != keys[a:b, t][None, :]
        links[a:b] = near @ weights[a:b]
    out = pd.DataFrame({"id": ids, "root": roots, "links": links})
    return out[(out["links"] > 0) | (out["root"] < out["id"])]


def _near_of_size(distinct: DataFrame, size: int, n: int, fit_rows: int) -> DataFrame:
    """``id, root, links`` of distinct unit vectors that have a near one."""
    tables, bits = table_shape(n)
    sample = distinct.orderBy(F.xxhash64("id")).limit(fit_rows).select("vector").toPandas()["vector"]
    sample = np.vstack(sample.to_numpy())
    rotations = learn_rotations(sample, math.ceil(max(tables * bits, CODE_BITS) / size))
    short, rotations = rotations[:, :CODE_BITS], rotations[:, :tables * bits]
    radius = code_radius(sample, short)
    places, tops = 1 << np.arange(bits, dtype=np.int64), np.arange(tables, dtype=np.int64) << bits

    @F.arrow_udf("array<long>")
    def buckets_of(vectors: pa.Array) -> pa.Array:
        signs = (matrix(vectors, size) @ rotations > 0).reshape(-1, tables, bits)
        return pa.array(list(signs @ places + tops), pa.list_(pa.int64()))

    @F.arrow_udf("binary")
    def short_code(vectors: pa.Array) -> pa.Array:
        return pa.array([c.tobytes() for c in np.packbits(matrix(vectors, size) @ short > 0, axis=1)], pa.binary())

    coded = settle(distinct.withColumns({"buckets": buckets_of("vector"), "code": short_code("vector")}),
                   "vector-codes")
    met = coded.select("id", F.explode("buckets").alias("bucket"))
    shared = settle(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "vector-buckets")
    # A large bucket is cut into parts, and each pair of parts is compared by itself.
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    groups = parts_for(max(1, shared.agg(F.sum("n")).first()[0] or 0), GROUP_ROWS)
    dealt = (met.join(shared, "bucket")
             .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("bucket", "id", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j"), (F.col("part") > F.col("other")).cast("int").alias("side"))
             .withColumn("group", F.when((F.col("i") == 0) & (F.col("j") == 0), F.pmod(
                 F.xxhash64("bucket"), F.lit(groups))).otherwise(F.xxhash64("bucket", "i", "j"))))

    def suspects(rows: pd.DataFrame) -> pd.DataFrame:
        return _suspects(rows, radius)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, size, bits)

    near = settle(dealt.join(coded.select("id", "code"), "id").groupBy("group").applyInPandas(
        suspects, "group long, bucket long, i int, j int, side int, id long"), "vector-suspects")
    return settle(near.join(coded.drop("code"), "id").groupBy("group").applyInPandas(
        compare, "id long, root long, links long"), "vector-links")


def near_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 fit_rows: int = FIT_ROWS) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors link when their cosine is at least 0.9; ``component_id`` is the
    smallest id reachable and ``kept`` marks it.  Equal vectors are compared once
    and counted each.  Vectors that are null, zero or not finite link with
    nothing, as do vectors of different lengths; a row without an id keeps null.
    """
    ship_package(df.sparkSession)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = settle(usable(df, id_column, vector_column).withColumn("norm", norm)
                  .where("norm > 0 AND norm < double('infinity')")
                  .select("id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"), "size"),
                  "unit-vectors")
    distinct = settle(unit.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                 F.first("size").alias("size")), "distinct-vectors")
    near = None
    for size, n in sorted(distinct.groupBy("size").count().collect()):
        some = _near_of_size(distinct.where(F.col("size") == size).drop("size"), size, n, fit_rows)
        near = some if near is None else near.unionByName(some)
    every = df.select(F.col(id_column).cast("long").alias("id"))
    if near is None:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.col("id").isNotNull().alias("kept"))
    copied = (unit.join(distinct.where("copies > 1").withColumnRenamed("id", "first_id"), "vector")
              .select("id", "first_id", "copies"))
    links = near.groupBy("id").agg(F.sum("links").alias("links"))
    own = (unit.select("id").distinct().join(copied.dropDuplicates(["id"]), "id", "left")
           .withColumn("first_id", F.coalesce("first_id", "id"))
           .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
           .select("id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))
    reach = components(near.select(F.col("id").alias("a"), F.col("root").alias("b"))
                       .union(copied.select("id", "first_id")))
    return (every.join(own, "id", "left").join(reach, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))))
