"""Exact top-k search by inner product, one term at a time.

Rows are packed into blocks, and every block of queries meets every block of
candidates in some task.  There the postings of each term (the rows of the block
that have it, with their weights) are scattered, times the query's weight, into
dense score arrays; the best of each block are selected by partition and merged.
Memory follows the block sizes, not the table.  Weights are stored in as few bytes
as they need, so that large blocks, which have to move less often, stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingtake.llm.runtime import parts_for, settle, ship_package
from swingtake.llm.vectors import matrix, usable

QUERY_BLOCK = 8192
ROW_BLOCK = 16_384
_CACHED = 2**18             # scores that fit the processor's cache

_BLOCK = "block int, ids binary, rows binary, weights binary"


def _smallest(weights: np.ndarray) -> np.ndarray:
    """The same integers in the narrowest type that holds them."""
    for kind in ("<i2", "<i4"):
        if np.abs(weights).max(initial=0) <= np.iinfo(kind).max:
            return weights.astype(kind)
    return weights


def _stored(buffer: pa.Buffer, rows: int, size: int) -> np.ndarray:
    """The weights of a block; their type follows from the length of the block."""
    return np.frombuffer(buffer, f"<i{buffer.size // (rows * size)}").reshape(rows, size)


def _pack(size: int, scale: int):
    """Vectors of one task as one block of integer weights, in order of id."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy(), matrix(b.column(2), size))
                 for b in batches if len(b)]
        if not parts:
            return
        ids, rows, vectors = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((rows, ids))
        weights = np.floor(vectors[order] * scale).astype("<i8")
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "ids": [ids[order].astype("<i8").tobytes()], "rows": [rows[order].astype("<i8").tobytes()],
            "weights": [_smallest(weights).tobytes()]})
    return pack


def postings(weights: np.ndarray, kind: type) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows that have it and their weights."""
    return [(rows, weight[rows]) for weight in np.ascontiguousarray(weights.T.astype(kind))
            for rows in [np.flatnonzero(weight)]]


def block_scores(queries: np.ndarray, terms: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Inner products of integer queries with ``n`` rows, accumulated term by term."""
    scores = np.zeros((len(queries), n), queries.dtype)
    for term, (rows, weight) in enumerate(terms):
        some = np.flatnonzero(queries[:, term])
        if len(rows) == n and len(some) == len(queries):
            scores += np.multiply.outer(queries[:, term], weight)
        elif len(rows) and len(some):
            scores[np.ix_(some, rows)] += np.multiply.outer(queries[some, term], weight)
    return scores.astype(np.int64)


def _best(size: int, k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                q_ids, q_rows, ids, rows = (np.frombuffer(batch.column(c)[i].as_buffer(), "<i8")
                                            for c in ("q_ids", "q_rows", "ids", "rows"))
                n = len(ids)
                weights = _stored(batch.column("weights")[i].as_buffer(), n, size)
                q_weights = _stored(batch.column("q_weights")[i].as_buffer(), len(q_ids), size)
                bound = int(np.abs(q_weights.astype(np.int64)).max()) * int(np.abs(weights.astype(np.int64)).max()) * size
                kind = np.int32 if bound < 2**31 else np.int64
                terms, q_weights = postings(weights, kind), q_weights.astype(kind)
                by_row, step = np.argsort(rows), max(1, _CACHED // n)
                for at in range(0, len(q_ids), step):
                    own = q_rows[at:at + step]
                    scores = block_scores(q_weights[at:at + step], terms, n)
                    # One number orders by score, then by smaller position, that is by id.
                    ranked = scores * n + np.arange(n - 1, -1, -1)
                    place = by_row[np.minimum(np.searchsorted(rows, own, sorter=by_row), n - 1)]
                    itself = rows[place] == own
                    ranked[np.flatnonzero(itself), place[itself]] = -np.iinfo(np.int64).max
                    top = (np.argpartition(-ranked, k, axis=1)[:, :k] if n > k
                           else np.broadcast_to(np.arange(n), (len(own), n)))
                    query = np.repeat(np.arange(len(own)), top.shape[1])
                    top = top.ravel()
                    other = rows[top] != own[query]
                    query, top = query[other], top[other]
                    yield pa.RecordBatch.from_pydict({
                        "query_row": own[query], "query_id": q_ids[at:at + step][query],
                        "id": ids[top], "score": scores[query, top]})
    return best


def top_k(df: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Components count as floor(scale * x).  ``is_query`` marks the query rows by
    their ``id``; every other row of the same length is a candidate, and ties go
    to the smaller id.  Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``.  Unusable vectors take no part; rows that share an id are separate.
    """
    ship_package(df.sparkSession)
    rows = settle(usable(df, id_column, vector_column)
                  .select("id", F.monotonically_increasing_id().alias("row"), "vector", "size",
                          is_query.alias("is_query")), "top-k-rows")
    found = None
    for size, n, n_queries in sorted(rows.groupBy("size").agg(
            F.count(F.lit(1)), F.count_if("is_query")).collect()):
        if not n_queries:
            continue
        same = rows.where(F.col("size") == size)
        n_blocks = parts_for(n_queries, QUERY_BLOCK)
        # Fewer rows than the cores could share are cut into smaller blocks.
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_rows = max(parts_for(n, ROW_BLOCK), min(parts_for(n, ROW_BLOCK // 8), parts_for(2 * cores, n_blocks)))
        pack = _pack(size, scale)
        queries = settle(same.where("is_query").select("id", "row", "vector").repartition(n_blocks)
                         .mapInArrow(pack, _BLOCK), "top-k-queries")
        blocks = settle(same.select("id", "row", "vector").repartition(n_rows)
                        .mapInArrow(pack, _BLOCK), "top-k-blocks")
        meetings = (blocks.withColumnRenamed("block", "own")
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
                    .join(queries.select("block", *[F.col(c).alias("q_" + c) for c in ("ids", "rows", "weights")]),
                          "block")
                    .repartition(n_rows * n_blocks, "block", "own"))
        best = (meetings.select("q_ids", "q_rows", "q_weights", "ids", "rows", "weights")
                .mapInArrow(_best(size, k), "query_row long, query_id long, id long, score long"))
        found = best if found is None else found.unionByName(best)
    if found is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id",
                           F.col("row").alias("score")).limit(0)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
