"""Ranked search: the documents that score highest for each query text, exactly.

A document's score adds up, over the terms of a query, the weight of a rare term
times how often the document has it, damped by the document's length.  All of it
is integer arithmetic, so scores do not depend on how documents are spread out.

Each task turns its documents into blocks of posting lists (term, document,
impact).  A sparse table over the impacts gives the greatest one of any stretch of
a posting list in two look-ups.  The sum of these over the terms of a query bounds
every document of an interval.  A search takes the intervals with the highest
bounds first, scores the document with the greatest impact in each, and goes on
with the two intervals beside it, until no bound reaches the documents found.
What a task has found bounds the search of its next block.

Texts are read twice: once for the numbers of documents and terms, once to search.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swingtake.llm.runtime import settle, ship_package
from swingtake.llm.words import texts, words

BLOCK_POSTINGS = 1 << 19    # postings of a block; a sparse table takes about 60 bytes for each
AT_ONCE = 32                # intervals split together
QUERY_TERMS = 1 << 20       # terms of the queries that go to the workers together
_TEXTS, _TERMS = -1, -2     # marks of the two totals among the counts of terms


class Queries(NamedTuple):
    """Queries searched together: their terms as numbers, and how often each has a term."""

    ids: list[int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    numbers: dict[bytes, int]


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """All items with terms, in blocks of at most QUERY_TERMS terms (or one item)."""
    block, size = Queries([], [], [], {}), 0
    for item, text in items.toLocalIterator():
        held = Counter(t for part in text for t in words(part.encode("utf-8")))
        if size and size + len(held) > QUERY_TERMS:
            yield block
            block, size = Queries([], [], [], {}), 0
        if held:
            size += len(held)
            block.ids.append(item)
            block.terms.append(np.array([block.numbers.setdefault(t, len(block.numbers)) for t in held]))
            block.repeats.append(np.array(list(held.values())))
    if size:
        yield block


def _count(numbers: dict[bytes, int]):
    """Per task: documents with a term, their words, and for each term the documents that hold it."""
    known = frozenset(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_texts, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in texts(batch.column(0)):
                found = words(text)
                n_texts += bool(found)
                n_terms += len(found)
                held.update(known.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([_TEXTS, _TERMS, *map(numbers.get, held)], pa.int64()),
            "n": pa.array([n_texts, n_terms, *held.values()], pa.int64())})
    return count


class Best:
    """The highest scores so far; of equal ones those with smaller ids."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def add(self, score: int, doc_id: int) -> None:
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, (score, -doc_id))
        else:
            heapq.heappushpop(self.heap, (score, -doc_id))

    def floor(self) -> tuple[int, int]:
        """Score and id that a further document has to beat."""
        if len(self.heap) < self.k:
            return 0, -(1 << 63)
        return self.heap[0][0], -self.heap[0][1]


class PostingBlock:
    """Posting lists of some documents with a sparse table of their greatest impacts.

    ``copies`` has for each distinct text the ids of its documents.  ``postings``
    holds rows (term, text, impact) with positive impacts.
    """

    def __init__(self, copies: list[list[int]], postings: np.ndarray, n_terms: int):
        order = np.argsort([ids[0] for ids in copies], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.copies = [copies[i] for i in order]
        self.first_id = np.array([ids[0] for ids in self.copies] + [np.iinfo(np.int64).max])
        self.size = len(copies)
        keys = postings[0] * self.size + place[postings[1]]
        by_key = np.argsort(keys)
        self.keys = np.append(keys[by_key], np.iinfo(np.int64).max)
        self.impact = np.append(postings[2][by_key], 0)
        self.starts = np.searchsorted(self.keys[:-1], np.arange(n_terms + 1) * self.size)
        longest = int(np.diff(self.starts).max(initial=1))
        # Level j has the place of the greatest of 2**j impacts, the first of equal ones.
        levels, span = [np.arange(len(self.impact), dtype=np.int32)], 1
        while 2 * span <= longest:
            a, b = levels[-1][:-span], levels[-1][span:]
            levels.append(np.where(self.impact[b] > self.impact[a], b, a))
            span *= 2
        self.level_at = np.cumsum([0] + [len(x) for x in levels[:-1]])
        self.table = np.concatenate(levels)
        self.level = np.zeros(longest + 1, np.int64)
        for j in range(1, len(levels)):
            self.level[1 << j:] = j

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the greatest impacts of stretches of postings; of empty ones the last place, whose impact is 0."""
        level = self.level[high - low]
        at = self.level_at[level]
        a, b = self.table[at + low], self.table[at + high - (1 << level)]
        return np.where(high > low, np.where(self.impact[b] > self.impact[a], b, a), len(self.impact) - 1)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: Best) -> int:
        """Add the documents of the block that belong to the ``best``; returns how many texts were scored."""
        there = self.starts[terms + 1] > self.starts[terms]
        terms, repeats = terms[there], repeats[there]
        if not len(terms):
            return 0
        first = terms * self.size
        low, high = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        start = np.zeros(1, np.int64)       # first document of each interval
        bound, split = self._bounds(low, high, repeats)
        scored = 0
        while True:
            score, doc_id = best.floor()
            left = np.flatnonzero((bound > score) | (bound == score) & (self.first_id[start] < doc_id))
            if not len(left):
                return scored
            if len(left) > AT_ONCE:
                by_bound = np.argpartition(-bound[left], AT_ONCE)
                left, later = left[by_bound[:AT_ONCE]], left[by_bound[AT_ONCE:]]
            else:
                later = left[:0]
            docs = split[left]
            place = np.searchsorted(self.keys, first + docs[:, None])
            hit = self.keys[place] == first + docs[:, None]
            for doc, value in zip(docs.tolist(), (np.where(hit, self.impact[place], 0) * repeats).sum(axis=1).tolist()):
                if value >= best.floor()[0]:
                    for own in self.copies[doc][:best.k]:
                        best.add(value, own)
            scored += len(docs)
            new_low, new_high = np.concatenate((low[left], place + hit)), np.concatenate((place, high[left]))
            new_bound, new_split = self._bounds(new_low, new_high, repeats)
            start = np.concatenate((start[later], start[left], docs + 1))
            low, high = np.concatenate((low[later], new_low)), np.concatenate((high[later], new_high))
            bound, split = np.concatenate((bound[later], new_bound)), np.concatenate((split[later], new_split))

    def _bounds(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score of intervals, and their documents with the greatest impact."""
        top = self.greatest(low, high)
        share = self.impact[top] * repeats
        lead = top[np.arange(len(top)), share.argmax(axis=1)]
        return share.sum(axis=1), self.keys[lead] % self.size


def _search(queries: Queries, weights: np.ndarray, n_texts: int, n_terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        seen: dict[bytes, int] = {}
        copies: list[list[int]] = []
        postings: list[np.ndarray] = []

        def finish() -> None:
            if postings:
                block = PostingBlock(copies, np.concatenate(postings, axis=1), len(weights))
                for terms, repeats, found in zip(queries.terms, queries.repeats, best):
                    block.search(terms, repeats, found)
            seen.clear()
            copies.clear()
            postings.clear()

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                if text in seen:
                    copies[seen[text]].append(doc_id)
                    continue
                found = words(text)
                held = Counter(filter(queries.numbers.__contains__, found))
                if not held:
                    continue
                seen[text] = len(copies)
                copies.append([doc_id])
                term = np.fromiter(map(queries.numbers.get, held), np.int64, len(held))
                often = np.fromiter(held.values(), np.int64, len(held))
                length = 100 - 75 + (75 * len(found) * n_texts) // n_terms
                impact = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * length))
                some = impact > 0
                postings.append(np.stack((term, np.full(len(term), len(copies) - 1), impact))[:, some])
                size += int(some.sum())
                if size >= BLOCK_POSTINGS:
                    for ids in copies:
                        ids.sort()
                    finish()
                    size = 0
        for ids in copies:
            ids.sort()
        finish()
        rows = [(item, -doc_id, score) for item, found in zip(queries.ids, best) for score, doc_id in found.heap if score]
        item, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, doc_id, score)],
                                         ["item_id", "doc_id", "score"])
    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``.  Null texts, and texts without a letter or digit,
    have no terms and are never found.  Documents that share an id are separate;
    one without an id counts for the numbers of terms but is never returned.
    Items that repeat an id are one item with the terms of its distinct texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    asked = (items.where(F.col(item_column).isNotNull() & F.col(query_column).isNotNull())
             .groupBy(F.col(item_column).cast("long").alias("item_id"))
             .agg(F.sort_array(F.collect_set(query_column)).alias("texts")))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in _query_blocks(asked):
        held = dict(docs.select("text").mapInArrow(_count(queries.numbers), "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect())     # one row for each term of the queries
        n_texts, n_terms = held.get(_TEXTS, 0), held.get(_TERMS, 0)
        if not n_terms:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held.get(t, 0) + 1)))
                            for t in range(len(queries.numbers))])
        search = _search(queries, weights, n_texts, n_terms, k)
        found = found.unionByName(settle(docs.where("doc_id IS NOT NULL").mapInArrow(
            search, "item_id long, doc_id long, score long"), "ranked-documents"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
