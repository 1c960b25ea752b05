"""Exact Jaccard join of documents on word shingles.

Two sets of shingles with a Jaccard similarity of at least 0.8 differ in at most
a quarter of the smaller set.  The universe of shingles is hashed into more
segments than that, so some segment that is not empty holds the same shingles in
both documents, and its contents are a key both share.  A document has more such
segments than it needs and does without its most frequent keys.  Sizes fall into bands
with their own number of segments.  Where documents are short a segment also
lends the keys of its one-deletion neighbourhood; it then stands for two
differences, and fewer, longer segments do.  The number of segments of a band is
the cheapest one that provably covers every document of the band; it is chosen
from the documents themselves.  All candidates are verified on their texts.

Documents with equal sets form a class, and only one of each class is joined.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swingtake.llm.components import components
from swingtake.llm.runtime import settle, ship_package
from swingtake.operators.small import bounded_broadcast

WORDS = 5                   # words of a shingle
CROWD = 16                  # documents; those of a key with more are first compared with a few centres
CENTRES = 4                 # centres for each document in a turn
TURNS = 2
BLOCK_DOCS = 500            # documents of a crowd's parts compared all with all
_COLUMNS = 4096             # shingles of a block looked at together
SHORT = 48                  # sets below this size use one-deletion neighbourhoods
_U = np.uint64
_TABLE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = _U(0x9E3779B97F4A7C15)
_PLACE = np.random.default_rng(21).integers(1, 2**64, WORDS, dtype=np.uint64) | _U(1)

# Lower ends of the size bands; smaller sets link only with equal ones.
BANDS = [4]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, int(BANDS[-1] * 1.2)))
# Segments per shingle of the largest set of a band, cheapest first; the last
# entry keeps every shingle in a segment of its own, which always covers.
PLANS = (0.27, 0.285, 0.30, 0.32, 0.35, 0.40, 0.50, 0.70, 1.0, 2.0, 0.0)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))]


class _Powers:
    """Powers of the base and of its inverse, extended on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            inverse = _U(pow(int(_BASE), -1, 1 << 64))
            steps = np.ones(size, np.uint64)
            steps[1:] = _BASE
            self.up = np.multiply.accumulate(steps)
            steps[1:] = inverse
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_powers = _Powers()


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    raw = np.frombuffer(b" " + (text or "").encode("utf-8").lower() + b" ", np.uint8)
    blank = (raw == 32) | ((raw - np.uint8(9)) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers.upto(len(raw) + 1)
    sums = np.cumsum(_TABLE[raw] * up[:len(raw)], dtype=np.uint64)
    words = _mix((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    n = len(words)
    if n < WORDS:
        return _mix((words * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + _U(n))
    total = np.zeros(n - WORDS + 1, np.uint64)
    for k in range(WORDS):
        total += words[k:n - WORDS + 1 + k] * _PLACE[k]
    return _distinct(_mix(total))


def segments(band: int, plan: int) -> int:
    """Number of segments of a band; 0: one for each shingle."""
    largest = BANDS[band + 1] - 1
    share = PLANS[plan] / (2 if BANDS[band] < SHORT else 1)
    return int(np.ceil(share * largest)) + (PLANS[plan] > 0)


def covering_plans(found: np.ndarray) -> int:
    """Bit mask of the plans that cover this set against every possible larger partner.

    A set that one plan covers may be missed by a dearer one, as its shingles fall
    into other segments.
    """
    n, mask = len(found), 1 << len(PLANS) - 1
    band = bisect_right(BANDS, n) - 1
    most = 2 if BANDS[band] < SHORT else 1
    for plan in range(len(PLANS) - 1):
        counts = np.bincount((found % _U(segments(band, plan))).astype(np.int64))
        if int(np.minimum(counts, most).sum()) > n // 4:
            mask |= 1 << plan
    return mask


def keys(found: np.ndarray, plans: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of a set, and for each how many keys of its kind the set can do without.

    A set has keys in its own band, and in those of smaller partners.  Only as
    many of its own as partners may differ in, and one, have to find a smaller or
    equal partner's match, so some are spare; keys for smaller partners only wait
    to be found and are marked -1.
    """
    n = len(found)
    out, spare = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    mixed = _mix(found + _BASE)
    own = bisect_right(BANDS, n) - 1
    lowest = max(0, bisect_right(BANDS, -(-4 * n // 5)) - 1)
    for band in range(lowest, own + 1):
        if band not in plans:       # no document of that size
            continue
        number = segments(band, plans[band])
        salt = _mix(np.array([band + 1], np.uint64))[0]
        free = 0
        if not number:
            here = _mix(mixed + salt)
            free = n - n // 4 - 1
        else:
            place = found % _U(number)
            order = np.argsort(place)
            place, parts = place[order], mixed[order]
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            sums = np.add.reduceat(parts, first) + _mix(place[first] + salt)
            here = _mix(sums)
            if BANDS[band] < SHORT:
                sizes = np.diff(np.append(first, n))
                left = np.repeat(sums, sizes) - parts
                here = _distinct(np.concatenate((here, _mix(left[np.repeat(sizes, sizes) > 1]))))
            else:
                free = len(first) - n // 4 - 1
        out.append(here)
        spare.append(np.full(len(here), free if band == own else -1, np.int32))
    return np.concatenate(out).view(np.int64), np.concatenate(spare)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixes, plans = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sums.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            mixes.append(int(_mix(found ^ _BASE).sum(dtype=np.uint64).view(np.int64)))
            plans.append(covering_plans(found) if len(found) >= BANDS[0] else 0)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
            "sum": pa.array(sums, pa.int64()), "mix": pa.array(mixes, pa.int64()),
            "plans": pa.array(plans, pa.int32())})


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a document, with the number of all of them."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingles(text.as_py())
            yield pa.RecordBatch.from_pydict({
                "id": np.full(len(found), doc_id), "shingle": found.view(np.int64), "n": np.full(len(found), len(found))})


def _jaccard_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, text of a, text of b) whose sets are similar enough."""
    for batch in batches:
        known: dict[int, tuple[str, np.ndarray]] = {}

        def found(doc_id: int, text: str) -> np.ndarray:
            if doc_id not in known or known[doc_id][0] != text:
                known[doc_id] = text, shingles(text)
            return known[doc_id][1]

        a, b, keep = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
        for i in range(len(a)):
            x, y = found(a[i], batch.column(2)[i].as_py()), found(b[i], batch.column(3)[i].as_py())
            if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                both = np.concatenate((x, y))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= 80 * (len(both) - common))
            else:
                keep.append(False)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among candidate ``pairs`` (a, b)."""
    pairs = settle(pairs, "candidates")
    wanted = bounded_broadcast(settle(pairs.select(F.col("a").alias("doc_id"))
                                      .union(pairs.select("b")).distinct(), "candidate-ids"))
    some = settle(texts.join(wanted, "doc_id", "leftsemi"), "candidate-texts")
    of_a = some.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    of_b = some.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return settle(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_jaccard_links, "a long, b long"), "shingle-links")


def _with_part(members: DataFrame, known: DataFrame | None) -> DataFrame:
    """``members`` with the ``part`` of each document: the smallest id it is ``known`` to hang together with."""
    if known is None:
        return members.withColumn("part", F.col("id"))
    known = known.withColumnRenamed("component", "part")
    return settle(members.join(known, "id", "left").withColumn("part", F.coalesce("part", "id")), "shingle-parts")


def _centre_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """For each document some centres of its keys that belong to other parts."""
    centres = placed.groupBy("key").agg(F.min_by(F.struct("id", "part"), F.xxhash64("key", "id", F.lit(turn))).alias("c"))
    met = (placed.join(centres, "key").where("part != c.part")
           .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b"), "id").distinct())
    some = Window.partitionBy("id").orderBy(F.xxhash64("a", "b"))
    return met.withColumn("at", F.row_number().over(some)).where(F.col("at") <= CENTRES).select("a", "b").distinct()


def _family_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Each document with the smallest one it hangs together with, all compared with all."""
    ids, found = rows["id"].to_numpy(), [shingles(t) for t in rows["text"]]
    sizes = np.array([len(x) for x in found])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, token, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    # Shingles of one document only add nothing to the intersections.
    owner, number = owner[counts[token] > 1], (np.cumsum(counts > 1) - 1)[token[counts[token] > 1]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, _COLUMNS):
        part = slice(*np.searchsorted(number, (low, low + _COLUMNS)))
        has = np.zeros((len(ids), _COLUMNS), np.float32)
        has[owner[part], number[part] - low] = 1
        common += has @ has.T
    near = 100 * common >= 80 * (sizes[:, None] + sizes[None, :] - common)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return pd.DataFrame({"a": root, "b": ids})[root < ids]
        root = lower


def _rare_shingles(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """``shingle``, ``id``, ``part`` and the documents ``often`` of the keys by which the parts of crowds can meet.

    Similar sets share one of the rarest fifth of their shingles, in one order for
    all.  A text that its crowd has not taken in holds many shingles of its own.
    """
    split = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    open_ids = settle(placed.join(split, "key", "leftsemi").select("id", "part").distinct(), "open-documents")
    found = settle(texts.withColumnRenamed("doc_id", "id").join(bounded_broadcast(open_ids.select("id")), "id", "leftsemi")
                   .mapInArrow(_all_shingles, "id long, shingle long, n long"), "open-shingles")
    often = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    rarest = Window.partitionBy("id").orderBy("often", "shingle")
    first = (found.join(often, "shingle").withColumn("at", F.row_number().over(rarest))
             .where("often > 1 AND at <= n - (4 * n + 4) DIV 5 + 1").select("shingle", "id").join(open_ids, "id"))
    first = settle(first, "rare-shingles")
    meet = first.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"), F.min("part").alias("low"), F.max("part").alias("high"))
    return settle(first.join(meet.where("low < high").drop("low", "high"), "shingle"), "rare-shingles")


def _crowd_links(rare: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the parts of crowds whose documents share frequent keys.

    Documents meet in blocks.  A large part has blocks of its own, which never meet
    each other, so only what is left over is compared with the whole crowd.
    """
    firsts = rare.groupBy("shingle").agg(F.min("id").alias("first"))
    family = components(rare.join(firsts, "shingle").select("id", "first"), "id", "first").withColumnRenamed("component", "family")
    members = settle(rare.select("id", "part").distinct().join(family, "id"), "families")
    sizes = members.groupBy("family", "part").agg(F.count(F.lit(1)).alias("size"))
    small = F.when(F.col("size") <= BLOCK_DOCS, F.col("size")).otherwise(0)
    sizes = settle(sizes.withColumn("rest", F.sum(small).over(Window.partitionBy("family"))), "family-parts")
    own = F.when(F.col("size") > BLOCK_DOCS, F.col("part"))
    number = F.when(own.isNull(), F.pmod(F.xxhash64("part"), F.ceil(F.col("rest") / BLOCK_DOCS))).otherwise(
        F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK_DOCS)))
    dealt = settle(members.join(sizes, ["family", "part"]).withColumn("own", own)
                   .select("id", "family", "own", F.xxhash64("family", "own", number).alias("block")), "family-blocks")
    x, y = (dealt.select("family", F.col("own").alias("own" + n), F.col("block").alias("block" + n)).distinct() for n in "xy")
    meetings = (x.join(y, "family").where("blockx <= blocky AND (ownx IS NULL OR owny IS NULL OR ownx != owny)")
                .withColumn("meeting", F.xxhash64("blockx", "blocky")))
    sides = meetings.select("meeting", F.explode(F.array_distinct(F.array("blockx", "blocky"))).alias("block"))
    wanted = dealt.join(sides, "block").select("meeting", "id")
    ids = bounded_broadcast(settle(dealt.select(F.col("id").alias("doc_id")), "family-ids"))
    return settle(wanted.join(texts.join(ids, "doc_id", "leftsemi").withColumnRenamed("doc_id", "id"), "id")
                  .groupBy("meeting").applyInPandas(_family_links, "a long, b long"), "family-links")


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all similar documents among those with a common key.

    Members of a crowded key are first compared with a few centres each, which
    joins nearly all variants of a text to one part in a few turns.  Afterwards
    only documents of different parts are compared: one link between two parts is
    as good as all, so the work does not follow the pairs of a crowd.
    """
    crowded = settle(members.where(F.col("n") > CROWD).select("key", "id"), "crowded-keys")
    links = known = None
    for turn in range(TURNS):
        found = _verify(_centre_pairs(_with_part(crowded, known), turn), texts)
        links = found if links is None else links.unionByName(found)
        known = components(links)
    rare = _rare_shingles(_with_part(crowded, known), texts)
    sparse = (_with_part(members.where(F.col("n") <= CROWD).select("key", "id", "asks"), known).select("key", "id", "asks", "part")
              .union(rare.where(F.col("often") <= CROWD).select("shingle", "id", F.lit(True), "part")))
    x, y = (sparse.select("key", *[F.col(c).alias(c + n) for c in ("id", "asks", "part")]) for n in "xy")
    pairs = (x.join(y, "key").where("idx < idy AND partx != party AND (asksx OR asksy)")
             .select(F.col("idx").alias("a"), F.col("idy").alias("b")).distinct())
    return links.unionByName(_verify(pairs, texts)).unionByName(_crowd_links(rare.where(F.col("often") > CROWD), texts))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between documents
    with a Jaccard similarity of at least 0.8, the document included.  Texts that
    are null or have no words link with nothing.  Rows that share an id count as
    one document; a row without an id gets the component of its exact copies.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = settle(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, sum long, mix long, plans int"), "shingle-sets")
    same = ["n_shingles", "sum", "mix"]
    classes = settle(sets.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("first_id"), F.bit_and("plans").alias("plans")), "shingle-classes")
    sizes = classes.where(F.col("n_shingles") >= BANDS[0]).groupBy("n_shingles").agg(F.bit_and("plans").alias("plans"))
    common: dict[int, int] = {}     # plans that cover every document of a band
    for row in sizes.collect():     # one row per distinct size
        band = bisect_right(BANDS, row["n_shingles"]) - 1
        common[band] = common.get(band, -1) & row["plans"]
    plans = {band: (mask & -mask).bit_length() - 1 for band, mask in common.items()}

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at in range(0, len(ids), 500):
                found, spare = zip(*(keys(shingles(t.as_py()), plans) for t in batch.column(1)[at:at + 500]))
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate(found), "id": np.repeat(ids[at:at + 500], [len(k) for k in found]),
                    "spare": np.concatenate(spare)})

    copies = bounded_broadcast(settle(
        sets.join(classes.select(*same, "first_id"), same)
        .where(F.col("doc_id") != F.col("first_id")).select("doc_id").distinct(), "shingle-copies"))
    firsts = texts.where("doc_id IS NOT NULL").join(copies, "doc_id", "leftanti")
    shared = Window.partitionBy("key")
    met = (firsts.mapInArrow(keys_of, "key long, id long, spare int")
           .withColumns({"first": F.min("id").over(shared), "last": F.max("id").over(shared),
                         "n": F.count(F.lit(1)).over(shared)})
           .where("first < last").drop("first", "last"))
    # The most frequent keys of a document are the spare ones: common passages find nobody.
    common_first = Window.partitionBy("id", F.col("spare") < 0).orderBy(F.desc("n"), "key")
    ranked = settle(met.withColumn("asks", (F.col("spare") >= 0) & (F.row_number().over(common_first) > F.col("spare")))
                    .drop("spare"), "shingle-keys")
    asked = ranked.where("asks").select("key").distinct()
    members = settle(ranked.join(asked, "key", "leftsemi"), "shingle-members")
    links = _links(members, texts)
    reach = components(links).withColumnRenamed("id", "first_id")
    placed_classes = classes.join(reach, "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return (sets.join(placed_classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
