"""Token-id files: patched frame-of-reference blocks with an index of block starts.

A file holds the ids of many documents in ascending document order:

* ``magic``, then the number of documents, ids and exceptions (64-bit each);
* per document: its id (64-bit) and number of ids (64-bit);
* per block of 128 ids: the minimum (32-bit), the packed width in bits (8-bit)
  and the number of exceptions (8-bit);
* the blocks, in ascending order of width, each id less its minimum and cut to
  the width.  A block's start follows from the widths, so the index needs no
  offsets; the last block is padded with its minimum;
* the exceptions: position in the block (8-bit) and the bits above the width
  (32-bit) of each id that does not fit.

The width of a block is the one that holds ``FITTING`` of its 128 ids, so a few
large ids do not widen the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingtake.llm.encoding import library_encoder
from swingtake.llm.files import new_file, open_file, write_file
from swingtake.llm.runtime import parts_for, scratch_path, settle, ship_package

MAGIC = b"PFORIDS1"
BLOCK = 128
FITTING = 116               # ids of a block that its width must hold: about the 90th percentile
FILE_IDS = 4_000_000        # ids after which a task starts its next file
_STRIPE = 4096              # blocks packed at once

_FILES = "part int, seq int, path string, n_docs long, n_ids long"
_DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_ids(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """The byte strings of one file."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    blocks[:len(ids)] = ids
    blocks = blocks.reshape(n_blocks, BLOCK)
    minima = blocks.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    blocks -= minima[:, None]
    fitting = np.partition(blocks, FITTING - 1, axis=1)[:, FITTING - 1] if n_blocks else minima
    widths = _bit_length(fitting)
    high = blocks >> widths[:, None].astype(np.uint32)
    at_block, at_place = np.nonzero(high)
    yield MAGIC + np.array([len(doc_ids), len(ids), len(at_block)], dtype="<u8").tobytes()
    yield doc_ids.astype("<i8").tobytes()
    yield lengths.astype("<u8").tobytes()
    yield minima.astype("<u4").tobytes()
    yield widths.tobytes()
    yield np.bincount(at_block, minlength=n_blocks).astype(np.uint8).tobytes()
    for width in np.unique(widths[widths > 0]):
        members = np.flatnonzero(widths == width)
        shifts = np.arange(width, dtype=np.uint32)
        for i in range(0, len(members), _STRIPE):
            rows = blocks[members[i:i + _STRIPE]]
            yield np.packbits(((rows[:, :, None] >> shifts) & 1).astype(np.uint8)).tobytes()
    yield at_place.astype(np.uint8).tobytes()
    yield high[at_block, at_place].astype("<u4").tobytes()


def unpack_ids(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids of one file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token-id file")
    n_docs, n_ids, n_high = (int(x) for x in np.frombuffer(data, "<u8", 3, 8))
    at = 32
    n_blocks = -(-n_ids // BLOCK)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    doc_ids, lengths = take("<i8", n_docs), take("<u8", n_docs)
    minima, widths, counts = take("<u4", n_blocks), take("u1", n_blocks), take("u1", n_blocks)
    blocks = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]):
        members = np.flatnonzero(widths == width)
        for i in range(0, len(members), _STRIPE):
            some = members[i:i + _STRIPE]
            bits = np.unpackbits(take("u1", len(some) * BLOCK * int(width) // 8))
            bits = bits.reshape(len(some), BLOCK, width)
            for k in range(int(width)):
                blocks[some] |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
    places, high = take("u1", n_high), take("<u4", n_high)
    at_block = np.repeat(np.arange(n_blocks), counts)
    blocks[at_block, places] |= high << widths[at_block].astype(np.uint32)
    blocks += minima[:, None]
    return doc_ids, lengths.astype(np.int64), blocks.reshape(-1)[:n_ids]


def _write_task(batches: Iterator[pa.RecordBatch], tokenizer_path: str, folder: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    encode = library_encoder(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    part, seq = TaskContext.get().partitionId(), 0
    doc_ids: list[int] = []
    encoded: list[bytes] = []
    size = 0

    def flush() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        lengths = np.array([len(x) // 4 for x in encoded], dtype=np.int64)
        path = new_file(folder, ".ids")
        write_file(path, pack_ids(np.array(doc_ids, dtype=np.int64), lengths, ids))
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()),
            "path": [path], "n_docs": [len(doc_ids)], "n_ids": [len(ids)]})

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            encoded.append(encode(text.as_py()) + end)
            size += len(encoded[-1]) // 4
            if size >= FILE_IDS:
                yield flush()
                doc_ids, encoded, size, seq = [], [], 0, seq + 1
    if doc_ids:
        yield flush()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None,
                      end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
                      ) -> DataFrame:
    """Encode every text and write the ids in ascending document order.

    Each document ends with ``end_id``; a null text counts as empty.  Rows that
    repeat an id stay separate documents, next to each other, in the order of
    their texts; rows without an id are left out, as the files are keyed by it.
    Returns the list of files with ``start``, the number of ids before each.
    A task names its files anew in every attempt, and only listed files count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or scratch_path(spark, "token-files")
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                           F.col(text_column).alias("text"))
               .where("doc_id IS NOT NULL")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = settle(ordered.mapInArrow(
        partial(_write_task, tokenizer_path=tokenizer_path, folder=folder, end_id=end_id),
        _FILES), "token-file-list")
    # One row per task is enough to place the files: tasks follow the document order.
    by_part = files.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = by_part.select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids"))
                            .alias("_before"))
    in_part = Window.partitionBy("part").orderBy("seq")
    return (files.join(before, "part")
            .withColumn("start", F.col("_before") + F.sum("n_ids").over(in_part) - F.col("n_ids"))
            .drop("_before"))


def _read_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with open_file(path) as f:
                doc_ids, lengths, ids = unpack_ids(f.read())
            ends = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths,
                "ids_crc32": pa.array(crcs, pa.int64())})


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document of the listed files, computed from the stored ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is their checksum as little-endian
    unsigned 32-bit integers.
    """
    ship_package(spark)
    listed = settle(files.select("path", "start"), "token-file-starts")
    return (listed.repartition(parts_for(listed.count(), 1)).mapInArrow(_read_task, _DOCS))
