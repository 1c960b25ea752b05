"""Packing documents into fixed-length training sequences, with certified bin counts.

Documents are dealt to groups and packed by best-fit decreasing.  A lower bound
from dual-feasible functions certifies a group whose number of sequences cannot
be improved.  The sequences with room left in the other groups change places:
whole sequences are dealt to new, fewer groups, their documents are packed
again, and the result is kept where it takes no more sequences than before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.llm.encoding import library_encoder
from swingtake.llm.runtime import parts_for, settle, ship_package

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 50_000       # pieces packed together in one task

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut_task(batches: Iterator[pa.RecordBatch], tokenizer_path: str, size: int, end_id: int
              ) -> Iterator[pa.RecordBatch]:
    encode = library_encoder(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        out: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            n = len(ids) // 4
            start, piece, stop = 0, 0, (n - 1) % size + 1
            while start < n:
                out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                start, piece, stop = stop, piece + 1, stop + size
        doc_ids, pieces, starts, lengths, crcs = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token pieces of every document: at most ``size`` ids each.

    A document is its ids and ``end_id``; a null text counts as empty and still
    has its end id.  Only longer documents are cut, and then the first piece is
    the short one.  Every row of ``docs`` counts, also with a repeated or null id.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        partial(_cut_task, tokenizer_path=tokenizer_path, size=size, end_id=end_id), _PIECES)


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins any packing of ``lengths`` needs.

    For each threshold t up to half the size, the function that rounds lengths
    over size - t up to the size and lengths under t down to nothing is
    dual-feasible, so the total it gives over the size is a bound.  So is the
    number of lengths over half, with the functions that count shares of 1/k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    t = np.arange(0, size // 2 + 1)
    large = number[size] - number[size - t]
    middle = total[size - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    best = int(np.max(large - (-middle // size)))
    for k in range(1, 9):
        # Shares: with (k + 1) * x not a multiple of the size, x counts floor((k + 1) x / size) / k.
        scaled = (k + 1) * np.arange(size + 1)
        share = np.where(scaled % size == 0, scaled / ((k + 1) * size), scaled // size / k)
        share[size] = 1.0
        best = max(best, int(np.ceil((counts * share).sum() - 1e-6)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, and the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, n_bins = 0, 0            # bit r of rooms: some bin has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = size, n_bins, n_bins + 1
        bins[i], offsets[i] = chosen, size - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, n_bins


def _pack_group(rows: pd.DataFrame, size: int, turn: int) -> pd.DataFrame:
    lengths = rows["length"].to_numpy()
    before = rows["sequence_id"].nunique() if turn else len(rows) + 1
    bins, offsets, n_bins = best_fit_decreasing(lengths, size)
    if n_bins < before:
        # Numbers of one turn and group are not used by any other.
        first = ((turn * (1 << 20) + int(rows["dealt"].iloc[0])) << 32)
        rows = rows.assign(sequence_id=first + bins, offset=offsets)
    filled = rows.groupby("sequence_id")["length"].transform("sum")
    certified = min(n_bins, before) <= fewest_bins(lengths, size)
    return rows.assign(settled=certified | (filled == size))


def _packer(size: int, turn: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return _pack_group(rows, size, turn)
    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_LENGTH,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``size``.

    Pieces lie in their sequence without gaps from offset 0.  Other columns are
    kept; those with the two names are replaced.  Groups exchange sequences until
    an exchange saves none.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    names = [f"_c{i}" for i in range(len(columns))]
    rows = pieces.toDF(*names).withColumn("length", F.col(names[columns.index("length")]).cast("long"))
    rows = settle(rows.withColumns({
        "dealt": F.lit(0).cast("long"), "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"), "settled": F.col("length") == size}), "packing-0")
    done = [rows.where("settled").withColumn("sequence_id", -1 - F.col("sequence_id"))]
    open_rows = rows.where("NOT settled")
    turn, groups, saved = 0, 0, True
    while saved and groups != 1:
        n, before = open_rows.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if not n:
            break
        # Whole sequences move, so a group can fall back on what it was dealt.
        groups = parts_for(n, group_pieces)
        dealt = open_rows.withColumn("dealt", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)))
        rows = settle(dealt.groupBy("dealt").applyInPandas(_packer(size, turn), dealt.schema),
                      f"packing-{turn + 1}")
        done.append(rows.where("settled"))
        open_rows = rows.where("NOT settled")
        saved = groups == 1 or rows.agg(F.count_distinct("sequence_id")).first()[0] < before
        turn += 1
    packed = open_rows
    for part in done:
        packed = packed.unionByName(part)
    return packed.select(*[F.col(a).alias(b) for a, b in zip(names, columns)], "sequence_id", "offset")
