"""Exact byte-level BPE by dynamic programming over prefixes, and its decoder.

BPE applies its merges in order of rank, but the result can be found from left
to right.  Every prefix of a piece has one encoding, and that encoding has one
last token.  The last token of a prefix is the vocabulary entry that ends there
and is *compatible* with the last token of the prefix before it: merging the two
side by side would leave the border between them alone.  A suffix-matching
automaton names the longest entry that ends at each position, and each entry
names the next shorter one; back-pointers then give the ids.  Cost is linear in
the text, whatever its pieces look like.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.llm.encoding import TextEncoder, byte_letters, read_specials, word_and_marks
from swingtake.llm.runtime import ship_package

# The split pattern of the vocabulary: contractions, words, numbers, symbols, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = math.inf
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHORT = 64                 # bytes; shorter pieces are encoded together
_FEW = 32                   # pieces; fewer are encoded one by one
_PAIR_BITS = 21             # a worker remembers up to 2 ** 21 tested pairs


class SuffixMatches:
    """Names the longest entry that ends at each byte of a text.

    A state stands for the longest end of the bytes read so far that begins
    some entry.  States and moves between them are made when a text first needs them.
    """

    def __init__(self, entries: dict[bytes, int]):
        self.entries = entries
        self.beginnings = {e[:n] for e in entries for n in range(1, len(e) + 1)}
        self.length = np.zeros(max(entries.values()) + 1, np.int32)
        self.shorter = np.zeros_like(self.length)           # entry -> next shorter one that ends it
        for text, i in entries.items():
            self.length[i] = len(text)
            self.shorter[i] = self._ending(text[1:])
        self.states = {b"": 1}
        self.read = [b"", b""]                              # state -> its bytes
        self.longest = np.zeros(len(self.beginnings) + 2, np.int32)         # state -> entry
        self.moves = np.zeros((len(self.beginnings) + 2, 256), np.int32)    # 0: not made yet

    def _ending(self, text: bytes) -> int:
        while text and text not in self.entries:
            text = text[1:]
        return self.entries.get(text, -1)

    def move(self, state: int, byte: int) -> int:
        target = self.moves.item(state, byte)
        if not target:
            text = self.read[state] + bytes((byte,))
            while text not in self.beginnings:
                text = text[1:]
            target = self.states.setdefault(text, len(self.read))
            if target == len(self.read):
                self.read.append(text)
                self.longest[target] = self._ending(text)
            self.moves[state, byte] = target
        return target

    def move_all(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        targets = self.moves[states, data]
        new = np.flatnonzero(targets == 0)
        if new.size:
            for key in np.unique(states[new] * 256 + data[new]).tolist():
                self.move(*divmod(key, 256))
            targets[new] = self.moves[states[new], data[new]]
        return targets


class PrefixEncoder:
    """Encodes one piece at a time from the merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.width = max(self.ids.values()) + 1
        self.rank: dict[int, int] = {}                      # pair of ids -> rank of its merge
        self.halves: dict[int, tuple[int, int, int]] = {}   # id -> left, right, rank
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, merged = self.ids[left], self.ids[right], self.ids[left + right]
            self.rank[a * self.width + b] = rank
            self.halves.setdefault(merged, (a, b, rank))
        spelled = token_bytes(path)
        letters = set(byte_letters().values())
        self.matches = SuffixMatches({spelled[i]: i for token, i in self.ids.items()
                                      if token in letters or i in self.halves})
        self.compatible = lru_cache(maxsize=2 ** 17)(self._border_survives)
        self.tested = np.full(2 ** _PAIR_BITS, -1, np.int64)    # twice the pair, plus 1 if it fits
        self.edges: tuple[dict, dict] = ({}, {})

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is built, first to last.

        Each comes with the rank of the merge that absorbs it.  ``side`` 0 is
        the left edge, 1 the right.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, absorbed = [(token, _NEVER)], token
            while absorbed in self.halves:
                half = self.halves[absorbed]
                absorbed = half[side]
                known.append((absorbed, half[2]))
            known.reverse()
            self.edges[side][token] = known
        return known

    def _border_survives(self, left: int, right: int) -> bool:
        """Whether the border survives when the bytes of both tokens are merged together."""
        ends, starts = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_gone), (b, b_gone) = ends[i], starts[j]
            across = self.rank.get(a * self.width + b, _NEVER)
            # Of merges with the same rank the leftmost goes first.
            if across < a_gone and across <= b_gone and across != _NEVER:
                return False
            if a_gone == b_gone == _NEVER:
                return True
            if a_gone <= b_gone:
                i += 1
            else:
                j += 1

    def compatible_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self.width + right
        places = (pairs.astype(np.uint64) * _SPREAD >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
        found = self.tested[places]
        new = np.flatnonzero(found >> 1 != pairs)
        if new.size:
            asked, which = np.unique(pairs[new], return_inverse=True)
            answers = [2 * p + self.compatible(*divmod(p, self.width)) for p in asked.tolist()]
            found[new] = np.array(answers, np.int64)[which]
            self.tested[places[new]] = found[new]
        return (found & 1).astype(bool)

    def encode_piece(self, piece: bytes) -> bytes:
        """The ids of one piece as little-endian 32-bit bytes."""
        matches = self.matches
        longest, length, shorter = matches.longest.item, matches.length.item, matches.shorter.item
        last: list[int] = []            # last token of the prefix that ends at each byte
        state = 1
        for end, byte in enumerate(piece):
            state = matches.move(state, byte)
            token = longest(state)
            while (start := end - length(token)) >= 0 and not self.compatible(last[start], token):
                token = shorter(token)
            last.append(token)
        ids, at = [], len(last) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length(last[at])
        return np.array(ids[::-1], "<u4").tobytes()

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """``encode_piece`` for many short pieces, which move on by one byte together."""
        matches = self.matches
        length, shorter = matches.length, matches.shorter
        order = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        sizes = np.array([len(pieces[i]) for i in order])
        widest = int(sizes[0])
        data = np.frombuffer(b"".join(pieces[i].ljust(widest) for i in order), np.uint8).reshape(-1, widest)
        last = np.zeros((widest, len(order)), np.int32)
        state = np.ones(len(order), np.int32)
        for end in range(widest):
            going = int(np.searchsorted(-sizes, -end))      # pieces with a byte here
            state = matches.move_all(state[:going], data[:going, end])
            token = matches.longest[state]
            unsure = np.flatnonzero(length[token] <= end)
            while unsure.size:
                tried = token[unsure]
                fits = self.compatible_all(last[end - length[tried], unsure], tried)
                unsure = unsure[~fits]
                token[unsure] = shorter[token[unsure]]
                unsure = unsure[length[token[unsure]] <= end]
            last[end, :going] = token
        # Follow the back-pointers; every piece fills its row from the right.
        ids = np.zeros((len(order), widest), "<u4")
        filled = np.zeros(len(order), np.int64)
        at, open_rows = sizes - 1, np.arange(len(order))
        while open_rows.size:
            token = last[at[open_rows], open_rows]
            filled[open_rows] += 1
            ids[open_rows, widest - filled[open_rows]] = token
            at[open_rows] -= length[token]
            open_rows = open_rows[at[open_rows] >= 0]
        rows, row_bytes = ids.tobytes(), 4 * widest
        encoded = [b""] * len(order)
        for row, (i, n) in enumerate(zip(order, filled.tolist())):
            stop = (row + 1) * row_bytes
            encoded[i] = rows[stop - 4 * n:stop]
        return encoded

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = [[p.encode("utf-8") for p in word_and_marks(c) or SPLIT.findall(c)] for c in chunks]
        pieces = {p for found in cut for p in found}
        short = [p for p in pieces if len(p) < _SHORT] if len(pieces) >= _FEW else []
        ids = dict(zip(short, self.encode_short(short))) if short else {}
        for piece in pieces - ids.keys():
            ids[piece] = self.encode_piece(piece)
        return [b"".join(map(ids.__getitem__, found)) for found in cut]


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> TextEncoder:
    return TextEncoder(PrefixEncoder(path).encode_chunks, read_specials(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes each id stands for; special tokens stand for their own text."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    as_byte = {letter: b for b, letter in byte_letters().items()}
    specials = {i: s.encode("utf-8") for s, i in read_specials(path).items()}
    table = [b""] * (max([*vocabulary.values(), *specials]) + 1)
    for token, i in vocabulary.items():
        if i not in specials:
            table[i] = bytes(as_byte[c] for c in token)
    for i, text in specials.items():
        table[i] = text
    return table


def token_ids(df: DataFrame, text: Column | str, tokenizer_path: str) -> Column:
    """The ids of a text column as little-endian unsigned 32-bit bytes.

    Equal to what the tokenizer library gives without special tokens,
    truncation or padding; null and empty texts give no ids.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = prefix_encoder(tokenizer_path)
        return pa.array(encoder.encode_all(t.as_py() for t in texts), pa.binary())

    return encode(text)


def decoded_text(df: DataFrame, ids: Column | str, tokenizer_path: str) -> Column:
    """The text of a column of ids; special tokens are kept, null gives null."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        table = token_bytes(tokenizer_path)
        return pa.array((None if not row.is_valid else b"".join(
            map(table.__getitem__, np.frombuffer(row.as_py(), "<u4").tolist())
        ).decode("utf-8", "replace") for row in rows), pa.string())

    return decode(ids)
