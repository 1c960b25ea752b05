"""Byte-level BPE ids of whole texts, one distinct word at a time.

Byte-level BPE never merges across the pieces its split pattern cuts, so the
ids of a text are the ids of its space-separated chunks in order.  Words
repeat, and each worker process therefore encodes a distinct chunk once and
keeps the result in a bounded table.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# Unicode's White_Space characters: what \s means in the split pattern.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Splitting at single spaces is exact unless a space has white space on both sides.
_WIDE_GAP = re.compile(f" (?:[{WHITE}]|\\Z)")
_PUNCTUATION = ".,;:!?"
_ID_BYTES = struct.Struct("<I")
MAX_KEPT = 500_000          # distinct chunks a worker keeps
_MAX_KEPT_LENGTH = 48       # longer chunks hardly ever repeat

GROUP_CHARS = 4_000_000     # texts whose new chunks are encoded together

Encode = Callable[[list[str]], list[bytes]]
_Parts = list[tuple[dict[str, bytes], list[str]]]


def word_and_marks(chunk: str) -> list[str] | None:
    """The two pieces of a plain word with punctuation after it, or None for any other chunk.

    The split pattern cuts such a chunk into one run of letters and one of marks.
    """
    stem = chunk.rstrip(_PUNCTUATION)
    word = stem[1:] if stem[:1] == " " else stem
    if word.isalpha() and max(word) < "ɐ":
        return [stem, chunk[len(stem):]] if len(stem) < len(chunk) else [stem]
    return None


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for b in range(256):
        if b not in letters:
            letters[b] = chr(256 + len(letters) - len(printable))
    return letters


_LETTERS = str.maketrans({chr(b): c for b, c in byte_letters().items()})


def as_letters(piece: str) -> str:
    """``piece`` spelled as in the vocabulary, one character per UTF-8 byte."""
    return piece.encode("utf-8").decode("latin-1").translate(_LETTERS)


def read_specials(path: str) -> dict[str, int]:
    """Added tokens of a tokenizer file; their text is never split further."""
    with open(path, encoding="utf-8") as f:
        added = json.load(f)["added_tokens"]
    for token in added:
        if token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"]:
            raise ValueError(f"added token {token['content']!r} has options that are not supported")
    return {token["content"]: token["id"] for token in added}


class _Known(dict):
    """Chunk -> ids as little-endian 32-bit bytes."""

    def __init__(self, encode: Encode, prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode([self.prefix + chunk])[0]
        if len(self) < MAX_KEPT and len(chunk) <= _MAX_KEPT_LENGTH:
            self[chunk] = ids
        return ids

    def learn(self, chunks: set[str]) -> None:
        """Encode the new ones of ``chunks`` together.

        A full table first drops the half that came last: common chunks come early.
        """
        new = [c for c in chunks - self.keys() if len(c) <= _MAX_KEPT_LENGTH]
        if self and len(self) + len(new) > MAX_KEPT:
            for chunk in list(self)[min(len(self), MAX_KEPT) // 2:]:
                del self[chunk]
            new = [c for c in chunks - self.keys() if len(c) <= _MAX_KEPT_LENGTH]
        self.update(zip(new, self.encode([self.prefix + c for c in new])))


class TextEncoder:
    """Ids of whole texts, given a function that encodes a list of chunks."""

    def __init__(self, encode: Encode, specials: dict[str, int]):
        self.after_space = _Known(encode, " ")
        self.as_is = _Known(encode, "")
        self.specials = {s: _ID_BYTES.pack(i) for s, i in specials.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit bytes; null counts as empty."""
        return _joined(self._parts(text))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; the new chunks of many texts are encoded together."""
        group, chars = [], 0
        for text in texts:
            group.append(self._parts(text))
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[_Parts]) -> Iterator[bytes]:
        for table in (self.after_space, self.as_is):
            table.learn(set().union(*(chunks for parts in group for used, chunks in parts if used is table)))
        return map(_joined, group)

    def _parts(self, text: str | None) -> _Parts:
        """Chunks of ``text`` in order, each run with the table that has its ids."""
        if not text:
            return []
        if any(s in text for s in self.specials):
            return [found for part in self.cut.split(text) if part
                    for found in ([(self.specials, [part])] if part in self.specials else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> _Parts:
        if _WIDE_GAP.search(text):
            return [(self.as_is, CHUNK.findall(text))]
        first, *rest = text.split(" ")
        return [(self.as_is, [first] if first else []), (self.after_space, rest)]


def _joined(parts: _Parts) -> bytes:
    return b"".join([b"".join(map(table.__getitem__, chunks)) for table, chunks in parts])


@lru_cache(maxsize=2)
def library_encoder(path: str) -> TextEncoder:
    """An encoder on the ``tokenizers`` library, equal to its ``encode`` without special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_chunk(chunk: str) -> list[int]:
        pieces = word_and_marks(chunk)
        if pieces:
            return [t.id for piece in pieces for t in model.tokenize(as_letters(piece))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return TextEncoder(lambda chunks: [b"".join(map(_ID_BYTES.pack, encode_chunk(c))) for c in chunks],
                       read_specials(path))
