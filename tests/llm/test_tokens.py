"""Token-id files, BPE and packing against the tokenizer library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from swingtake.llm import bpe, encoding, packing, token_blocks

DOCS = "text string, doc_id long, ids string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null, empty, repeated and very long texts, and a column named like a result."""
    rows = [(None, 4, "x"), ("", 2, None), ("Hello  world,\n\n it's 12\xa0km", 9, "x"),
            ("Hello  world,\n\n it's 12\xa0km", 9, "x"), ("word " * 9000, 7, "x"), ("ab<|endoftext|> c", 1, "x"),
            ("é中😀" * 50, 3, "x")]
    return spark.createDataFrame(rows, DOCS)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_both_encoders_equal_the_library_on_random_texts(path, library):
    random.seed(5)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "a", "the", "ing", "'s", "12", "²", ".", "!!", "é", "́", "中",
             "<|endoftext|>", "_", "==", "\r"]
    for _ in range(4000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 10)))
        expected = np.array(_ids(library, text), "<u4").tobytes()
        assert encoding.library_encoder(path)(text) == expected, repr(text)
        assert bpe.prefix_encoder(path)(text) == expected, repr(text)


def test_texts_encoded_together_equal_the_library_when_the_word_table_overflows(path, library, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_KEPT", 300)
    monkeypatch.setattr(encoding, "GROUP_CHARS", 5000)
    draw = random.Random(6)
    letters = "abcdeinorst" * 3 + "é中😀'.,"
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 90))) for _ in range(900)]
    texts = [None, "", *(" ".join(draw.choices(words, k=40)) for _ in range(60)), "x" * 20_000, "a  b<|endoftext|>"]
    encoder = bpe.TextEncoder(bpe.PrefixEncoder(path).encode_chunks, encoding.read_specials(path))
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids == np.array(_ids(library, text), "<u4").tobytes()


def test_blocks_round_trip_with_outliers():
    random_ids = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        ids = (random_ids.random(n) ** 4 * 50_000).astype(np.uint32)
        ids[:n // 100] = 2**32 - 1
        data = b"".join(token_blocks.pack_ids(np.array([-3]), np.array([n]), ids))
        docs, lengths, back = token_blocks.unpack_ids(data)
        assert docs.tolist() == [-3] and lengths.tolist() == [n] and (back == ids).all()


def test_files_describe_every_document(spark, path, library, odd_docs):
    files = token_blocks.write_token_files(odd_docs, path)
    rows = sorted(token_blocks.read_token_files(spark, files).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect()), strict=True):
        ids = np.array([*_ids(library, text), 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_decoding_gives_the_text_back(path, odd_docs):
    encoded = odd_docs.withColumn("ids", bpe.token_ids(odd_docs, "text", path))
    for row in encoded.withColumn("back", bpe.decoded_text(encoded, "ids", path)).collect():
        assert row["back"] == (row["text"] or "")


def test_pieces_fill_sequences_without_gaps(path, library, odd_docs):
    packed = packing.pack_pieces(packing.token_pieces(odd_docs, path, size=64), size=64, group_pieces=3).toPandas()
    expected = sorted((r["doc_id"], len(_ids(library, r["text"])) + 1) for r in odd_docs.collect())
    assert packed["length"].sum() == sum(n for _, n in expected)
    assert packed[packed["piece"] > 0]["length"].eq(64).all()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
        assert rows["length"].sum() <= 64


def test_bin_bound_holds_and_packing_is_close():
    random_sizes = np.random.default_rng(2)
    for high in (20, 60, 100):
        lengths = random_sizes.integers(1, high + 1, 400)
        bins, _, n = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        assert -(-lengths.sum() // 100) <= packing.fewest_bins(lengths, 100) <= n <= 1.1 * packing.fewest_bins(lengths, 100) + 1
    assert packing.fewest_bins(np.array([51, 51, 51]), 100) == 3


def test_empty_tables(spark, path):
    none = spark.createDataFrame([], DOCS)
    assert token_blocks.read_token_files(spark, token_blocks.write_token_files(none, path)).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, path)).count() == 0
    assert hashlib.sha256(encoding.library_encoder(path)(None)).hexdigest() == hashlib.sha256().hexdigest()
