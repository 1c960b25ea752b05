"""Vector search against comparing every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from swingtake.llm import near_vectors, top_k

ROWS = "embedding array<float>, vec_id long, score int"


def _rows():
    """Random vectors in groups of near copies, exact copies, and unusable ones."""
    r = np.random.default_rng(8)
    centres = r.normal(size=(60, 32))
    vectors = np.vstack([centres, *(centres[:6] + 0.08 * r.normal(size=(6, 32)) for _ in range(8))]).astype(np.float32)
    rows = [(v.tolist(), i, 0) for i, v in enumerate(vectors)]
    rows += [(rows[3][0], 900, 0), (None, 901, 0), ([0.0] * 32, 902, 0), ([float("nan")] * 32, 903, 0), ([1.0], 950, 0)]
    return rows


def _finite(rows):
    return [(i, np.array(v, float)) for v, i, _ in rows if v and len(v) == 32 and np.isfinite(v).all()]


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROW_BLOCK", 20)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 5)
    rows = _rows()
    found = top_k.top_k(spark.createDataFrame(rows, ROWS), F.col("id") % 10 == 0).collect()
    ints = [(i, np.floor(v * 256).astype(int)) for i, v in _finite(rows)]
    expected = []
    for q, a in ints:
        if q % 10 == 0:
            best = sorted((-int(a @ b), i) for i, b in ints if i != q)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_near_vectors_find_the_pairs(spark):
    rows = _rows()
    found = {r["id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(found) == len(rows)
    usable = [(i, v / np.linalg.norm(v)) for i, v in _finite(rows) if v.any()]
    true = {i: sum(float(v @ w) >= 0.9 for j, w in usable if j != i) for i, v in usable}
    assert all(found[i]["n_links"] <= n for i, n in true.items())
    assert sum(found[i]["n_links"] for i in true) >= 0.9 * sum(true.values())
    assert found[900]["component_id"] == 3 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (901, 902, 903))


def test_pairs_just_above_the_threshold_are_found(spark):
    """Random vectors, each with one partner at a cosine between 0.90 and 0.93."""
    r = np.random.default_rng(5)
    a, b = r.normal(size=(2, 1000, 16))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = r.uniform(0.901, 0.93, size=(1000, 1))
    partners = cosine * a + np.sqrt(1 - cosine ** 2) * b
    rows = [(v.tolist(), i, 0) for i, v in enumerate(np.vstack([a, partners]))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, ROWS))
    assert found.agg(F.sum("n_links")).first()[0] >= 0.93 * 2000


def test_empty_table(spark):
    none = spark.createDataFrame([], ROWS)
    assert near_vectors.near_vectors(none).count() == 0 and top_k.top_k(none, F.lit(True)).count() == 0
