"""Every stage of the corpus pipeline on built documents, and all of them together."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from swingtake.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src", None if t is None else len(t)) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: every fifth one is marked toxic by the invented word 'grumf'; two are near copies of others."""
    r = random.Random(6)
    texts = [[f"w{r.randrange(3000)}" for _ in range(60)] for _ in range(300)]
    for i in range(0, 300, 5):
        texts[i][7] = "grumf"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(400, rows[1][1] + " more"), (401, rows[2][1]), (402, None), (403, ""), (404, "write to a.b@c.org or +1 632 555 4827")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def test_stages_keep_clean_documents_and_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    calm = stages["toxicity"](spark, docs, folder)
    assert {r["doc_id"] for r in calm.collect()} == {i for i in texts if i % 5 or i >= 400}
    single = stages["near_duplicates"](spark, docs, folder)
    assert {r["doc_id"] for r in single.collect()} == set(texts) - {400, 401}
    masked = stages["personal_data"](spark, docs, folder)
    found = {r["doc_id"]: r for r in masked.collect()}
    assert found[404]["text"] == "write to [EMAIL] or [PHONE]" and found[404]["n_chars"] == 27
    assert all(found[i]["text"] == t for i, t in texts.items() if i != 404)
    assert calm.columns == single.columns == masked.columns == docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_the_pipeline_packs_what_all_stages_keep(spark, corpus):
    folder, texts = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {i for i in texts if i % 5 or i >= 400} - {400, 401}
    assert {p["doc_id"] for p in pieces} == kept and len(pieces) == len(kept)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 2048 and len(filled) == -(-sum(filled.values()) // 2048)


def test_held_out_labels_are_never_learned_from(spark, corpus, tmp_path):
    """The label of every held-out document is turned round; the scores stay the same."""
    from pyspark.sql import functions as F

    folder, _ = corpus
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    one, other = (sorted(map(tuple, jobs.toxicity_scores(spark, d).collect())) for d in (folder, str(tmp_path)))
    assert one == other and any(r[1] for r in one)
