"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``, works
on all documents that the stage before it kept, and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.llm import jobs, packing, personal_data, shingle_join, toxicity
from swingtake.llm.runtime import settle
from swingtake.operators.small import bounded_broadcast


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects; null and empty texts stay."""
    model = jobs.fitted_toxicity(spark, sf_dir)
    return docs.where(toxicity.toxicity(docs, "text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones.

    Rows that repeat an id and its text count as copies too.  Rows that share an id
    with different texts stay or go together.  Null and empty texts, and rows without
    an id, stay.
    """
    groups = settle(shingle_join.similar_documents(docs), "similar-documents")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(bounded_broadcast(settle(dropped, "dropped-documents")), "doc_id", "leftanti")
    repeated = bounded_broadcast(settle(repeated, "repeated-documents"))
    return (kept.join(repeated, "doc_id", "leftanti")
            .unionByName(kept.join(repeated, "doc_id", "leftsemi").dropDuplicates(["doc_id", "text"]))
            .select(docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text, and a null text stays null."""
    masked = personal_data.masked_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into token pieces and place them in training sequences; an empty text has its end token."""
    return packing.pack_pieces(packing.token_pieces(docs, jobs.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is stored."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
