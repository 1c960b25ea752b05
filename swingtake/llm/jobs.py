"""The text operators with production settings, each over a whole table of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Tokenizer files
come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.llm import (
    bpe,
    filter_audit,
    license_scan,
    near_vectors,
    packing,
    personal_data,
    ranked_search,
    shingle_join,
    token_blocks,
    top_k,
    toxicity,
    url_templates,
    warc,
)
from swingtake.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as block files and describe them from the files."""
    files = token_blocks.write_token_files(_read(spark, data_dir, "documents"), tokenizer_path())
    return token_blocks.read_token_files(spark, files)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_read(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack_pieces(pieces)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; numbers of ids and digests of both results."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", bpe.token_ids(docs, "text", tokenizer_path()).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decoded_text(encoded, "ids", tokenizer_path()))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


HELD_OUT_FOLDS = 5


def _held_out():
    """One document in five never lends its label to a model."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labelled documents, without the held-out ones."""
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    return toxicity.fit(_read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_toxicity(spark, data_dir)
    return (docs.select("doc_id", _held_out().alias("held_out"),
                        toxicity.toxicity(docs, "text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 0.8 of their five-word shingles."""
    return shingle_join.similar_documents(_read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    found = top_k.top_k(_read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all vectors that are nearly equal in direction."""
    return near_vectors.near_vectors(_read(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and describe every record from them.

    Digest and length of a stored payload are taken from the payload itself.
    """
    archives = warc.normalise_archives(warc.write_archives(_read(spark, data_dir, "pages")))
    records = warc.read_archives(spark, archives)
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    found = personal_data.personal_data(_read(spark, data_dir, "documents"))
    return found.withColumn("base", F.sha2(F.col("base"), 256)).withColumnRenamed("base", "base_sha256")


# Hosts and paths that may or may not enter the corpus.
URL_RULES = (
    url_templates.Rule("allow", "com", "/"),
    url_templates.Rule("block", "example.com", "/en/"),
    url_templates.Rule("allow", "www.example.com", "/en/"),
    url_templates.Rule("block", "net", "/es/"),
    url_templates.Rule("block", "net", "/fr/"),
)


# Words of gambling, adult, pill and advertising sites; a page whose URL has one is labelled unwanted.
UNWANTED_URL_WORDS = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "cialis", "escort", "gambling", "jackpot", "pills",
    "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page; templates learn from the words in URLs."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    words = "|".join(UNWANTED_URL_WORDS)
    unwanted = F.rlike("url", F.lit(f"(?i)(?<![a-z0-9])({words})(?![a-z0-9])"))
    return url_templates.judge_urls(pages, URL_RULES, unwanted=unwanted).select("page_id", "host", "path", "rule", "verdict")


# Phrases whose every place counts, with the label each stands for.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed licence phrases and notices of common licences in all documents."""
    found = license_scan.scan_licenses(_read(spark, data_dir, "documents"), LICENSE_PHRASES)
    base = F.filter("notices", lambda x: x["fixed"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return ranked_search.rank_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove, by language, in every order they can run in."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
