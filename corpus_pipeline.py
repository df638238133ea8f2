"""Corpus preparation: from raw documents to token ids.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``,
where ``docs`` has the columns of the ``documents`` table, and returns what
the next one works on: documents judged toxic are dropped, one document of
each near-duplicate group stays, documents that hold benchmark items are
dropped, secrets are masked, and the last stage encodes what is left.
Documents without a text pass every filter, and those without an id are never
taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm import byte_bpe, contamination, near_duplicates, secrets, toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from the ``labels`` table."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").cast("int").alias("label"))
    return toxicity.score_toxicity(docs, labels, keep=COLUMNS).filter("score < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies."""
    copies = near_duplicates.near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return contamination.without_items(docs.select(COLUMNS), spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; ``n_chars`` follows where a text changes."""
    found = secrets.find_secrets(docs.select(COLUMNS)).withColumn("_text", secrets.redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("_text")).otherwise(F.col("n_chars")).cast("long")
    return found.select("doc_id", F.col("_text").alias("text"), "lang", "source", n_chars.alias("n_chars"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_documents(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again, so a failure repeats one stage."""
    path = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
