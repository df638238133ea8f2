"""The operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, folder)``, reads ``documents``, ``labels``,
``benchmark``, ``embeddings`` or ``pages`` there, and returns one row per row
of the table it judges (searches: per query and rank). Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm import (
    byte_bpe,
    contamination,
    filter_audit,
    main_text,
    near_duplicates,
    packing,
    quality,
    secrets,
    subword_lattice,
    top_products,
    toxicity,
    wavelet,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _labels(spark: SparkSession, folder: str, name: str, seen: Column) -> DataFrame:
    return _table(spark, folder, "labels").filter(seen).select("doc_id", F.col(name).cast("int").alias("label"))


def subword_lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; fold 2 of 7 is held out of training."""
    documents = _table(spark, folder, "documents")
    scored = subword_lattice.score_documents(documents, _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), *scored.columns[1:])


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of fold 0 of 5 are held out."""
    labels = _labels(spark, folder, "toxic", _fold(5) != 0)
    return _judged(toxicity.score_toxicity(_table(spark, folder, "documents"), labels), _fold(5) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of fold 1 of 3 are held out."""
    labels = _labels(spark, folder, "quality", _fold(3) != 1)
    return _judged(quality.score_quality(_table(spark, folder, "documents"), labels), _fold(3) == 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of quantised components, of every fiftieth vector id."""
    vectors = top_products.quantised(_table(spark, folder, "embeddings"))
    return top_products.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of each known form, and all spans as ``kind:start:end``."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, secrets.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != secrets.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, and how much of it."""
    return contamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into wavelet shards, and read from them where each stands and what it holds."""
    path = f"{fresh_dir(spark, 'token-shards')}/shards"
    wavelet.write_shards(_table(spark, folder, "documents"), path)
    return wavelet.read_shards(spark, path)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level BPE ids and of the bytes decoded from them."""
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1,024."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of every order of five document filters removes, by language, and the good and toxic documents among it."""
    kinds = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    counts = filter_audit.document_failures(_table(spark, folder, "documents"), F.col("lang"), _table(spark, folder, "labels"), kinds)
    return filter_audit.audit_filters(counts, "".join(filter_audit.FILTERS), list(kinds))
