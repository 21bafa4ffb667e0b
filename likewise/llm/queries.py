"""The operators with production settings, each over a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.llm import (decontamination, importance_resampling, jaccard_join, language_id, merkle_manifest, mixing,
                          personal_data, sharding, token_counts, token_records, url_filter, vector_search)
from likewise.llm.url_filter import Rule


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and where it must be cut to fit 4096 of them."""
    model = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), model)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places documents in 40 shards of near-equal bytes; more shards may move any document."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                                              returned=["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"), returned=["doc_id"])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token records with end id 2 and reads them back."""
    definition = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    return token_records.token_files(_table(spark, data_dir, "documents"), definition, end_id=2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, against all vectors."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
        F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))).alias("_odd"))
    vectors = vectors.where(F.col("vector").isNotNull() & ~F.coalesce("_odd", F.lit(True))).drop("_odd")
    return vector_search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws the 5 % of documents whose wording is most like that of the benchmark."""
    return importance_resampling.importance_scores(_table(spark, data_dir, "documents"),
                                                   _table(spark, data_dir, "benchmark"), percent=5)


#: Sites and sections that were decided by hand.
URL_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks each page by its address."""
    weights = url_filter.train_filter(url_filter.labelled_urls())
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, weights)


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks a copy of the documents, in which every fifth text has lost its capitals, against their manifest."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    manifest = merkle_manifest.build_manifest(_table(spark, data_dir, "documents"),
                                              {"text": F.when(changed, lower).otherwise(F.col("text"))})
    return merkle_manifest.check_documents(manifest)
