"""Named jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import (credentials, decontamination, jaccard_join, language, licenses, mixing, near_duplicates, neighbours,
                          personal_data, rows, sharding, toxicity)
from lotwatch.llm.rows import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    return decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a key belongs to, by the CRC of its text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), (fold(f"{rows.ROW}.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offensive")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.shard_report(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.find_classes(read_table(spark, root, "documents"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links between nearly equal sets of three-word shingles."""
    return jaccard_join.link_documents(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(fold("doc_id", 4) != 2))
    return language.label_languages(docs.select("doc_id", "text"), model).select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), (fold(f"{rows.ROW}.doc_id", 4) == 2).alias("held_out"),
        "lang_pred", "score", "stretches")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.secret_report(read_table(spark, root, "documents"))
