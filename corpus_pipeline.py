"""From raw documents to balanced training shards, stage by stage.

Each stage takes the documents that the one before it kept and returns documents; the
last adds the shard.  Run it from another program with :func:`run`, or stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from lotwatch.llm.rows import read_table
from lotwatch.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.keep_civil(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what documents share with benchmark items."""
    return decontamination.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, repeating documents where it asks for more."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return sharding.add_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", balance_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every stage's result is stored.

    What a stage keeps aside while it works is deleted when its result is stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = storage.fresh_dir(spark, f"pipeline-{name}")
        with storage.work_folders(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
