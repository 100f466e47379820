"""Running monitors over sightings as they stream in.

Both keep their aggregation state in the stream's checkpoint and emit, per
micro-batch, only the keys whose aggregate changed (update mode).  Those changes
are written to a per-batch folder that a replay overwrites, and the current
result is the latest change of every key.  After each run the latest changes are
compacted into a new base, so a read touches that base and the changes written
since, not the whole history.  No watermark is set: a late crawl's rows are
counted like any other.

The per-listing monitor keeps its state per (listing, crawl), not per listing, so
a listing read on every result page spreads over as many state keys as it has
crawls and is never held by one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.sources import storage

BATCH = "batch_id"


def _run_changelog(agg: DataFrame, out: str, checkpoint: str) -> None:
    def write(changes: DataFrame, batch_id: int) -> None:
        (changes.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(out, f"{BATCH}={batch_id:010d}")))

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


COMPACTED = "_compacted"


def _compacted_upto(spark: SparkSession, out: str) -> int | None:
    """Newest batch folded into a compacted base, or None without one."""
    base = os.path.join(out, COMPACTED)
    if not storage.path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [int(st.getPath().getName().split("=")[1]) for st in fs.listStatus(path)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def _has_changes(spark: SparkSession, out: str) -> bool:
    if not storage.path_exists(spark, out):
        return False
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.getPath().getName().startswith(f"{BATCH}=") for st in fs.listStatus(path))


def _changes(spark: SparkSession, out: str) -> DataFrame | None:
    """The compacted base (if any) plus every change written after it.  The base
    lives in a folder starting with '_', which the change reader skips."""
    upto = _compacted_upto(spark, out)
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(os.path.join(out, COMPACTED, f"upto={upto:010d}")))
    if _has_changes(spark, out):
        newer = spark.read.parquet(out)
        parts.append(newer if upto is None else newer.where(F.col(BATCH) > F.lit(upto)))
    if not parts:
        return None
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def _latest(spark: SparkSession, out: str, keys: list[str], values: list[str], schema: str,
            with_batch: bool = False) -> DataFrame:
    changes = _changes(spark, out)
    if changes is None:
        return spark.createDataFrame([], schema)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    extra = [F.col(f"_v.{BATCH}").alias(BATCH)] if with_batch else []
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], *extra)


def compact_changes(spark: SparkSession, out: str, keys: list[str], values: list[str], schema: str) -> None:
    """Write the latest change of every key as a new compacted base, so later reads
    skip every change folder up to it.  Nothing is deleted."""
    latest = _latest(spark, out, keys, values, schema, with_batch=True)
    newest = latest.select(F.max(BATCH)).first()[0]
    if newest is None or newest == _compacted_upto(spark, out):
        return
    latest.write.mode("overwrite").parquet(os.path.join(out, COMPACTED, f"upto={newest:010d}"))


def _source(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(schemas.RAW_SNAPSHOT).parquet(storage.stream_source_path(spark, source))


def crawl_row_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Rows and scrape time range per crawl, over every sighting file that arrived
    in ``source``; returns the current result."""
    rows = _source(spark, source).where(F.col("started_scrape_at").isNotNull())
    agg = rows.groupBy("started_scrape_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"))
    _run_changelog(agg, out, checkpoint)
    keys, values = ["started_scrape_at"], ["rows", "first_scraped_at", "last_scraped_at"]
    schema = ("started_scrape_at timestamp_ntz, rows bigint, first_scraped_at timestamp_ntz, "
              "last_scraped_at timestamp_ntz")
    compact_changes(spark, out, keys, values, schema)
    return _latest(spark, out, keys, values, schema)


def stream_listing_last_seen(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Per listing: first sighting, latest crawl, crawls seen and sightings, over
    every sighting file that arrived in ``source``; returns the current result."""
    pairs = _source(spark, source).groupBy("ad_id", "started_scrape_at").agg(
        F.min("scraped_at").alias("first_scraped_at"), F.count(F.lit(1)).alias("sightings"))
    _run_changelog(pairs, out, checkpoint)
    keys, values = ["ad_id", "started_scrape_at"], ["first_scraped_at", "sightings"]
    schema = "ad_id string, started_scrape_at timestamp_ntz, first_scraped_at timestamp_ntz, sightings bigint"
    compact_changes(spark, out, keys, values, schema)
    state = _latest(spark, out, keys, values, schema)
    return state.groupBy("ad_id").agg(
        F.min("first_scraped_at").alias("first_scraped_at"), F.max("started_scrape_at").alias("last_crawl"),
        F.count("started_scrape_at").alias("crawls"), F.sum("sightings").cast("bigint").alias("sightings"))


# The same result stated in SQL (DuckDB): the final results over the whole table.
CRAWL_ROW_COUNTS_SQL = """
SELECT started_scrape_at, count(*) AS rows, min(scraped_at) AS first_scraped_at,
       max(scraped_at) AS last_scraped_at
FROM ad_snapshots WHERE started_scrape_at IS NOT NULL GROUP BY 1
"""

LISTING_LAST_SEEN_SQL = """
SELECT ad_id, min(scraped_at) AS first_scraped_at, max(started_scrape_at) AS last_crawl,
       count(DISTINCT started_scrape_at) AS crawls, count(*) AS sightings
FROM ad_snapshots GROUP BY ad_id
"""
