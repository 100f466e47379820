"""Figures for any period from one small summary of each day's crawls.

A day's summary holds a sketch of its listings and one of its prices.  Sketches of several
days merge into one of the whole period, so a listing seen on many days counts once and no
period reads the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import parsing
from lotwatch.sources import storage

CRAWL = "started_scrape_at"
# Distinct listings are within 3% (four standard errors), ranks of prices within 1%.
LISTING_BITS = 14
PRICE_SIZE = 400
PERIODS = (7, 28)
SUMMARY = "rows long, listings binary, priced long, prices binary, date date"


def summarize_days(raw: DataFrame) -> DataFrame:
    """One row per day with a crawl: ``date``, number of ``rows``, and sketches of its ``listings`` and ``prices``."""
    price = parsing.parse_grouped_int(F.col("price")).cast("long")
    return raw.where(F.col(CRAWL).isNotNull()).groupBy(F.to_date(CRAWL).alias("date")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("ad_id", F.lit(LISTING_BITS)).alias("listings"),
        F.count("price").alias("priced"), F.kll_sketch_agg_bigint(price, F.lit(PRICE_SIZE)).alias("prices"))


def renew_summaries(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """The stored summaries at ``path``, after renewing the days that gained rows.

    Counting a day's rows tells whether it changed; only changed days are summarised and
    their folders replaced, so running it again changes nothing.
    """
    changed = raw.where(F.col(CRAWL).isNotNull()).groupBy(F.to_date(CRAWL).alias("date")).agg(F.count("*").alias("rows"))
    if storage.path_exists(spark, path):
        changed = changed.join(spark.read.schema(SUMMARY).parquet(path).select("date", "rows"), ["date", "rows"], "left_anti")
    storage.checkpoint_root(spark)
    # One row per day.
    changed = changed.select("date").checkpoint()
    touched = raw.join(F.broadcast(changed), F.to_date(CRAWL) == F.col("date"), "left_semi")
    if not changed.isEmpty() or not storage.path_exists(spark, path):
        summarize_days(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def rolling_figures(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct listings and median price of the ``days`` days that end with each ``date`` with a crawl.

    ``median_price`` is NULL for a period without a price.
    """
    length = F.explode(F.array(*[F.lit(days) for days in periods])).alias("days")
    reached = summaries.select("*", length).withColumn("until", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))))
    dates = summaries.select(F.col("date").alias("until")).distinct()
    merged = reached.join(dates, "until", "left_semi").groupBy("until", "days").agg(
        F.hll_union_agg("listings").alias("listings"), F.sum("priced").alias("priced"),
        F.kll_merge_agg_bigint(F.when(F.col("priced") > 0, F.col("prices"))).alias("prices"))
    median = F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).cast("double"))
    return merged.select(F.col("until").alias("date"), "days", F.hll_sketch_estimate("listings").alias("listings"), median.alias("median_price"))
