"""Alerts for listings that are offered well below what comparable cars sold for.

Sightings are read as a stream.  The query's checkpoint keeps which files were read and which
listings were alerted, and the alerts' folder lists the files of finished batches only, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import lifecycle
from lotwatch.plans import incremental
from lotwatch.sources import storage
from lotwatch.sources.tables import Lookups

# An offer below this share of the mean price of comparable sales is a bargain.
BARGAIN_SHARE = 0.8
SEGMENT = ["model", "recency", "km_bracket"]
ALERT = "ad_id long, scraped_at timestamp_ntz, price int, sold_price double"


def comparable_sales(wide: DataFrame) -> DataFrame:
    """Mean price of sold cars by model, age band and mileage band."""
    return wide.where("status = 'SOLD' AND price IS NOT NULL").groupBy(*SEGMENT).agg(F.avg("price").alias("sold_price"))


def bargains(sightings: DataFrame, sales: DataFrame, lookups: Lookups, share: float = BARGAIN_SHARE,
             settings: Settings = Settings()) -> DataFrame:
    """Raw sightings whose price is below ``share`` of what comparable cars sold for."""
    seen = incremental.observe(sightings, lookups, settings).select("ad_id", "scraped_at", "model", "price", "year", "km")
    seen = lifecycle.attach_km_bracket(lifecycle.attach_recency(seen, lookups.year_bands, settings), lookups.km_bands, settings)
    known = storage.bounded_broadcast(sales, settings.broadcast_max_rows)
    return seen.join(known, SEGMENT).where(F.col("price") < share * F.col("sold_price")).select("ad_id", "scraped_at", "price", "sold_price")


def price_alerts(spark: SparkSession, inbox: str, root: str, sales: DataFrame, lookups: Lookups, share: float = BARGAIN_SHARE,
                 settings: Settings = Settings(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once for each listing with a bargain among the files that arrived in ``inbox``; returns all alerts so far.

    Run it again whenever files arrive; ``root`` keeps the alerts and the progress.
    """
    reader = spark.readStream.schema(schemas.RAW_SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = bargains(reader.parquet(storage.stream_source_path(spark, inbox)), sales, lookups, share, settings)
    alerts = os.path.join(root, "alerts")
    # Without a time limit, an alerted listing is remembered for good.
    query = (found.dropDuplicates(["ad_id"]).writeStream.format("parquet").option("path", alerts)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ALERT).parquet(alerts)
