"""What buyers and sellers can learn from the wide listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.operators.timeseries import on_sale_intervals


def region_share_per_week(wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Share of the listings on sale that each region and class holds, per week.

    A listing counts once for each day on sale; ``share`` is of the week, ``class_share``
    of the week and class.  Intervals are expanded per week, not per day.
    """
    weeks = F.sequence(F.trunc("_lo", "week"), F.trunc("_hi", "week"), F.expr("INTERVAL 7 DAYS"))
    spans = on_sale_intervals(wide, settings).select("region", "class", "_lo", "_hi", F.explode(weeks).alias("week_start"))
    days = F.datediff(F.least("_hi", F.date_add("week_start", 6)), F.greatest("_lo", "week_start")) + 1
    counted = spans.groupBy("week_start", "region", "class").agg(F.sum(days).alias("on_sale_days"))
    of = lambda *by: F.col("on_sale_days") / F.sum("on_sale_days").over(Window.partitionBy(*by))
    return counted.select("*", of("week_start").alias("share"), of("week_start", "class").alias("class_share"))


def value_kept_by_model(wide: DataFrame) -> DataFrame:
    """Per model family, the share of its price that a car keeps with a further year of age.

    The share follows from the slope of the logarithm of sold prices over the model year;
    sales of one year alone do not tell it.
    """
    sold = wide.where("status = 'SOLD' AND year IS NOT NULL AND price > 0")
    slope = F.regr_slope(F.log(F.col("price").cast("double")), F.col("year").cast("double"))
    return sold.groupBy("model").agg(
        F.count("*").alias("sold"), F.avg("price").alias("avg_price"),
        F.when(F.min("year") < F.max("year"), F.exp(-slope)).alias("value_kept"))


def time_to_sell_curve(wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per model family, the share of listings unsold after each number of days.

    The Kaplan-Meier estimate over listings published since tracking began: one that is
    still on sale counts until it was last seen.
    """
    days = F.when(F.col("status") == "SOLD", F.col("time_to_sell")).otherwise(
        F.datediff(F.to_date("last_scraped_at"), "published_at") + 1)
    listings = wide.where(F.col("published_at") >= F.lit(settings.tracking_start)).select("model", "status", days.alias("days"))
    counted = listings.where("days IS NOT NULL").groupBy("model", "days").agg(
        F.count("*").alias("listings"), F.count_if(F.col("status") == "SOLD").alias("sold"))
    # A window holds one row for each number of days, whatever the number of listings.
    model = Window.partitionBy("model")
    at_risk = counted.withColumn("at_risk", F.sum("listings").over(model.orderBy(F.desc("days"))))
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(model.orderBy("days"))
    return at_risk.withColumn("unsold_share", share).where("sold > 0").select("model", "days", "at_risk", "sold", "unsold_share")


def on_sale_price_check(wide: DataFrame) -> DataFrame:
    """Each listing on sale next to the mean price at which comparable cars sold.

    Cars are comparable in the same model family, age band and mileage band.  A
    ``price_ratio`` below 1 marks an offer cheaper than those sales.
    """
    segment = ["model", "recency", "km_bracket"]
    sold = wide.where("status = 'SOLD' AND price IS NOT NULL").groupBy(*segment).agg(
        F.count("*").alias("comparables"), F.avg("price").alias("sold_price"))
    return wide.where("status = 'ONGOING'").join(sold, segment, "left").select(
        "ad_id", "url", "model", "price", "site_rec", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"),
        "sold_price", F.try_divide(F.col("price").cast("double"), "sold_price").alias("price_ratio"))
