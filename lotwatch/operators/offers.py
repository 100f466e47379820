"""Which offers deserve a look, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbeaten_offers(wide: DataFrame) -> DataFrame:
    """Cars on sale for which no other of the same model is cheaper, newer and less driven.

    An offer beats another if it is nowhere worse and somewhere better; equal offers stay
    together.  Offers are first reduced to the least mileage for each model, year and price,
    which bounds what a window over one model can hold, however many offers there are.
    """
    offers = wide.where("status = 'ONGOING' AND price IS NOT NULL AND km IS NOT NULL AND year IS NOT NULL AND model IS NOT NULL")
    least = offers.groupBy("model", "year", "price").agg(F.min("km").alias("km"))
    # Each offer competes in its own year and in all earlier years of its model.
    years = offers.groupBy("model").agg(F.collect_set("year").alias("years"))
    rivals = least.join(years, "model").select("model", "year", "price", "km", F.explode(F.filter("years", lambda y: y <= F.col("year"))).alias("against"))
    best = rivals.groupBy("model", F.col("against"), "price").agg(
        F.min("km").alias("any_km"), F.min(F.when(F.col("year") > F.col("against"), F.col("km"))).alias("newer_km"),
        F.min(F.when(F.col("year") == F.col("against"), F.col("km"))).alias("km"))
    by_price = Window.partitionBy("model", "against").orderBy("price")
    cheaper = F.min("any_km").over(by_price.rowsBetween(Window.unboundedPreceding, -1))
    newer = F.min("newer_km").over(by_price.rowsBetween(Window.unboundedPreceding, 0))
    unbeaten = best.select("model", F.col("against").alias("year"), "price", "km", cheaper.alias("cheaper"), newer.alias("newer")).where(
        "km IS NOT NULL AND (cheaper IS NULL OR cheaper > km) AND (newer IS NULL OR newer > km)")
    return offers.join(unbeaten, ["model", "year", "price", "km"], "left_semi").select("ad_id", "url", "model", "price", "km", "year")


def region_price_gap(wide: DataFrame) -> DataFrame:
    """How much less or more comparable cars sell for in each region, per model.

    Cars are comparable in the same model, age band and mileage band, and count where those
    sold in two regions or more.  ``price_level`` is what they sold for, divided by what such
    cars sell for over all regions.
    """
    segment = ["model", "recency", "km_bracket"]
    by_region = wide.where("status = 'SOLD' AND price IS NOT NULL AND region IS NOT NULL").groupBy(*segment, "region").agg(
        F.count("*").alias("sold"), F.sum("price").alias("paid"))
    kind = Window.partitionBy(*segment)
    expected = F.col("sold") * F.sum("paid").over(kind).cast("double") / F.sum("sold").over(kind)
    compared = by_region.select("*", expected.alias("expected"), F.count("*").over(kind).alias("regions")).where("regions >= 2")
    return compared.groupBy("model", "region").agg(
        F.sum("sold").alias("sold"), F.try_divide(F.sum("paid").cast("double"), F.sum("expected")).alias("price_level"))


UNBEATEN_OFFERS_SQL = """
WITH o AS (SELECT ad_id, url, model, price, km, year FROM lifecycle
           WHERE status = 'ONGOING' AND price IS NOT NULL AND km IS NOT NULL AND year IS NOT NULL AND model IS NOT NULL)
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM o b WHERE b.model = o.model AND b.price <= o.price AND b.km <= o.km AND b.year >= o.year
    AND (b.price < o.price OR b.km < o.km OR b.year > o.year))
"""

REGION_PRICE_GAP_SQL = """
WITH s AS (SELECT model, recency, km_bracket, region, price FROM lifecycle
           WHERE status = 'SOLD' AND price IS NOT NULL AND region IS NOT NULL),
g AS (SELECT model, recency, km_bracket, avg(price) AS expected FROM s GROUP BY ALL HAVING count(DISTINCT region) >= 2)
SELECT s.model, s.region, count(*) AS sold, sum(price) / nullif(sum(expected), 0) AS price_level
FROM s JOIN g ON s.model = g.model AND s.recency = g.recency AND s.km_bracket = g.km_bracket GROUP BY s.model, s.region
"""
