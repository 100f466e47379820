"""Reports over the wide listing table and the daily tables.

The wide table holds one row per listing, so every report is one aggregation
whose partial (map-side) step shrinks the data before the shuffle.  No report
collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.lifecycle import LISTING_LIFECYCLE_SQL

SOLD = "SOLD"
PRO = "PRO"
PRIVATE = "Particulier"


def sold_listings(wide: DataFrame) -> DataFrame:
    """Listings inferred as sold (F1)."""
    return wide.where(F.col("status") == F.lit(SOLD))


def segment(df: DataFrame, **equals) -> DataFrame:
    """Case-sensitive equality filter on several columns at once (F2)."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def date_window(df: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Inclusive date cut-offs."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start))
    if end is not None:
        df = df.where(c <= F.lit(end))
    return df


def published_per_day(flow: DataFrame, since: dt.date) -> DataFrame:
    """Daily total of new listings from ``since``, in date order."""
    return (date_window(flow, "date", since).groupBy("date")
            .agg(F.sum("count_published").cast("bigint").alias("count_published"))
            .orderBy("date"))


def sold_per_day(flow: DataFrame, since: dt.date) -> DataFrame:
    """Daily total of sales from ``since`` as int, in date order (R2)."""
    return (date_window(flow, "date", since).groupBy("date")
            .agg(F.sum("count_sold").cast("int").alias("count_sold"))
            .orderBy("date"))


def inventory_per_day(inventory: DataFrame) -> DataFrame:
    """Sum of ``count`` per date of the inventory table, in date order (R3).  An
    empty day reads 1, its placeholder row."""
    return inventory.groupBy("date").agg(F.sum("count").cast("bigint").alias("inventory")).orderBy("date")


def sales_by_model(wide: DataFrame) -> DataFrame:
    """Mean price and number of sales per model family."""
    return sold_listings(wide).groupBy("model").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("sales"))


def _side_mean(value: str, seller: str) -> Column:
    return F.avg(F.when(F.col("seller") == F.lit(seller), F.col(value)))


def seller_price_comparison(wide: DataFrame, model: str = "PEUGEOT 208", recency: str = "< 2 years") -> DataFrame:
    """Mean sold price of professional and of private sellers within one segment,
    as one row (R5).  An empty side is NULL."""
    seg = segment(sold_listings(wide), model=model, recency=recency)
    return seg.agg(_side_mean("price", PRO).alias("pro_price"), _side_mean("price", PRIVATE).alias("private_price"))


def price_by_publication_day(wide: DataFrame, model: str = "PEUGEOT 208", recency: str = "< 2 years") -> DataFrame:
    """Mean sold price and listing count per publication date in a segment."""
    seg = segment(sold_listings(wide), model=model, recency=recency)
    return seg.groupBy("published_at").agg(F.avg("price").alias("avg_price"),
                                            F.count(F.lit(1)).alias("listings"))


# --- The same results stated in SQL (DuckDB) ---------------------------------

_SOLD = f"(SELECT * FROM ({LISTING_LIFECYCLE_SQL}) WHERE status = 'SOLD')"

SALES_BY_MODEL_SQL = f"""
SELECT model, avg(price) AS avg_price, count(*) AS sales FROM {_SOLD} GROUP BY model
"""

SELLER_PRICE_COMPARISON_SQL = f"""
SELECT avg(CASE WHEN seller = 'PRO' THEN price END) AS pro_price,
       avg(CASE WHEN seller = 'Particulier' THEN price END) AS private_price
FROM {_SOLD} WHERE model = 'PEUGEOT 208' AND recency = '< 2 years'
"""

PRICE_BY_PUBLICATION_DAY_SQL = f"""
SELECT published_at, avg(price) AS avg_price, count(*) AS listings
FROM {_SOLD} WHERE model = 'PEUGEOT 208' AND recency = '< 2 years' GROUP BY published_at
"""

PUBLISHED_PER_DAY_SQL = f"""
SELECT date, CAST(sum(count_published) AS BIGINT) AS count_published
FROM flow WHERE date >= DATE '2023-02-28' GROUP BY date
"""

SOLD_PER_DAY_SQL = f"""
SELECT date, CAST(sum(count_sold) AS INTEGER) AS count_sold
FROM flow WHERE date >= DATE '2023-02-28' GROUP BY date
"""
