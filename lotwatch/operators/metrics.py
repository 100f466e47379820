"""Time-grain metrics (M1-M4): a value per day, week, month, quarter, year and
over all time.

The input is aggregated once at day grain (one shuffle whose map side combines
rows), then the coarser grains are rolled up from that small day table.  Means
carry (sum, count) through the roll-up, so every grain's mean is computed from
the underlying rows, never as a mean of daily means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.lifecycle import LISTING_LIFECYCLE_SQL
from lotwatch.operators.reports import sold_listings

# Grains in output order and the period start of a date at each grain.
GRAINS = ["day", "week", "month", "quarter", "year", "all_time"]


def period_start(grain: str, d: Column) -> Column:
    if grain == "day":
        return d
    if grain == "all_time":
        return F.lit(None).cast("date")
    return F.trunc(d, grain)


def metric_by_grain(df: DataFrame, date_column: str, value: Column, calculation: str) -> DataFrame:
    """(grain, period_start, value) for every grain and every period holding at
    least one input row.  ``calculation`` is ``sum`` or ``average``."""
    d = F.col(date_column)
    daily = (df.where(d.isNotNull()).groupBy(d.alias("d"))
             .agg(F.sum(value).alias("total"), F.count(value).alias("n")))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(g, F.col("d")).alias("period_start"))
                        for g in GRAINS])
    rolled = (daily.select(F.inline(periods), "total", "n")
              .groupBy("grain", "period_start")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    if calculation == "sum":
        result = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    elif calculation == "average":
        result = F.try_divide(F.col("total").cast("double"), F.col("n").cast("double"))
    else:
        raise ValueError(calculation)
    return rolled.select("grain", "period_start", result.alias("value"))


def metric_published(flow: DataFrame) -> DataFrame:
    """Listings published per period: sum of the flow's published counts (M1)."""
    return metric_by_grain(flow, "date", F.col("count_published"), "sum")


def metric_sold(flow: DataFrame) -> DataFrame:
    """Listings sold per period: sum of the flow's sold counts (M2)."""
    return metric_by_grain(flow, "date", F.col("count_sold"), "sum")


def metric_sold_price(wide: DataFrame) -> DataFrame:
    """Unrounded mean price of sold listings by sale date (M3)."""
    return metric_by_grain(sold_listings(wide), "sold_at", F.col("price"), "average")


def metric_time_to_sell(wide: DataFrame) -> DataFrame:
    """Unrounded mean days to sell of sold listings by sale date (M4)."""
    return metric_by_grain(sold_listings(wide), "sold_at", F.col("time_to_sell"), "average")


# --- The same results stated in SQL (DuckDB) ---------------------------------
# One GROUP BY per grain, stacked with UNION ALL.


def _grains_sql(source: str, date: str, value: str) -> str:
    parts = [f"SELECT 'day' AS grain, {date} AS period_start, {value} AS value FROM src GROUP BY {date}"]
    for grain in ["week", "month", "quarter", "year"]:
        start = f"CAST(date_trunc('{grain}', {date}) AS DATE)"
        parts.append(f"SELECT '{grain}', {start}, {value} FROM src GROUP BY {start}")
    parts.append(f"SELECT 'all_time', CAST(NULL AS DATE), {value} FROM src HAVING count(*) > 0")
    return f"WITH src AS ({source}) " + " UNION ALL ".join(parts)


_SOLD = f"SELECT * FROM ({LISTING_LIFECYCLE_SQL}) WHERE status = 'SOLD'"

METRIC_PUBLISHED_SQL = _grains_sql("SELECT * FROM flow", "date", "CAST(sum(count_published) AS BIGINT)")
METRIC_SOLD_SQL = _grains_sql("SELECT * FROM flow", "date", "CAST(sum(count_sold) AS BIGINT)")
METRIC_SOLD_PRICE_SQL = _grains_sql(_SOLD, "sold_at", "avg(price)")
METRIC_TIME_TO_SELL_SQL = _grains_sql(_SOLD, "sold_at", "avg(time_to_sell)")
