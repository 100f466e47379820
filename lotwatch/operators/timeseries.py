"""Daily tables: flow of published and sold listings, and inventory on sale.

Both avoid the joins a calendar table invites.  The flow turns each listing into
one or two dated events and aggregates once (A3, A4, O2 in a single pass).  The
inventory expands each listing's on-sale interval with ``sequence``, so its cost
is linear in the rows it outputs instead of days x listings; daily totals use
+1/-1 events and a running sum over the (small) calendar instead of expanding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators.calendar import reporting_days

FLOW_COLUMNS = ["date", *schemas.FLOW_DIMENSIONS, "count_published", "count_sold"]
INVENTORY_COLUMNS = ["date", "ad_id", *schemas.INVENTORY_DIMENSIONS, "count", "price", "km"]
# The flow is stored sorted by date and its first eight dimensions.
FLOW_ORDER = ["date", *schemas.FLOW_DIMENSIONS[:8]]


def ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending sort with NULLs last (O1).  Applied to final output only."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def flow_events(wide: DataFrame) -> DataFrame:
    """One published event per listing and one sold event per sold listing, each
    with the listing's flow dimensions (the current status included)."""
    published = F.struct(F.col("published_at").alias("date"), F.lit(1).alias("p"), F.lit(0).alias("s"))
    sold = F.struct(F.col("sold_at").alias("date"), F.lit(0).alias("p"), F.lit(1).alias("s"))
    events = F.when(F.col("status") == F.lit("SOLD"), F.array(published, sold)).otherwise(F.array(published))
    return wide.select(*schemas.FLOW_DIMENSIONS, F.inline(events))


def count_published(wide: DataFrame) -> DataFrame:
    """Listings per publication date and flow dimensions, sold count zero (A3)."""
    return (wide.groupBy(F.col("published_at").alias("date"), *schemas.FLOW_DIMENSIONS)
            .agg(F.count(F.lit(1)).alias("count_published"))
            .withColumn("count_sold", F.lit(0).cast("bigint")))


def count_sold(wide: DataFrame) -> DataFrame:
    """Sold listings per sale date and flow dimensions, published count zero (A4)."""
    return (wide.where(F.col("status") == F.lit("SOLD"))
            .groupBy(F.col("sold_at").alias("date"), *schemas.FLOW_DIMENSIONS)
            .agg(F.count(F.lit(1)).alias("count_sold"))
            .withColumn("count_published", F.lit(0).cast("bigint")))


def merge_flows(published: DataFrame, sold: DataFrame) -> DataFrame:
    """Union of the two counts, summed per date and dimensions; NULL dimensions
    group together (O2)."""
    keys = ["date", *schemas.FLOW_DIMENSIONS]
    return (published.unionByName(sold).groupBy(*keys)
            .agg(F.sum("count_published").cast("bigint").alias("count_published"),
                 F.sum("count_sold").cast("bigint").alias("count_sold")))


def _placeholders(days: DataFrame, present_dates: DataFrame, columns: list[str], values: dict[str, Column]) -> DataFrame:
    """One row per calendar day missing from ``present_dates``, every column NULL
    but the date and the given values."""
    missing = days.join(present_dates, "date", "left_anti")
    return missing.select(*[
        F.col("date") if c == "date" else values.get(c, F.lit(None)).alias(c) for c in columns])


def fill_calendar(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep facts dated inside the calendar and add one zero row of NULL dimensions
    for each day without facts (J9).  ``days`` is a contiguous date range."""
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    inside = facts.where(F.col("date").between(bounds.select("lo").scalar(), bounds.select("hi").scalar()))
    zero = F.lit(0).cast("bigint")
    empty = _placeholders(days, inside.select("date").distinct(), FLOW_COLUMNS,
                          {"count_published": zero, "count_sold": zero})
    types = {f.name: f.dataType for f in inside.schema.fields}
    typed = empty.select(*[F.col(c).cast(types[c]) for c in FLOW_COLUMNS])
    return inside.select(*FLOW_COLUMNS).unionByName(typed)


def daily_flow(spark: SparkSession, wide: DataFrame, settings: Settings = Settings(), sort: bool = True) -> DataFrame:
    """Listings published and sold per calendar day and flow dimensions.

    Events come from one pass over the wide table and are aggregated once; a day
    without events gets a single row of NULL dimensions and zero counts.
    """
    days = reporting_days(spark, settings)
    first, last = settings.calendar_start, settings.calendar_end
    events = flow_events(wide).where(F.col("date").between(F.lit(first), F.lit(last)))
    counts = (events.groupBy("date", *schemas.FLOW_DIMENSIONS)
              .agg(F.sum("p").cast("bigint").alias("count_published"),
                   F.sum("s").cast("bigint").alias("count_sold")))
    zero = F.lit(0).cast("bigint")
    # Event days come from the aggregated counts, so both branches share one exchange.
    event_days = counts.select("date").distinct()
    empty = _placeholders(days, event_days, FLOW_COLUMNS, {"count_published": zero, "count_sold": zero})
    types = {f.name: f.dataType for f in counts.schema.fields}
    flow = counts.select(*FLOW_COLUMNS).unionByName(
        empty.select(*[F.col(c).cast(types[c]) for c in FLOW_COLUMNS]))
    return ordered(flow, FLOW_ORDER) if sort else flow


# --- inventory -------------------------------------------------------------------

def clamp_start(published_at: Column, floor) -> Column:
    """Publication dates on or before the tracking start become it; NULL stays
    NULL (P10)."""
    return F.when(published_at <= F.lit(floor), F.lit(floor)).otherwise(published_at)


def on_sale_intervals(wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Each listing's on-sale days inside the inventory calendar as [lo, hi].

    A listing is on sale from its clamped start up to the day before its sale,
    with no end while unsold.  Reversed or empty intervals and NULL starts are
    dropped before anything is expanded.
    """
    first = max(settings.tracking_start, settings.calendar_start)
    start = clamp_start(F.col("published_at"), settings.tracking_start)
    # greatest() skips NULL, which would put listings without a date on sale at once.
    lo = F.when(start.isNotNull(), F.greatest(start, F.lit(first)))
    hi = F.least(F.date_sub(F.col("sold_at"), 1), F.lit(settings.calendar_end))
    return (wide.withColumn("_lo", lo).withColumn("_hi", hi)
            .where(F.col("_lo").isNotNull() & (F.col("_lo") <= F.col("_hi"))))


def expand_active_days(wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per listing and day on sale (J10), by expanding each interval."""
    iv = on_sale_intervals(wide, settings)
    return iv.select(F.explode(F.sequence("_lo", "_hi")).alias("date"), *wide.columns)


def _on_sale_deltas(wide: DataFrame, settings: Settings, by: list[str]) -> DataFrame:
    """+1 on each interval's first day and -1 on the day after its last, summed per
    group and day."""
    iv = on_sale_intervals(wide, settings)
    return (iv.select(*by, F.inline(F.array(
                F.struct(F.col("_lo").alias("date"), F.lit(1).alias("delta")),
                F.struct(F.date_add("_hi", 1).alias("date"), F.lit(-1).alias("delta")))))
            .groupBy(*by, "date").agg(F.sum("delta").alias("delta")))


def on_sale_per_day(spark: SparkSession, wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Listings on sale per calendar day from the tracking start, 0 on empty days.

    A running sum of the daily +1/-1 totals over the calendar gives the count, so
    nothing is expanded; the window sees one row per calendar day.
    """
    deltas = _on_sale_deltas(wide, settings, [])
    days = reporting_days(spark, settings, start=settings.tracking_start)
    daily = days.join(deltas, "date", "left").fillna(0, subset=["delta"])
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", F.sum("delta").over(running).cast("bigint").alias("on_sale"))


def on_sale_at(wide: DataFrame, points: DataFrame, by: list[str], settings: Settings = Settings()) -> DataFrame:
    """Listings on sale per group ``by`` on the requested (group, date) ``points``.

    The points join the +1/-1 events as zero deltas; a running sum per group then
    reads the count on each point.  Each window partition holds one group's event
    days, bounded by the calendar, never its listings.
    """
    deltas = _on_sale_deltas(wide, settings, by)
    marks = points.select(*by, "date").distinct().withColumn("delta", F.lit(0).cast("bigint"))
    merged = deltas.unionByName(marks).groupBy(*by, "date").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = merged.select(*by, "date", F.sum("delta").over(running).cast("bigint").alias("on_sale"))
    return points.join(counted, [*by, "date"], "left")


def daily_inventory(spark: SparkSession, wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Each listing on sale on each calendar day from the tracking start, with its
    dimensions, price and mileage; an empty day gets one placeholder row of count
    1 (A5).  The wide table has one row per listing, so count is always 1 and price
    and mileage are the listing's own."""
    active = expand_active_days(wide, settings).select(
        "date", "ad_id", *schemas.INVENTORY_DIMENSIONS, F.lit(1).cast("bigint").alias("count"), "price", "km")
    empty_days = on_sale_per_day(spark, wide, settings).where(F.col("on_sale") == 0).select("date")
    types = {f.name: f.dataType for f in active.schema.fields}
    placeholders = empty_days.select(*[
        F.col("date") if c == "date" else
        (F.lit(1).cast("bigint") if c == "count" else F.lit(None).cast(types[c])).alias(c)
        for c in INVENTORY_COLUMNS])
    return active.unionByName(placeholders)


def inventory_from_on_sale(on_sale: DataFrame) -> DataFrame:
    """The inventory chart's daily figure (R3) from on-sale counts: the number on
    sale, or 1 on an empty day (its placeholder row)."""
    return on_sale.select(
        "date", F.when(F.col("on_sale") == 0, F.lit(1)).otherwise(F.col("on_sale")).cast("bigint").alias("inventory")
    ).orderBy("date")


# --- The same results stated in SQL (DuckDB) ---------------------------------
# The daily tables in their plain join form: calendar left-joined to facts, and an
# inequality join for the inventory.  Reporting date 2023-06-02.

_DIMS = ", ".join(schemas.FLOW_DIMENSIONS)

_INV_DIMS = ", ".join(schemas.INVENTORY_DIMENSIONS)

ON_SALE_PER_DAY_SQL = f"""
SELECT date, CAST(count(ad_id) AS BIGINT) AS on_sale FROM inventory GROUP BY date
"""

INVENTORY_PER_DAY_SQL = f"""
SELECT date, CAST(sum(count) AS BIGINT) AS inventory FROM inventory GROUP BY date
"""
