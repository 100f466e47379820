"""Listing lifecycle: one row per listing from its history of sightings.

The history of a listing is reduced with aggregations on ``ad_id`` rather than
with windows: aggregates combine partially on the map side, so a listing that is
read on every result page (a large share of all rows) never lands whole in one
task.  The deduplication before it spreads such a listing's distinct rows across all
partitions.

Descriptive texts make up most of a row and seldom change, so they are reduced to one
row per listing and wording; what differs in every crawl travels as a few numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.functions.digests import row_digest
from lotwatch.operators.staging import RANK_BATCHES_SQL, STAGE_OBSERVATIONS_SQL
from lotwatch.sources.storage import bounded_broadcast


def dedup_observations(staged: DataFrame, crawl: str = "scrape_rank") -> DataFrame:
    """Distinct observations ignoring the read time (A1): identical repeats within a
    crawl count once; repeats that differ all count.

    A digest stands for the descriptive attributes (see :func:`newest_attributes`).
    """
    return staged.select("ad_id", crawl, "price", "km", "published_at",
                         *row_digest(schemas.LATEST_ATTRIBUTES)).distinct()


def latest_attributes_expr(order_column: str = "scrape_rank") -> Column:
    """Struct of the 15 attributes from the newest sighting.

    The maximum of (crawl order, attributes...) picks the newest crawl and, among
    differing rows of that crawl, the greatest attribute tuple (strings by code
    point, NULL lowest).  All values come from that one row, NULLs included.
    """
    return F.max(F.struct(order_column, *schemas.LATEST_ATTRIBUTES))


def newest_attributes(staged: DataFrame, crawl: str = "scrape_rank") -> DataFrame:
    """Per listing, ``_latest`` (:func:`latest_attributes_expr`) and the start of its newest crawl.

    The maximum of a struct is found by sorting, so equal attributes of a listing are
    combined first, which needs no sort.
    """
    wordings = staged.groupBy("ad_id", *schemas.LATEST_ATTRIBUTES).agg(
        F.max(crawl).alias(crawl), F.max("started_scrape_at").alias("last_scraped_at"))
    return wordings.groupBy("ad_id").agg(
        latest_attributes_expr(crawl).alias("_latest"), F.max("last_scraped_at").alias("last_scraped_at"))


def rounded_mean(c: str) -> Column:
    """Mean with NULLs skipped, rounded half away from zero, as int."""
    return F.round(F.avg(c)).cast("int")


def newest_rank(ranks: DataFrame) -> Column:
    """The newest crawl ordinal over all listings, as a scalar subquery on the small
    crawl table (W5) rather than an empty window over every listing."""
    return ranks.select(F.max("scrape_rank")).scalar()


def infer_status(newest: Column, last_rank: Column, last_seen: Column, max_gap: int) -> tuple[Column, Column]:
    """(sold_at, status): sold when the newest rank exceeds the listing's last rank
    by more than ``max_gap``; sold_at is the start date of the last crawl that saw
    it (P8).  A listing that returns is ongoing again."""
    sold = (newest - last_rank) > F.lit(max_gap)
    return (F.when(sold, F.to_date(last_seen)),
            F.when(sold, F.lit("SOLD")).otherwise(F.lit("ONGOING")))


def time_to_sell(published_at: Column, sold_at: Column) -> Column:
    """Inclusive day count from publication to sale, NULL while on sale."""
    return (F.datediff(sold_at, published_at) + F.lit(1)).cast("int")


def summarize_listings(staged: DataFrame, ranks: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """listing_summary: one lifecycle row per listing."""
    figures = dedup_observations(staged).groupBy(F.col("ad_id").alias("_id")).agg(
        rounded_mean("price").alias("price"),
        rounded_mean("km").alias("km"),
        F.max("scrape_rank").alias("last_scrape_rank"),
        F.count(F.lit(1)).alias("number_scraped"),
        F.min("published_at").alias("published_at"),
    )
    agg = newest_attributes(staged).join(figures, F.col("ad_id").eqNullSafe(F.col("_id")))
    return finish_summary(agg, newest_rank(ranks), settings)


def finish_summary(agg: DataFrame, newest: Column, settings: Settings) -> DataFrame:
    """Unpack the latest attributes and add status, sale date and time to sell."""
    sold_at, status = infer_status(newest, F.col("last_scrape_rank"), F.col("last_scraped_at"), settings.max_gap)
    out = agg.select(
        "ad_id",
        *[F.col(f"_latest.{c}").alias(c) for c in schemas.LATEST_ATTRIBUTES],
        "price", "km", "last_scraped_at", "last_scrape_rank", "number_scraped", "published_at",
        sold_at.alias("sold_at"), status.alias("status"),
    )
    out = out.withColumn("time_to_sell", time_to_sell(F.col("published_at"), F.col("sold_at")))
    return out.select(*schemas.SUMMARY_COLUMNS)


def latest_attributes(staged: DataFrame) -> DataFrame:
    """Per listing, the 15 attributes as last seen, all from one sighting of its
    newest crawl (W2)."""
    return newest_attributes(staged).select("ad_id", *[F.col(f"_latest.{c}").alias(c) for c in schemas.LATEST_ATTRIBUTES])


def attach_class(summary: DataFrame, model_classes: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Vehicle class by exact model (J6).  Inner join: listings of an unlisted or
    missing family leave every later table."""
    lk = bounded_broadcast(model_classes.select(F.col("model").alias("_cm"), "class"),
                           settings.broadcast_max_rows)
    return summary.join(lk, summary["model"] == lk["_cm"], "inner").drop("_cm")


def attach_recency(df: DataFrame, year_bands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Age band of the corrected model year (J7); unknown years get the oldest band."""
    lk = bounded_broadcast(year_bands.select(F.col("year").alias("_y"), F.col("recency").alias("_r")),
                           settings.broadcast_max_rows)
    joined = df.join(lk, df["year"] == lk["_y"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_r"), F.lit(settings.oldest_recency)).alias("recency"))


def attach_km_bracket(df: DataFrame, km_bands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Mileage band with lower < km <= upper (J8); no match or NULL gets the top band.

    A range join against a hand-kept band table; the planner chooses how to run it.
    """
    bands = km_bands.select(F.col("km_lower_range").alias("_lo"), F.col("km_upper_range").alias("_hi"),
                            F.col("km_bracket").alias("_kb"))
    joined = df.join(bands, (df["km"] > bands["_lo"]) & (df["km"] <= bands["_hi"]), "left")
    return joined.select(*df.columns, F.coalesce(F.col("_kb"), F.lit(settings.top_km_bracket)).alias("km_bracket"))


def listing_lifecycle(summary: DataFrame, lookups, settings: Settings = Settings()) -> DataFrame:
    """The wide listing table: summary rows of a known class with age and mileage
    bands (J6-J8)."""
    out = attach_class(summary, lookups.model_classes, settings)
    out = attach_recency(out, lookups.year_bands, settings)
    out = attach_km_bracket(out, lookups.km_bands, settings)
    return out.select(*schemas.WIDE_COLUMNS)


# --- The same results stated in SQL (DuckDB) ---------------------------------
# The lifecycle stated in window form, as an independent check of the
# single-aggregation plan above.

_TIE_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in schemas.LATEST_ATTRIBUTES)
_ATTRS = ", ".join(f'l."{c}"' for c in schemas.LATEST_ATTRIBUTES)

LATEST_ATTRIBUTES_SQL = f"""
SELECT ad_id, {", ".join(f'"{c}"' for c in schemas.LATEST_ATTRIBUTES)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY scrape_rank DESC, {_TIE_ORDER}) AS rn
  FROM ({STAGE_OBSERVATIONS_SQL})
) WHERE rn = 1
"""

LISTING_SUMMARY_SQL = f"""
WITH d AS (
  SELECT DISTINCT ad_id, url, model, "trim", trim_level, price, seller, registered_on, year,
         km, transmission, engine, hp, color, efficiency, co2, site_rec, region, published_at,
         started_scrape_at, scrape_rank
  FROM ({STAGE_OBSERVATIONS_SQL})
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY scrape_rank DESC, {_TIE_ORDER}) AS rn
    FROM d) WHERE rn = 1
),
a AS (
  SELECT ad_id,
         CAST(round(avg(price)) AS INTEGER) AS price,
         CAST(round(avg(km)) AS INTEGER) AS km,
         max(started_scrape_at) AS last_scraped_at,
         max(scrape_rank) AS last_scrape_rank,
         count(*) AS number_scraped,
         min(published_at) AS published_at
  FROM d GROUP BY ad_id
),
n AS (SELECT max(scrape_rank) AS newest FROM ({RANK_BATCHES_SQL})),
s AS (
  SELECT a.ad_id, {_ATTRS}, a.price, a.km, a.last_scraped_at, a.last_scrape_rank,
         a.number_scraped, a.published_at,
         CASE WHEN n.newest - a.last_scrape_rank > 4 THEN CAST(a.last_scraped_at AS DATE) END AS sold_at,
         CASE WHEN n.newest - a.last_scrape_rank > 4 THEN 'SOLD' ELSE 'ONGOING' END AS status
  FROM a JOIN l ON a.ad_id = l.ad_id, n
)
SELECT ad_id, url, model, "trim", trim_level, price, seller, year, registered_on, km,
       transmission, engine, hp, color, efficiency, co2, site_rec, region, last_scraped_at,
       last_scrape_rank, number_scraped, published_at, sold_at, status,
       CAST(sold_at - published_at + 1 AS INTEGER) AS time_to_sell
FROM s
"""

LISTING_LIFECYCLE_SQL = f"""
SELECT s.*, mc.class,
       coalesce(yb.recency, '> 10 years') AS recency,
       coalesce(kb.km_bracket, ']150k,' || chr(9) || '∞[') AS km_bracket
FROM ({LISTING_SUMMARY_SQL}) s
JOIN model_classes mc ON mc.model = s.model
LEFT JOIN year_bands yb ON yb.year = s.year
LEFT JOIN km_bands kb ON s.km > kb.km_lower_range AND s.km <= kb.km_upper_range
"""
