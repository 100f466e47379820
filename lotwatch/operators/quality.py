"""Data-quality views of the crawl log: crawl health, the size gate, unmapped
lookup values, returning listings, price histories, repeated reads and values
that strict staging cannot convert.

Per-listing histories are first reduced to distinct (listing, crawl) pairs, so a
listing read on every result page contributes at most one row per crawl to any
window or group that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.functions import parsing
from lotwatch.functions.digests import row_digest
from lotwatch.operators.staging import rank_batches
from lotwatch.sources.storage import bounded_broadcast, small_table
from lotwatch.sources.tables import Lookups

CRAWL = "started_scrape_at"


def gate_batches(raw: DataFrame, min_rows: int) -> DataFrame:
    """Per crawl, its row count (exact repeats counted) and whether it holds
    strictly more than ``min_rows`` rows (S4)."""
    return (raw.where(F.col(CRAWL).isNotNull()).groupBy(CRAWL)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("accepted", F.col("row_count") > F.lit(min_rows)))


def accepted_rows(raw: DataFrame, min_rows: int, settings: Settings = Settings()) -> DataFrame:
    """Rows of accepted crawls only: a rejected crawl is dropped whole.  The gate
    table has one row per crawl and is broadcast once its size is checked."""
    accepted = gate_batches(raw, min_rows).where("accepted").select(CRAWL)
    return raw.join(bounded_broadcast(accepted, settings.broadcast_max_rows), CRAWL, "left_semi")


def _listing_crawls(raw: DataFrame, listing: Column, settings: Settings = Settings()) -> DataFrame:
    """Distinct (listing, crawl) pairs with the crawl's ordinal.  The crawl table
    is materialised and broadcast once its size is checked."""
    pairs = raw.where(F.col(CRAWL).isNotNull()).select(listing.alias("ad_id"), CRAWL).distinct()
    return pairs.join(small_table(rank_batches(raw), settings.broadcast_max_rows), CRAWL)


def crawl_health(raw: DataFrame, min_rows: int, settings: Settings = Settings()) -> DataFrame:
    """Per crawl: rows, distinct listings, listings never seen before, listings of
    the previous crawl missing from it, and the gate's verdict."""
    pairs = _listing_crawls(raw, F.col("ad_id"), settings)
    by_listing = Window.partitionBy("ad_id").orderBy("scrape_rank")
    flagged = pairs.select(
        "ad_id", CRAWL, "scrape_rank",
        (F.row_number().over(by_listing) == 1).alias("is_new"),
        F.lead("scrape_rank").over(by_listing).alias("next_rank"))
    per_crawl = flagged.groupBy(CRAWL, "scrape_rank").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_listings"),
        F.count(F.when(F.col("next_rank").isNull() | (F.col("next_rank") != F.col("scrape_rank") + 1),
                       F.lit(1))).alias("gone_after"))
    rows = gate_batches(raw, min_rows)
    previous = per_crawl.select((F.col("scrape_rank") + 1).alias("scrape_rank"),
                                F.col("gone_after").alias("vanished"))
    out = (per_crawl.join(previous, "scrape_rank", "left").join(rows, CRAWL)
           .select(CRAWL, F.col("row_count").alias("rows"), F.col("listings").cast("bigint"),
                   F.col("new_listings").cast("bigint"),
                   F.coalesce("vanished", F.lit(0)).cast("bigint").alias("vanished"), "accepted",
                   "scrape_rank"))
    return out.orderBy("scrape_rank").drop("scrape_rank")


def returned_listings(raw: DataFrame, max_gap: int = 4, settings: Settings = Settings()) -> DataFrame:
    """Listings that vanished for more than ``max_gap`` crawls and came back:
    number of such returns and the longest run of missed crawls."""
    pairs = _listing_crawls(raw, parsing.cast_listing_id(F.col("ad_id")), settings)
    by_listing = Window.partitionBy("ad_id").orderBy("scrape_rank")
    gaps = pairs.select("ad_id", (F.lead("scrape_rank").over(by_listing) - F.col("scrape_rank")).alias("step"))
    returns = gaps.where(F.col("step") > F.lit(max_gap + 1))
    return returns.groupBy("ad_id").agg(
        F.count(F.lit(1)).cast("int").alias("returns"), (F.max("step") - 1).cast("int").alias("longest_gap"))


def sale_reversals(raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Sales that were inferred from a listing's absence and disproved by its return.

    A refresh follows every crawl.  Those from the first that counts the listing as sold
    (``sold_refresh``) to the last before its return reported a sale at ``sold_at``.
    """
    pairs = _listing_crawls(raw, parsing.cast_listing_id(F.col("ad_id")), settings)
    by_listing = Window.partitionBy("ad_id").orderBy("scrape_rank")
    steps = pairs.select("ad_id", F.col(CRAWL).alias("reversed_refresh"), "scrape_rank",
                         F.lag(CRAWL).over(by_listing).alias("last_seen"), F.lag("scrape_rank").over(by_listing).alias("last_rank"))
    first_sold = F.col("last_rank") + settings.max_gap + 1
    returns = steps.select("*", first_sold.alias("sold_rank")).where("sold_rank < scrape_rank")
    refreshes = small_table(rank_batches(raw), settings.broadcast_max_rows).select(
        F.col(CRAWL).alias("sold_refresh"), F.col("scrape_rank").alias("sold_rank"))
    return returns.join(refreshes, "sold_rank").select(
        "ad_id", F.to_date("last_seen").alias("sold_at"), "sold_refresh", "reversed_refresh",
        (F.col("scrape_rank") - F.col("sold_rank")).cast("bigint").alias("refreshes_sold"))


def price_changes(raw: DataFrame) -> DataFrame:
    """Each listing's asking price over its sightings (no deflation): the lowest
    price of its first and of its last priced crawl, extremes, and the number of
    distinct prices."""
    priced = raw.select(parsing.cast_listing_id(F.col("ad_id")).alias("ad_id"), CRAWL,
                        parsing.parse_grouped_int(F.col("price")).alias("price")).where(F.col("price").isNotNull())
    agg = priced.groupBy("ad_id").agg(
        F.min(F.struct(F.col(CRAWL).isNull().alias("n"), CRAWL, "price")).alias("_first"),
        F.max(F.struct(F.col(CRAWL).isNotNull().alias("n"), CRAWL, (-F.col("price")).alias("neg"))).alias("_last"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.countDistinct("price").alias("distinct_prices"))
    return agg.select("ad_id", F.col("_first.price").alias("first_price"),
                      (-F.col("_last.neg")).cast("int").alias("last_price"), "min_price", "max_price",
                      "distinct_prices", (F.col("distinct_prices") > 1).alias("changed"))


def repeated_sightings(raw: DataFrame) -> DataFrame:
    """(crawl, listing) pairs read more than once: reads, distinct reads ignoring
    the read time, and exact repeats.  Three aggregations, each combining rows on
    the map side, so a listing read on every page never sits in one task.  A digest
    stands for the other fields, whose texts would be shuffled twice."""
    fields = row_digest([c for c in schemas.RAW_COLUMNS if c not in ("scraped_at", CRAWL, "ad_id")])
    full = raw.select(CRAWL, "ad_id", "scraped_at", *fields).groupBy(CRAWL, "ad_id", "_digest_a", "_digest_b", "scraped_at").agg(
        F.count(F.lit(1)).alias("n"))
    no_time = full.groupBy(CRAWL, "ad_id", "_digest_a", "_digest_b").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("full"))
    per_pair = no_time.groupBy(CRAWL, "ad_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("full").alias("full"))
    return per_pair.where(F.col("rows") > 1).select(
        CRAWL, "ad_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("full")).cast("bigint").alias("exact_repeats"))


def unmapped_lookup_values(raw: DataFrame, lookups: Lookups, settings: Settings = Settings()) -> DataFrame:
    """Raw colour, model, department and trim values that no lookup row maps, with
    their row and listing counts, to extend the lookups from."""
    cap = settings.broadcast_max_rows
    colors = bounded_broadcast(lookups.color_map.select(F.col("color").alias("_ck")).distinct(), cap)
    models = bounded_broadcast(lookups.model_map.select(F.col("model").alias("_mk"),
                                                        F.col("model_refined").alias("_mv")).distinct(), cap)
    regions = bounded_broadcast(lookups.region_map.select(
        parsing.cast_int(F.col("dpt"), settings.strict).alias("_rk")).distinct(), cap)
    trim_models = bounded_broadcast(lookups.trim_map.select(F.col("model").alias("_tm")).distinct(), cap)
    trims = bounded_broadcast(lookups.trim_map.select(F.col("model").alias("_tm2"),
                                                      F.col("trim").alias("_tt")).distinct(), cap)

    rows = raw.select("ad_id", "color", "model", "trim", "region")
    color_miss = (rows.where(F.col("color").isNotNull())
                  .join(colors, F.lower(F.col("color")) == colors["_ck"], "left_anti")
                  .select(F.lit("color").alias("lookup"), F.col("color").alias("raw_value"), "ad_id"))
    model_miss = (rows.where(F.col("model").isNotNull())
                  .join(models.select("_mk"), F.upper(F.col("model")) == F.col("_mk"), "left_anti")
                  .select(F.lit("model").alias("lookup"), F.col("model").alias("raw_value"), "ad_id"))
    region_key = parsing.cast_int(F.col("region"), settings.strict)
    region_miss = (rows.where(F.col("region").isNotNull())
                   .join(regions, region_key == regions["_rk"], "left_anti")
                   .select(F.lit("region").alias("lookup"), F.col("region").alias("raw_value"), "ad_id"))
    # A trim is unmapped when its row's mapped family has trims but not this one.
    families = (rows.where(F.col("trim").isNotNull())
                .withColumn("_row", F.monotonically_increasing_id())
                .join(models, F.upper(F.col("model")) == F.col("_mk"), "inner")
                .join(trim_models, F.col("_mv") == F.col("_tm"), "left_semi"))
    trim_miss = (families.join(trims, (F.col("_mv") == F.col("_tm2")) & (F.col("trim") == F.col("_tt")), "left_anti")
                 .dropDuplicates(["_row"])
                 .select(F.lit("trim").alias("lookup"), F.col("trim").alias("raw_value"), "ad_id"))
    misses = color_miss.unionByName(model_miss).unionByName(region_miss).unionByName(trim_miss)
    return misses.groupBy("lookup", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ad_id").alias("listings"))


def attribute_changes_per_crawl(raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per crawl, how many of its listings seen in an earlier crawl now show a
    different asking price, trim text or seller than at their previous crawl.

    A listing's values in one crawl come from one sighting: the greatest (price,
    trim, seller) tuple, NULL lowest, as for the latest attributes.  Each
    listing's history is reduced to one row per crawl before the window, so a
    window partition holds at most one row per crawl.
    """
    rows = raw.where(F.col(CRAWL).isNotNull()).select(
        parsing.cast_listing_id(F.col("ad_id")).alias("ad_id"), CRAWL,
        parsing.parse_grouped_int(F.col("price"), settings.strict).alias("price"), "trim", "seller")
    per_crawl = rows.groupBy("ad_id", CRAWL).agg(F.max(F.struct("price", "trim", "seller")).alias("v"))
    by_listing = Window.partitionBy("ad_id").orderBy(CRAWL)
    paired = per_crawl.select(CRAWL, "v", F.lag("v").over(by_listing).alias("prev"))
    seen_before = paired.where(F.col("prev").isNotNull())

    def changed(field: str) -> Column:
        return F.count(F.when(~F.col(f"v.{field}").eqNullSafe(F.col(f"prev.{field}")), F.lit(1)))

    counts = seen_before.groupBy(CRAWL).agg(
        F.count(F.lit(1)).alias("returning"), changed("price").alias("price_changed"),
        changed("trim").alias("trim_changed"), changed("seller").alias("seller_changed"))
    crawls = rows.select(CRAWL).distinct()
    out = crawls.join(counts, CRAWL, "left")
    return out.select(CRAWL, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["returning", "price_changed", "trim_changed", "seller_changed"]])


# The checks strict staging applies, one per field: (field, failing condition).
def _validation_rules() -> list[tuple[str, Column]]:
    def grouped_int_fails(c: str) -> Column:
        return F.col(c).isNotNull() & parsing.parse_grouped_int(F.col(c), strict=False).isNull()

    return [
        ("ad_id", F.col("ad_id").isNotNull() & ~F.col("ad_id").rlike(r"\A[0-9]+\z")),
        ("price", grouped_int_fails("price")),
        ("km", grouped_int_fails("km")),
        ("year", F.col("year").isNotNull() & parsing.cast_int(F.col("year"), strict=False).isNull()),
        ("registered_on", F.col("registered_on").isNotNull()
         & parsing.parse_day_first_date(F.col("registered_on"), strict=False).isNull()),
        ("region", F.col("region").isNotNull() & parsing.cast_int(F.col("region"), strict=False).isNull()),
        ("published_since", F.col("published_since").isNotNull() & ~F.col("published_since").rlike("[0-9]")),
    ]


def validate_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (sighting, field) whose raw value strict staging cannot
    convert, so such rows can be quarantined instead of failing the run."""
    failures = F.array(*[
        F.when(cond, F.struct(F.lit(field).alias("field"), F.col(field).alias("value")))
        for field, cond in _validation_rules()])
    return (raw.select("ad_id", "scraped_at", CRAWL, F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
            .select("ad_id", "scraped_at", CRAWL, "f.field", "f.value"))


def with_failing_fields(raw: DataFrame) -> DataFrame:
    """Add ``failing_fields``: the names of all fields of a row that strict staging cannot convert."""
    beyond = {"ad_id": parsing.cast_listing_id(F.col("ad_id"), strict=False), "published_since": parsing.age_digits(F.col("published_since"), strict=False)}
    fails = {field: cond | (F.col(field).isNotNull() & beyond[field].isNull()) if field in beyond else cond for field, cond in _validation_rules()}
    names = F.array(*[F.when(cond, F.lit(field)) for field, cond in fails.items()])
    return raw.withColumn("failing_fields", F.filter(names, lambda name: name.isNotNull()))


# --- The same results stated in SQL (DuckDB) ---------------------------------

GATE_BATCHES_SQL = """
SELECT started_scrape_at, count(*) AS row_count, count(*) > 12000 AS accepted
FROM ad_snapshots WHERE started_scrape_at IS NOT NULL GROUP BY 1
"""

CRAWL_HEALTH_SQL = """
WITH r AS (SELECT started_scrape_at, rank() OVER (ORDER BY started_scrape_at) AS rk
           FROM (SELECT DISTINCT started_scrape_at FROM ad_snapshots WHERE started_scrape_at IS NOT NULL)),
p AS (SELECT DISTINCT a.ad_id, r.rk FROM ad_snapshots a JOIN r USING (started_scrape_at)),
first_seen AS (SELECT ad_id, min(rk) AS rk FROM p GROUP BY ad_id)
SELECT r.started_scrape_at,
       (SELECT count(*) FROM ad_snapshots a WHERE a.started_scrape_at = r.started_scrape_at) AS rows,
       (SELECT count(*) FROM p WHERE p.rk = r.rk) AS listings,
       (SELECT count(*) FROM first_seen f WHERE f.rk = r.rk) AS new_listings,
       (SELECT count(*) FROM p prev WHERE prev.rk = r.rk - 1
          AND NOT EXISTS (SELECT 1 FROM p cur WHERE cur.rk = r.rk AND cur.ad_id = prev.ad_id)) AS vanished,
       (SELECT count(*) FROM ad_snapshots a WHERE a.started_scrape_at = r.started_scrape_at) > 12000 AS accepted
FROM r
"""

RETURNED_LISTINGS_SQL = """
WITH r AS (SELECT started_scrape_at, rank() OVER (ORDER BY started_scrape_at) AS rk
           FROM (SELECT DISTINCT started_scrape_at FROM ad_snapshots WHERE started_scrape_at IS NOT NULL)),
p AS (SELECT DISTINCT CAST(a.ad_id AS BIGINT) AS ad_id, r.rk FROM ad_snapshots a JOIN r USING (started_scrape_at)),
g AS (SELECT ad_id, lead(rk) OVER (PARTITION BY ad_id ORDER BY rk) - rk AS step FROM p)
SELECT ad_id, CAST(count(*) AS INTEGER) AS returns, CAST(max(step) - 1 AS INTEGER) AS longest_gap
FROM g WHERE step > 5 GROUP BY ad_id
"""

PRICE_CHANGES_SQL = r"""
WITH p AS (SELECT CAST(ad_id AS BIGINT) AS ad_id, started_scrape_at,
                  CAST(regexp_replace(price, '[^\p{L}\p{Nd}_]+', '', 'g') AS INTEGER) AS price
           FROM ad_snapshots WHERE price IS NOT NULL),
b AS (SELECT ad_id, min(started_scrape_at) AS first_crawl, max(started_scrape_at) AS last_crawl FROM p GROUP BY ad_id)
SELECT b.ad_id,
       (SELECT min(price) FROM p WHERE p.ad_id = b.ad_id AND p.started_scrape_at = b.first_crawl) AS first_price,
       (SELECT min(price) FROM p WHERE p.ad_id = b.ad_id AND p.started_scrape_at = b.last_crawl) AS last_price,
       (SELECT min(price) FROM p WHERE p.ad_id = b.ad_id) AS min_price,
       (SELECT max(price) FROM p WHERE p.ad_id = b.ad_id) AS max_price,
       (SELECT count(DISTINCT price) FROM p WHERE p.ad_id = b.ad_id) AS distinct_prices,
       (SELECT count(DISTINCT price) FROM p WHERE p.ad_id = b.ad_id) > 1 AS changed
FROM b
"""

_NO_TIME = ", ".join(f'"{c}"' for c in schemas.RAW_COLUMNS if c != "scraped_at")
_ALL = ", ".join(f'"{c}"' for c in schemas.RAW_COLUMNS)

REPEATED_SIGHTINGS_SQL = f"""
SELECT started_scrape_at, ad_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_NO_TIME} FROM ad_snapshots b
          WHERE b.started_scrape_at = a.started_scrape_at AND b.ad_id = a.ad_id)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM ad_snapshots b
          WHERE b.started_scrape_at = a.started_scrape_at AND b.ad_id = a.ad_id)) AS exact_repeats
FROM ad_snapshots a GROUP BY started_scrape_at, ad_id HAVING count(*) > 1
"""

UNMAPPED_LOOKUP_VALUES_SQL = """
WITH misses AS (
  SELECT 'color' AS lookup, color AS raw_value, ad_id FROM ad_snapshots a
  WHERE color IS NOT NULL AND NOT EXISTS (SELECT 1 FROM color_map m WHERE m.color = lower(a.color))
  UNION ALL
  SELECT 'model', model, ad_id FROM ad_snapshots a
  WHERE model IS NOT NULL AND NOT EXISTS (SELECT 1 FROM model_map m WHERE m.model = upper(a.model))
  UNION ALL
  SELECT 'region', region, ad_id FROM ad_snapshots a
  WHERE region IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM region_map m WHERE CAST(m.dpt AS INTEGER) = CAST(a.region AS INTEGER))
  UNION ALL
  SELECT 'trim', "trim", ad_id FROM ad_snapshots a
  WHERE "trim" IS NOT NULL
    AND EXISTS (SELECT 1 FROM model_map m JOIN trim_map t ON t.model = m.model_refined
                WHERE m.model = upper(a.model)
                  AND NOT EXISTS (SELECT 1 FROM trim_map t2 WHERE t2.model = m.model_refined AND t2."trim" = a."trim"))
)
SELECT lookup, raw_value, count(*) AS rows, count(DISTINCT ad_id) AS listings FROM misses GROUP BY 1, 2
"""

VALIDATE_SNAPSHOTS_SQL = r"""
WITH f AS (
  SELECT ad_id, scraped_at, started_scrape_at, 'ad_id' AS field, ad_id AS value FROM ad_snapshots
  WHERE ad_id IS NOT NULL AND NOT regexp_full_match(ad_id, '[0-9]+')
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'price', price FROM ad_snapshots
  WHERE price IS NOT NULL AND TRY_CAST(regexp_replace(price, '[^\p{L}\p{Nd}_]+', '', 'g') AS INTEGER) IS NULL
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'km', km FROM ad_snapshots
  WHERE km IS NOT NULL AND TRY_CAST(regexp_replace(km, '[^\p{L}\p{Nd}_]+', '', 'g') AS INTEGER) IS NULL
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'year', year FROM ad_snapshots
  WHERE year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'registered_on', registered_on FROM ad_snapshots
  WHERE registered_on IS NOT NULL AND try_strptime(registered_on, '%d/%m/%Y') IS NULL
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'region', region FROM ad_snapshots
  WHERE region IS NOT NULL AND TRY_CAST(region AS INTEGER) IS NULL
  UNION ALL SELECT ad_id, scraped_at, started_scrape_at, 'published_since', published_since FROM ad_snapshots
  WHERE published_since IS NOT NULL AND NOT regexp_matches(published_since, '[0-9]')
)
SELECT * FROM f
"""

ATTRIBUTE_CHANGES_PER_CRAWL_SQL = r"""
WITH r AS (SELECT CAST(ad_id AS BIGINT) AS ad_id, started_scrape_at,
                  CAST(regexp_replace(price, '[^\p{L}\p{Nd}_]+', '', 'g') AS INTEGER) AS price, "trim", seller
           FROM ad_snapshots WHERE started_scrape_at IS NOT NULL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, started_scrape_at
                     ORDER BY price DESC NULLS LAST, "trim" DESC NULLS LAST, seller DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
p AS (SELECT started_scrape_at,
             lag(started_scrape_at) OVER w AS prev_crawl,
             price, lag(price) OVER w AS prev_price, "trim", lag("trim") OVER w AS prev_trim,
             seller, lag(seller) OVER w AS prev_seller
      FROM c WINDOW w AS (PARTITION BY ad_id ORDER BY started_scrape_at))
SELECT s.started_scrape_at,
       CAST(count(p.prev_crawl) AS BIGINT) AS returning,
       CAST(count(*) FILTER (WHERE p.prev_crawl IS NOT NULL AND p.price IS DISTINCT FROM p.prev_price) AS BIGINT) AS price_changed,
       CAST(count(*) FILTER (WHERE p.prev_crawl IS NOT NULL AND p."trim" IS DISTINCT FROM p.prev_trim) AS BIGINT) AS trim_changed,
       CAST(count(*) FILTER (WHERE p.prev_crawl IS NOT NULL AND p.seller IS DISTINCT FROM p.prev_seller) AS BIGINT) AS seller_changed
FROM (SELECT DISTINCT started_scrape_at FROM r) s
LEFT JOIN p ON p.started_scrape_at = s.started_scrape_at
GROUP BY s.started_scrape_at
"""
