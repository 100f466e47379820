"""Named analytics jobs over a folder of stored tables.

Each job takes a SparkSession and the folder that holds the tables
(``ad_snapshots``, the lookups, ``stored_pages``) and returns a DataFrame.
Settings come from :meth:`Settings.from_session`, so a scheduled run can move the
reporting date (``spark.lotwatch.asOf``) or the crawl gate
(``spark.lotwatch.minRows``) without code changes.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import (analysis, breaks, calendar, extraction, lifecycle, market, metrics, models, offers, page_layout, prices,
                                quality, relistings, reports, rolling, sale_chance, staging, suggestions, timeseries)
from lotwatch.plans import incremental, refresh
from lotwatch.sources import seeds, storage, tables
from lotwatch.streaming import alerts, ingest, monitors


class Context:
    """Inputs and shared intermediate tables of one job run."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings | None = None):
        self.spark = spark
        self.root = root
        self.settings = settings or Settings.from_session(spark)
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def raw(self) -> DataFrame:
        """The log in storage order (which tells the order crawls arrived in)."""
        return self._memo("raw", lambda: tables.scan_snapshots(self.spark, self.root))

    @property
    def spread_raw(self) -> DataFrame:
        """The log spread over the cores for the parsing and mapping work."""
        return self._memo("spread_raw", lambda: tables.spread(self.raw))

    @property
    def lookups(self) -> tables.Lookups:
        return self._memo("lookups", lambda: tables.Lookups.from_root(self.spark, self.root))

    @property
    def ranks(self) -> DataFrame:
        return self._memo("ranks", lambda: staging.crawl_ranks(self.raw, self.settings))

    @property
    def staged(self) -> DataFrame:
        return self._memo("staged", lambda: staging.stage_observations(
            self.spread_raw, self.lookups, self.settings, ranks=self.ranks))

    @property
    def summary(self) -> DataFrame:
        return self._memo("summary", lambda: lifecycle.summarize_listings(self.staged, self.ranks, self.settings))

    @property
    def wide(self) -> DataFrame:
        """The wide listing table that reports, metrics and models start from.

        The first job over a log writes it; later ones read it, until the log, a lookup
        or a setting changes.
        """
        return self._memo("wide", self._stored_wide)

    def _stored_wide(self) -> DataFrame:
        inputs = [tables.table_path(self.root, name) for name in ("ad_snapshots", *schemas.LOOKUP_SCHEMAS)]
        key = hashlib.sha1(f"{storage.files_digest(self.spark, inputs)} {self.settings}".encode()).hexdigest()
        path = os.path.join(storage.output_root(self.spark, self.root), "listings", key)
        if storage.newest_version(self.spark, path) is None:
            return storage.write_table(lifecycle.listing_lifecycle(self.summary, self.lookups, self.settings), path)
        return storage.read_table(self.spark, path)

    @property
    def flow(self) -> DataFrame:
        return self._memo("flow", lambda: timeseries.daily_flow(self.spark, self.wide, self.settings, sort=False))

    def lasting(self, name: str) -> str:
        """Folder in which job ``name`` keeps its log, state and progress from run to run."""
        return os.path.join(storage.output_root(self.spark, self.root), "state", name)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing the previous one; return it."""
        path = os.path.join(storage.output_root(self.spark, self.root), name)
        return storage.write_table(df, path, partition_by)


# --- staging -------------------------------------------------------------------

def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The crawl log with its declared 20-column schema, unchanged."""
    return tables.scan_snapshots(spark, root)


def cast_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed sightings with their publication date."""
    ctx = Context(spark, root)
    return ctx.publish("typed", staging.cast_snapshots(ctx.raw, ctx.settings))


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed sightings with colour, model, region and trim mapped to categories."""
    ctx = Context(spark, root)
    clean = staging.clean_snapshots(staging.cast_snapshots(ctx.raw, ctx.settings), ctx.lookups, ctx.settings)
    return ctx.publish("cleaned", clean)


def deflate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sightings with price, mileage and age corrected."""
    ctx = Context(spark, root)
    clean = staging.clean_snapshots(staging.cast_snapshots(ctx.raw, ctx.settings), ctx.lookups, ctx.settings)
    return ctx.publish("corrected", staging.deflate_snapshots(clean, ctx.settings))


def rank_batches(spark: SparkSession, root: str) -> DataFrame:
    """Crawl stamps numbered in time order."""
    return staging.rank_batches(tables.scan_snapshots(spark, root))


def stage_observations(spark: SparkSession, root: str) -> DataFrame:
    """The staged sighting table."""
    ctx = Context(spark, root)
    return ctx.publish("staged", ctx.staged)


# --- lifecycle -----------------------------------------------------------------

def latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, the attributes of its newest sighting."""
    return lifecycle.latest_attributes(Context(spark, root).staged)


def listing_summary(spark: SparkSession, root: str) -> DataFrame:
    """One lifecycle row per listing, with the inferred sale, published as a view."""
    return storage.materialize(Context(spark, root).summary, "listing_summary", "view")


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The wide listing table, published replacing the previous one."""
    ctx = Context(spark, root)
    return ctx.publish("lifecycle", lifecycle.listing_lifecycle(ctx.summary, ctx.lookups, ctx.settings))


# --- reports -------------------------------------------------------------------

def sales_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and number of sales per model family."""
    return reports.sales_by_model(Context(spark, root).wide)


def seller_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Professional versus private mean sold price in the default segment."""
    return reports.seller_price_comparison(Context(spark, root).wide)


def price_by_publication_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean sold price per publication day in the default segment."""
    return reports.price_by_publication_day(Context(spark, root).wide)


def sold_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily total of sales from the report start."""
    ctx = Context(spark, root)
    return reports.sold_per_day(ctx.flow, ctx.settings.report_start)


def published_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily total of new listings from the report start."""
    ctx = Context(spark, root)
    return reports.published_per_day(ctx.flow, ctx.settings.report_start)


# --- calendar and daily tables ---------------------------------------------------

def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The calendar table (29 columns), written and returned in date order."""
    ctx = Context(spark, root)
    return ctx.publish("calendar", calendar.date_dimension(spark, ctx.settings)).orderBy("date")


def daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Published and sold listings per calendar day and dimensions, stored sorted."""
    ctx = Context(spark, root)
    flow = timeseries.ordered(ctx.flow, timeseries.FLOW_ORDER)
    return ctx.publish("flow", flow)


def daily_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Listings on sale per calendar day, one row each, placeholder rows on empty days."""
    ctx = Context(spark, root)
    return ctx.publish("inventory", timeseries.daily_inventory(spark, ctx.wide, ctx.settings), ["date"])


def on_sale_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Listings actually on sale per calendar day, 0 on empty days."""
    ctx = Context(spark, root)
    return timeseries.on_sale_per_day(spark, ctx.wide, ctx.settings)


def inventory_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The inventory chart's daily figure (an empty day reads 1)."""
    ctx = Context(spark, root)
    return timeseries.inventory_from_on_sale(timeseries.on_sale_per_day(spark, ctx.wide, ctx.settings))


# --- metrics -----------------------------------------------------------------------

def metric_published(spark: SparkSession, root: str) -> DataFrame:
    """Listings published per day, week, month, quarter, year and overall."""
    return metrics.metric_published(Context(spark, root).flow)


def metric_sold(spark: SparkSession, root: str) -> DataFrame:
    """Listings sold per day, week, month, quarter, year and overall."""
    return metrics.metric_sold(Context(spark, root).flow)


def metric_sold_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean sold price by sale date at six grains."""
    return metrics.metric_sold_price(Context(spark, root).wide)


def metric_time_to_sell(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to sell by sale date at six grains."""
    return metrics.metric_time_to_sell(Context(spark, root).wide)


# --- analyses ------------------------------------------------------------------------

def sales_by_region_class(spark: SparkSession, root: str) -> DataFrame:
    """Sales, mean sold price and days to sell per region and class."""
    return analysis.sales_by_region_class(Context(spark, root).wide)


def price_by_mileage_and_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean sold price and mileage per age band and mileage band."""
    return analysis.price_by_mileage_and_age(Context(spark, root).wide)


def price_by_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Sold prices and days to sell per price verdict badge."""
    return analysis.price_by_verdict(Context(spark, root).wide)


def sell_through_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Published, sold, sold share and days to sell per model."""
    return analysis.sell_through_by_model(Context(spark, root).wide)


def time_to_sell_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Days-to-sell distribution per class, age band and mileage band."""
    return analysis.time_to_sell_by_segment(Context(spark, root).wide)


def seller_price_gap_all(spark: SparkSession, root: str) -> DataFrame:
    """Professional versus private sold prices for every model and age band."""
    return analysis.seller_price_gap_all(Context(spark, root).wide)


def placeholder_dated_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with the placeholder publication date per model."""
    ctx = Context(spark, root)
    return analysis.placeholder_dated_listings(ctx.wide, ctx.settings)


def listing_age_on_sale(spark: SparkSession, root: str) -> DataFrame:
    """How long unsold listings of each model have been on sale."""
    ctx = Context(spark, root)
    return analysis.listing_age_on_sale(ctx.wide, ctx.settings)


def weekly_flow_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Weekly published and sold totals per class."""
    return analysis.weekly_flow_by_class(Context(spark, root).flow)


def price_drop_effect(spark: SparkSession, root: str) -> DataFrame:
    """Sale rates and days to sell with and without asking-price changes."""
    ctx = Context(spark, root)
    return analysis.price_drop_effect(ctx.wide, quality.price_changes(ctx.raw))


def inventory_by_region_week(spark: SparkSession, root: str) -> DataFrame:
    """Mean listings on sale per day by region and ISO week."""
    ctx = Context(spark, root)
    return analysis.inventory_by_region_week(ctx.wide, ctx.settings)


def region_share_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of the listings on sale by region and class."""
    ctx = Context(spark, root)
    return market.region_share_per_week(ctx.wide, ctx.settings)


def value_kept_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of its price that a car keeps per year of age, by model family."""
    return market.value_kept_by_model(Context(spark, root).wide)


def time_to_sell_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of listings unsold after each number of days, by model family."""
    ctx = Context(spark, root)
    return market.time_to_sell_curve(ctx.wide, ctx.settings)


def on_sale_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Each listing on sale next to what comparable cars sold for."""
    return market.on_sale_price_check(Context(spark, root).wide)


def unbeaten_offers(spark: SparkSession, root: str) -> DataFrame:
    """Cars on sale for which no other of the same model is cheaper, newer and less driven."""
    return offers.unbeaten_offers(Context(spark, root).wide)


def region_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each region for comparable sold cars, by model."""
    return offers.region_price_gap(Context(spark, root).wide)


def constant_quality_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sold prices for the same kind of car, relative to the first month."""
    return prices.constant_quality_price_index(Context(spark, root).wide)


def market_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a class's published or sold listings moved to a new level."""
    ctx = Context(spark, root)
    return breaks.market_breaks(ctx.wide, ctx.settings)


def relisted_cars(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of listings that are probably one car, offered again under a new id."""
    return relistings.relisted_cars(Context(spark, root).spread_raw)


def sale_probability(spark: SparkSession, root: str) -> DataFrame:
    """How likely each listing is really gone."""
    ctx = Context(spark, root)
    return sale_chance.sale_probability(ctx.raw, ctx.settings.sale_cutoff, ctx.settings)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's asking prices with the time they were in force, published as a table."""
    ctx = Context(spark, root)
    return ctx.publish("price_history", prices.price_history(ctx.spread_raw))


def inventory_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of a class's daily stock with its sold prices and days to sell."""
    ctx = Context(spark, root)
    return analysis.inventory_price_correlation(ctx.wide, ctx.settings)


def sold_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sold-price percentiles per model."""
    return analysis.sold_price_quantiles_approx(Context(spark, root).wide)


def time_to_sell_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate days-to-sell percentiles per class."""
    return analysis.time_to_sell_quantiles_approx(Context(spark, root).wide)


def distinct_listings_per_crawl_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listings per crawl."""
    return analysis.distinct_listings_per_crawl_approx(tables.scan_snapshots(spark, root))


# --- data quality ----------------------------------------------------------------------

def gate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, its row count and whether it passes the size gate."""
    ctx = Context(spark, root)
    return quality.gate_batches(ctx.raw, ctx.settings.min_rows)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: rows, listings, new and vanished listings, gate verdict."""
    ctx = Context(spark, root)
    return quality.crawl_health(ctx.raw, ctx.settings.min_rows, ctx.settings)


def returned_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that were gone long enough to count as sold, then came back."""
    ctx = Context(spark, root)
    return quality.returned_listings(ctx.raw, ctx.settings.max_gap, ctx.settings)


def sale_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Inferred sales that a later crawl disproved, with the refreshes concerned."""
    ctx = Context(spark, root)
    return quality.sale_reversals(ctx.raw, ctx.settings)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's asking-price history summary."""
    return quality.price_changes(tables.scan_snapshots(spark, root))


def repeated_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Listings read more than once within one crawl."""
    return quality.repeated_sightings(Context(spark, root).spread_raw)


def attribute_changes_per_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, listings whose price, trim or seller changed since their previous crawl."""
    ctx = Context(spark, root)
    return quality.attribute_changes_per_crawl(ctx.spread_raw, ctx.settings)


def unmapped_lookup_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw values the lookups fail to map, with their frequency."""
    ctx = Context(spark, root)
    return quality.unmapped_lookup_values(ctx.spread_raw, ctx.lookups, ctx.settings)


def lookup_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Known spellings close to values that the lookups fail to map."""
    ctx = Context(spark, root)
    return suggestions.lookup_suggestions(ctx.spread_raw, ctx.lookups, settings=ctx.settings)


def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw values strict staging cannot convert, written to a quarantine table."""
    ctx = Context(spark, root)
    return ctx.publish("quarantine", quality.validate_snapshots(ctx.raw))


# --- extraction from stored pages ----------------------------------------------------

def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every listing card of the stored result pages."""
    return extraction.extract_cards(tables.scan_pages(spark, root))


def extract_next_page(spark: SparkSession, root: str) -> DataFrame:
    """Next-page link of every stored result page."""
    return extraction.extract_next_page(tables.scan_pages(spark, root))


def dedup_links(spark: SparkSession, root: str) -> DataFrame:
    """Each detail link once per crawl with the department of its first card."""
    cards = extraction.extract_cards(tables.scan_pages(spark, root), with_position=True)
    return extraction.dedup_links(cards)


def extract_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing fields of every stored detail page."""
    return extraction.extract_detail_fields(tables.scan_pages(spark, root))


def page_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and listing field: how many pages fill it, and where it went when none does."""
    return page_layout.page_layout_changes(tables.scan_pages(spark, root))


def crawl_pages_to_log(spark: SparkSession, root: str) -> DataFrame:
    """Records extracted from the stored pages, gated per crawl and appended to the
    lasting crawl log; returns the accepted records."""
    ctx = Context(spark, root)
    log = refresh.log_path(ctx.lasting("pages"))
    return refresh.crawl_pages_to_log(tables.scan_pages(spark, root), log, ctx.settings)


def load_seed_urls(spark: SparkSession, root: str) -> DataFrame:
    """The search root URLs, one row per list element."""
    roots = tables.scan_table(spark, tables.table_path(root, "search_roots"), schemas.SEARCH_ROOTS)
    return seeds.load_seed_urls(roots)


# --- whole refreshes, streams and incremental state ----------------------------------------

def refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    """Gate the snapshot rows into the lasting log and rebuild every table from it;
    returns the row count of each written table."""
    ctx = Context(spark, root)
    return refresh.refresh_tables(spark, ctx.raw, ctx.lookups, ctx.lasting("refresh"), ctx.settings)


def run_crawl_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Newly stored crawls taken from their pages to refreshed tables, on a log that
    starts with the snapshot rows; returns the wide listing table."""
    ctx = Context(spark, root, Settings.for_pages(spark))
    return refresh.run_crawl_cycle(spark, tables.scan_pages(spark, root), ctx.raw, ctx.lookups,
                                   ctx.lasting("crawl-cycle"), ctx.settings)


def refresh_despite_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The wide listing table from all rows that can be converted; the others are set aside."""
    ctx = Context(spark, root)
    return refresh.refresh_despite_bad_rows(spark, ctx.raw, ctx.lookups, ctx.lasting("despite-bad-rows"), ctx.settings)


def rolling_market_figures(spark: SparkSession, root: str) -> DataFrame:
    """Listings and median price of the last 7 and 28 days, from stored daily summaries."""
    ctx = Context(spark, root)
    return rolling.rolling_figures(rolling.renew_summaries(spark, ctx.raw, ctx.lasting("daily-summaries")))


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """All daily, model and price reports in one table, read from stored tables."""
    ctx = Context(spark, root)
    wide = lifecycle.listing_lifecycle(ctx.summary, ctx.lookups, ctx.settings)
    return refresh.market_report(spark, wide, ctx.lasting("report"), ctx.settings)


def ingest_new_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stream snapshot files that arrived since the last call into the lasting log,
    refreshing the tables after each trigger; returns the wide table."""
    ctx = Context(spark, root)
    inbox = tables.table_path(root, "ad_snapshots")
    return ingest.ingest_new_batches(spark, inbox, ctx.lasting("ingest"), ctx.lookups, ctx.settings)


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listings offered well below what comparable cars sold for, alerted once each by a streaming query."""
    ctx = Context(spark, root)
    return alerts.price_alerts(spark, tables.table_path(root, "ad_snapshots"), ctx.lasting("price-alerts"),
                               alerts.comparable_sales(ctx.wide), ctx.lookups, settings=ctx.settings)


def crawl_row_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-crawl row counts and scrape time range, kept by a streaming query."""
    work = Context(spark, root).lasting("crawl-counts")
    return monitors.crawl_row_counts_stream(spark, tables.table_path(root, "ad_snapshots"),
                                            os.path.join(work, "changes"), os.path.join(work, "checkpoint"))


def stream_listing_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per-listing first sighting, latest crawl and counts, kept by a streaming query."""
    work = Context(spark, root).lasting("last-seen")
    return monitors.stream_listing_last_seen(spark, tables.table_path(root, "ad_snapshots"),
                                             os.path.join(work, "changes"), os.path.join(work, "checkpoint"))


def lifecycle_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Listing summary maintained by folding in one crawl at a time, in arrival order."""
    ctx = Context(spark, root)
    # The log is read in storage order, which tells the order crawls arrived in.
    return incremental.lifecycle_incremental(spark, ctx.raw, ctx.lookups,
                                             ctx.lasting("incremental"), ctx.settings)


# --- models ----------------------------------------------------------------------------

def price_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sold prices of later sales from a model of earlier ones."""
    ctx = Context(spark, root)
    return models.price_model(ctx.wide, sentinel=ctx.settings.sentinel_date)


def time_to_sell_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted days to sell of later sales from a model of earlier ones."""
    ctx = Context(spark, root)
    return models.time_to_sell_model(ctx.wide, sentinel=ctx.settings.sentinel_date)


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Listing attributes ranked by the share of sold-price variance they explain."""
    return models.price_drivers(Context(spark, root).wide)
