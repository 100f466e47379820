"""The whole refresh (T4) and the page-to-log crawl job.

One Spark application gates new crawl records, appends the accepted ones to the
log, then rebuilds every analytics table from the full log.  Each table is
written once and read back by the tables that depend on it, which cuts lineage
and means a lost executor only recomputes the step it was running.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import calendar, extraction, lifecycle, quality, reports, staging, timeseries
from lotwatch.sources import storage
from lotwatch.sources.tables import Lookups

TABLES = ["log", "staged", "lifecycle", "calendar", "flow", "inventory"]


def log_path(root: str) -> str:
    return os.path.join(root, "log")


def crawl_pages_to_log(pages: DataFrame, log: str, settings: Settings = Settings()) -> DataFrame:
    """Extract records from stored pages, gate every crawl by size, append the
    accepted records to the log (created if needed) and return them.  Crawls that the
    log already holds from their pages are replaced, not doubled.

    Parsed records are checkpointed first, so pages are parsed once although the
    gate and the append both read them.
    """
    records = extraction.assemble_observations(pages)
    storage.checkpoint_root(pages.sparkSession)
    records = records.checkpoint(eager=True)
    accepted = quality.accepted_rows(records, settings.min_rows, settings)
    storage.append_crawls(accepted, log, "pages")
    return accepted.select(*schemas.RAW_COLUMNS)


def rebuild_tables(spark: SparkSession, log: str, lookups: Lookups, root: str,
                   settings: Settings = Settings()) -> dict[str, str]:
    """Rebuild the staged, lifecycle, calendar, flow and inventory tables from the
    whole log, replacing the previous ones.  Returns table name -> path."""
    raw = storage.read_log(spark, log)
    paths = {name: os.path.join(root, name) for name in TABLES[1:]}
    paths["log"] = log
    ranks = staging.crawl_ranks(raw, settings)
    staged = storage.write_table(staging.stage_observations(raw, lookups, settings, ranks=ranks), paths["staged"])
    write_listing_tables(spark, lifecycle.summarize_listings(staged, ranks, settings), lookups, root, settings)
    return paths


def write_listing_tables(spark: SparkSession, summary: DataFrame, lookups: Lookups, root: str,
                         settings: Settings = Settings()) -> None:
    """Write the lifecycle, calendar, flow and inventory tables that follow from the listing summary."""
    paths = {name: os.path.join(root, name) for name in TABLES[2:]}
    wide = storage.write_table(lifecycle.listing_lifecycle(summary, lookups, settings), paths["lifecycle"])
    storage.write_table(calendar.date_dimension(spark, settings), paths["calendar"])
    flow = timeseries.daily_flow(spark, wide, settings, sort=True)
    storage.write_table(flow, paths["flow"])
    storage.write_table(timeseries.daily_inventory(spark, wide, settings), paths["inventory"], ["date"])


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table with its row count (read from the stored files)."""
    parts = []
    for name in TABLES:
        df = storage.read_log(spark, paths[name]) if name == "log" else storage.read_table(spark, paths[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_tables(spark: SparkSession, new_rows: DataFrame, lookups: Lookups, root: str,
                   settings: Settings = Settings()) -> DataFrame:
    """Gate the new crawl records, append accepted crawls to the log under
    ``root`` and rebuild every table from the full log; returns the row count of
    each written table.  Crawls that an earlier refresh appended are not doubled."""
    accepted = quality.accepted_rows(new_rows, settings.min_rows, settings)
    storage.append_crawls(accepted, log_path(root), "rows")
    paths = rebuild_tables(spark, log_path(root), lookups, root, settings)
    return table_counts(spark, paths)


def refresh_despite_bad_rows(spark: SparkSession, raw: DataFrame, lookups: Lookups, root: str,
                             settings: Settings = Settings()) -> DataFrame:
    """Write the wide listing table from all rows that can be converted; returns it.

    The other rows go to table ``bad_rows``, unchanged and with the names of their failing
    fields.  Crawl ranks, means and counts come from the rows used alone.
    """
    checked = quality.with_failing_fields(raw)
    storage.write_table(checked.where(F.size("failing_fields") > 0), os.path.join(root, "bad_rows"))
    # Written first, the rows used are checked once, and no bad value is converted by a step that runs early.
    used = checked.where(F.size("failing_fields") == 0).select(*raw.columns)
    path = storage.fresh_dir(spark, "convertible-rows")
    used.write.parquet(path)
    used = spark.read.schema(raw.schema).parquet(path)
    ranks = staging.crawl_ranks(used, settings)
    summary = lifecycle.summarize_listings(staging.stage_observations(used, lookups, settings, ranks=ranks), ranks, settings)
    return storage.write_table(lifecycle.listing_lifecycle(summary, lookups, settings), os.path.join(root, "lifecycle"))


def run_crawl_cycle(spark: SparkSession, pages: DataFrame, earlier: DataFrame, lookups: Lookups, root: str,
                    settings: Settings = Settings()) -> DataFrame:
    """Take newly stored crawls from their pages to refreshed tables; returns the wide
    listing table.

    The log under ``root`` lasts from call to call and starts with the ``earlier`` rows.
    Crawls are gated one by one but extracted and appended together, and the tables are
    rebuilt once after the last of them.  A crawl counts as processed when the tables are
    written, so a call that stops before then is simply repeated.
    """
    log, processed = log_path(root), os.path.join(root, "processed_crawls")
    start = os.path.join(log, f"{storage.APPEND_COLUMN}=earlier")
    if not storage.path_exists(spark, os.path.join(start, "_SUCCESS")):
        storage.append_to_log(earlier, log, "earlier")
    crawl = "started_scrape_at"
    new = pages.where(F.col(crawl).isNotNull())
    if storage.path_exists(spark, processed):
        known = spark.read.schema(f"{crawl} timestamp_ntz").parquet(processed)
        new = new.join(storage.bounded_broadcast(known, settings.broadcast_max_rows), crawl, "left_anti").select(*pages.columns)
    storage.checkpoint_root(spark)
    crawls = new.select(crawl).distinct().checkpoint()
    wide = os.path.join(root, "lifecycle")
    if not crawls.isEmpty() or storage.newest_version(spark, wide) is None:
        crawl_pages_to_log(new, log, settings)
        rebuild_tables(spark, log, lookups, root, settings)
        crawls.write.mode("append").parquet(processed)
    return storage.read_table(spark, wide)


def _measures(report: str, df: DataFrame, date: str | None = None, model: str | None = None) -> DataFrame:
    """One row per row and value column of a report."""
    values = [c for c in df.columns if c not in (date, model)]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values])
    return df.select(F.lit(report).alias("report"), (F.col(date) if date else F.lit(None).cast("date")).alias("date"),
                     (F.col(model) if model else F.lit(None).cast("string")).alias("model"), F.inline(pairs))


def market_report(spark: SparkSession, wide: DataFrame, root: str, settings: Settings = Settings(),
                  model: str = "PEUGEOT 208", recency: str = "< 2 years") -> DataFrame:
    """Write the listing, flow and inventory tables under ``root`` and answer every report
    from the stored tables, as one table of (report, date, model, measure, value)."""
    wide = storage.write_table(wide, os.path.join(root, "lifecycle"))
    flow = storage.write_table(timeseries.daily_flow(spark, wide, settings, sort=True), os.path.join(root, "flow"))
    inventory = storage.write_table(timeseries.daily_inventory(spark, wide, settings), os.path.join(root, "inventory"), ["date"])
    parts = [
        _measures("published_per_day", reports.published_per_day(flow, settings.report_start), "date"),
        _measures("sold_per_day", reports.sold_per_day(flow, settings.report_start), "date"),
        _measures("inventory_per_day", reports.inventory_per_day(inventory), "date"),
        _measures("sales_by_model", reports.sales_by_model(wide), model="model"),
        _measures("seller_price_comparison", reports.seller_price_comparison(wide, model, recency)),
        _measures("price_by_publication_day", reports.price_by_publication_day(wide, model, recency), "published_at"),
    ]
    return storage.write_table(functools.reduce(DataFrame.unionByName, parts), os.path.join(root, "report"))
