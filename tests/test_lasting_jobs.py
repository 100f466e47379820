"""Jobs that go on from what an earlier call left, and reports read from stored tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import quality, reports
from lotwatch.plans import jobs, refresh
from lotwatch.sources import storage, tables
from tests.compare import normalise

OPEN = Settings(min_rows=5, as_of=dt.date(2023, 6, 2))


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def ctx(spark, sf0001):
    return jobs.Context(spark, sf0001, OPEN)


def test_crawl_cycle_continues_and_repeats_nothing(spark, ctx, sf0001, tmp_path):
    pages, root = tables.scan_pages(spark, sf0001), str(tmp_path / "cycle")
    first = pages.select(F.min("started_scrape_at")).scalar()
    refresh.run_crawl_cycle(spark, pages.where(F.col("started_scrape_at") == first), ctx.raw, ctx.lookups, root, OPEN)
    wide = refresh.run_crawl_cycle(spark, pages, ctx.raw, ctx.lookups, root, OPEN)
    accepted = refresh.crawl_pages_to_log(pages, str(tmp_path / "other"), OPEN)
    log = ctx.raw.unionByName(accepted)
    assert Counter(storage.read_log(spark, refresh.log_path(root)).collect()) == Counter(log.select(*schemas.RAW_COLUMNS).collect())
    assert accepted.count() > 0
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in os.listdir(sf0001):
        if not name.startswith("ad_snapshots"):
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    log.write.parquet(os.path.join(folder, "ad_snapshots.parquet"))
    assert rows_of(wide) == rows_of(jobs.Context(spark, folder, OPEN).wide)
    version = storage.newest_version(spark, os.path.join(root, "lifecycle"))
    refresh.run_crawl_cycle(spark, pages, ctx.raw, ctx.lookups, root, OPEN)
    assert storage.newest_version(spark, os.path.join(root, "lifecycle")) == version


def test_refresh_of_a_grown_input_doubles_nothing(spark, ctx, tmp_path):
    root = str(tmp_path / "refresh")
    half = ctx.raw.where("started_scrape_at < TIMESTAMP_NTZ '2023-04-15 00:00:00'")
    refresh.refresh_tables(spark, half, ctx.lookups, root, Settings(min_rows=0))
    refresh.refresh_tables(spark, ctx.raw, ctx.lookups, root, Settings(min_rows=0))
    assert Counter(storage.read_log(spark, refresh.log_path(root)).collect()) == Counter(ctx.raw.collect())


def test_named_stream_continues_from_its_first_call(spark, sf0001):
    first = rows_of(jobs.crawl_row_counts_stream(spark, sf0001))
    assert first and rows_of(jobs.crawl_row_counts_stream(spark, sf0001)) == first
    progress = os.path.join(jobs.Context(spark, sf0001).lasting("crawl-counts"), "checkpoint", "commits")
    assert [f for f in os.listdir(progress) if f.isdigit()] == ["0"]


def test_market_report_holds_every_report(spark, ctx, tmp_path):
    report = refresh.market_report(spark, ctx.wide, str(tmp_path / "report"), OPEN).collect()
    assert len({(r.report, r.date, r.model, r.measure) for r in report}) == len(report)
    value = {(r.report, r.model or r.date, r.measure): r.value for r in report}
    for r in reports.sales_by_model(ctx.wide).collect():
        assert value["sales_by_model", r.model, "sales"] == r.sales
        assert value["sales_by_model", r.model, "avg_price"] == pytest.approx(r.avg_price)
    for r in reports.sold_per_day(ctx.flow, OPEN.report_start).collect():
        assert value["sold_per_day", r.date, "count_sold"] == r.count_sold
    on_sale = {r.date: r.inventory for r in jobs.inventory_per_day(spark, ctx.root).collect()}
    assert {k[1]: v for k, v in value.items() if k[0] == "inventory_per_day"} == on_sale
    pair = reports.seller_price_comparison(ctx.wide).first()
    assert [r.value for r in sorted(report) if r.report == "seller_price_comparison"] == [pair.private_price, pair.pro_price]


def test_sale_reversals(spark):
    crawl = [dt.datetime(2023, 3, 1 + i, 8) for i in range(14)]
    # Listing 1 keeps the crawls going; 2 misses five crawls, then four, then none; 3 never returns.
    seen = [("1", i) for i in range(14)] + [("2", i) for i in (0, 6, 6, 11, 12)] + [("3", 0), ("4", 0), ("4", 13)]
    raw = spark.createDataFrame([(a, crawl[i]) for a, i in seen], "ad_id string, started_scrape_at timestamp_ntz")
    assert sorted(tuple(r) for r in quality.sale_reversals(raw).collect()) == [
        (2, dt.date(2023, 3, 1), crawl[5], crawl[6], 1), (4, dt.date(2023, 3, 1), crawl[5], crawl[13], 8)]
