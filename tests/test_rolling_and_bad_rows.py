"""Figures from daily summaries, and a refresh that sets bad rows aside."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.operators import rolling
from lotwatch.plans import jobs, refresh
from lotwatch.sources import storage

AS_OF = Settings(as_of=dt.date(2023, 6, 2))


def test_rolling_figures_are_within_their_error(spark, sf001, tmp_path):
    raw, path = jobs.Context(spark, sf001).raw, str(tmp_path / "days")
    half = raw.where("started_scrape_at < TIMESTAMP_NTZ '2023-04-15 12:00:00'")
    rolling.renew_summaries(spark, half, path)
    before = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("date=")}
    summaries = rolling.renew_summaries(spark, raw, path)
    # Only days with new rows are written again.
    renewed = {d for d, files in before.items() if os.listdir(os.path.join(path, d)) != files}
    assert renewed == {"date=2023-04-15"}
    rows = raw.where("started_scrape_at IS NOT NULL").select(F.to_date("started_scrape_at").alias("d"), "ad_id", "price").toPandas()
    rows["price"] = rows["price"].map(lambda p: int("".join(c for c in p if c.isdigit())) if p else np.nan)
    found = rolling.rolling_figures(summaries).collect()
    assert {(r.date, r.days) for r in found} == {(d, n) for d in rows["d"].unique() for n in (7, 28)} and len(found) == 2 * rows["d"].nunique()
    for r in found:
        period = rows[(rows["d"] <= r.date) & (rows["d"] > r.date - dt.timedelta(days=r.days))]
        assert abs(r.listings - period["ad_id"].nunique()) <= 0.05 * period["ad_id"].nunique()
        prices = period["price"].dropna()
        assert (prices < r.median_price).mean() <= 0.53 and (prices > r.median_price).mean() <= 0.53


def test_period_without_prices(spark):
    """Made-up sightings: no price on the first day, one without a crawl."""
    raw = spark.createDataFrame([("1", None, dt.datetime(2023, 3, 1)), ("1", "5 €", dt.datetime(2023, 3, 20)), ("2", "5 €", None)],
                                "ad_id string, price string, started_scrape_at timestamp_ntz")
    found = {(r.date.day, r.days): (r.listings, r.median_price) for r in rolling.rolling_figures(rolling.summarize_days(raw)).collect()}
    assert found == {(1, 7): (1, None), (1, 28): (1, None), (20, 7): (1, 5.0), (20, 28): (1, 5.0)}


def test_bad_rows_are_set_aside_whole(spark, sf0001, tmp_path):
    """Made-up damage: prices, dates, ids and ages that are no numbers."""
    ctx, root = jobs.Context(spark, sf0001, AS_OF), str(tmp_path / "refresh")
    pick = F.pmod(F.xxhash64("ad_id", "started_scrape_at"), F.lit(40))
    damage = {"price": (1, "on request"), "registered_on": (2, "soon"), "ad_id": (3, "9" * 30), "published_since": (4, "9" * 12), "km": (1, "few")}
    raw = ctx.raw.select(*[F.when(pick == damage[c][0], F.lit(damage[c][1])).otherwise(F.col(c)).alias(c) if c in damage else c for c in ctx.raw.columns])
    raw = raw.checkpoint()
    wide = refresh.refresh_despite_bad_rows(spark, raw, ctx.lookups, root, AS_OF)
    bad = storage.read_table(spark, os.path.join(root, "bad_rows"))
    assert {tuple(r[0]) for r in bad.select("failing_fields").distinct().collect()} == {("price", "km"), ("registered_on",), ("ad_id",), ("published_since",)}
    used = raw.exceptAll(bad.drop("failing_fields"))
    assert used.count() + bad.count() == raw.count()
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sf0001):
        if not name.startswith("ad_snapshots"):
            os.symlink(os.path.join(sf0001, name), folder / name)
    used.write.parquet(str(folder / "ad_snapshots.parquet"))
    want = jobs.Context(spark, str(folder), AS_OF).wide
    assert wide.exceptAll(want).isEmpty() and want.exceptAll(wide).isEmpty() and wide.count() > 0
