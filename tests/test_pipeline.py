"""Whole refreshes, streaming ingestion with a restart, streaming monitors and
the incremental lifecycle, each compared with the batch result."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import lifecycle, quality
from lotwatch.plans import incremental, refresh
from lotwatch.sources import storage, tables
from lotwatch.streaming import ingest, monitors
from tests.compare import normalise

OPEN = Settings(min_rows=0, as_of=dt.date(2023, 6, 2))


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return tables.scan_snapshots(spark, sf0001), tables.Lookups.from_root(spark, sf0001)


def write_files(raw, folder, groups):
    """Write each group of crawls as one parquet file (each crawl arrives whole)."""
    pdf = raw.toPandas()
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, pa.string()) for f in schemas.RAW_SNAPSHOT.fields[:18]]
                             + [("scraped_at", pa.timestamp("us")), ("started_scrape_at", pa.timestamp("us"))])
    for i, stamps in enumerate(groups):
        part = pdf[pdf["started_scrape_at"].isin(stamps)]
        name = f"arrival-{len(os.listdir(folder)):04d}-{i}.parquet"
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False),
                       os.path.join(folder, name))


def test_rejected_crawl_is_in_no_table(spark, small, tmp_path):
    raw, lookups = small
    sizes = quality.gate_batches(raw, 0).collect()
    threshold = sorted(r["row_count"] for r in sizes)[len(sizes) // 2]
    settings = Settings(min_rows=threshold)
    root = str(tmp_path / "gated")
    refresh.refresh_tables(spark, raw, lookups, root, settings)
    log = storage.read_log(spark, refresh.log_path(root))
    kept = {r["started_scrape_at"] for r in sizes if r["row_count"] > threshold}
    assert {r[0] for r in log.select("started_scrape_at").distinct().collect()} == kept
    ranks = storage.read_table(spark, os.path.join(root, "staged")).select("started_scrape_at").distinct().count()
    assert ranks == len(kept)


def test_tables_are_current_when_ingestion_stops_between_triggers(spark, small, tmp_path, monkeypatch):
    raw, lookups = small
    stamps = sorted(r[0] for r in raw.select("started_scrape_at").distinct().collect())
    inbox, root, whole = (str(tmp_path / name) for name in ("inbox", "ingest", "whole"))
    write_files(raw, inbox, [stamps[:25]])
    ingest.ingest_new_batches(spark, inbox, root, lookups, OPEN)
    # The second trigger ends before it has done anything.
    write_files(raw, inbox, [stamps[25:]])
    with monkeypatch.context() as broken:
        broken.setattr(storage, "append_to_log", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception):
            ingest.ingest_new_batches(spark, inbox, root, lookups, OPEN)
    known = raw.where(F.col("started_scrape_at").isin([incremental.stamp_literal(s) for s in stamps[:25]]))
    refresh.refresh_tables(spark, known, lookups, whole, OPEN)
    for name in refresh.TABLES[1:]:
        stored, want = (storage.read_table(spark, os.path.join(r, name)) for r in (root, whole))
        assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty(), name


def test_monitors_count_late_rows(spark, small, tmp_path):
    raw, _ = small
    stamps = sorted(r[0] for r in raw.select("started_scrape_at").distinct().collect())
    inbox = str(tmp_path / "sightings")
    # The oldest crawls arrive last.
    write_files(raw, inbox, [stamps[10:], stamps[:10]])
    counts = monitors.crawl_row_counts_stream(spark, inbox, str(tmp_path / "c1"), str(tmp_path / "k1"))
    want = raw.groupBy("started_scrape_at").agg(F.count(F.lit(1)).alias("rows"),
                                                F.min("scraped_at"), F.max("scraped_at"))
    assert rows_of(counts) == rows_of(want)
    seen = monitors.stream_listing_last_seen(spark, inbox, str(tmp_path / "c2"), str(tmp_path / "k2"))
    want = raw.groupBy("ad_id").agg(F.min("scraped_at"), F.max("started_scrape_at"),
                                    F.countDistinct("started_scrape_at"), F.count(F.lit(1)))
    assert rows_of(seen) == rows_of(want)


def test_monitor_compaction_keeps_results(spark, small, tmp_path):
    """Runs over arriving files compact their changes; results stay exact."""
    raw, _ = small
    stamps = sorted(r[0] for r in raw.select("started_scrape_at").distinct().collect())
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    write_files(raw, inbox, [stamps[20:]])
    monitors.crawl_row_counts_stream(spark, inbox, out, ckpt)
    write_files(raw, inbox, [stamps[:20]])
    counts = monitors.crawl_row_counts_stream(spark, inbox, out, ckpt)
    want = raw.groupBy("started_scrape_at").agg(F.count(F.lit(1)).alias("rows"),
                                                F.min("scraped_at"), F.max("scraped_at"))
    assert rows_of(counts) == rows_of(want)
    assert os.path.isdir(os.path.join(out, monitors.COMPACTED))
