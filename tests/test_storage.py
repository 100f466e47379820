"""The crawl log and published tables: appends add rows, a replayed append
replaces its own folder only, and publishing replaces the previous table."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.sources import storage, tables


def sightings(spark, rows, crawl):
    """Made-up sightings over four partitions; ``crawl`` tells how many days after March 1st a row was read."""
    stamp = F.expr(f"TIMESTAMP_NTZ '2023-03-01 08:00:00' + make_dt_interval({crawl})")
    values = {"ad_id": F.col("id"), "scraped_at": stamp, "started_scrape_at": stamp}
    return spark.range(0, rows, 1, 4).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_SNAPSHOT])


def writers(log):
    """Crawl day of a log -> numbers of the tasks that wrote its files."""
    found = {}
    for file in sorted(log.rglob("part-*.parquet")):
        found.setdefault(file.parent.name[-2:], []).append(int(file.name.split("-")[1]))
    return found


def test_log_append_and_idempotent_replay(spark, sf0001, tmp_path):
    raw = tables.scan_snapshots(spark, sf0001)
    log = str(tmp_path / "log")
    assert storage.read_log(spark, log).count() == 0
    first = raw.where(F.col("started_scrape_at") < F.lit("2023-04-01").cast("timestamp_ntz"))
    rest = raw.where(F.col("started_scrape_at") >= F.lit("2023-04-01").cast("timestamp_ntz"))
    storage.append_to_log(first, log, append_id="a")
    storage.append_to_log(rest, log, append_id="b")
    assert storage.read_log(spark, log).count() == raw.count()
    # Replaying append "b" replaces that folder and doubles nothing.
    storage.append_to_log(rest, log, append_id="b")
    got = Counter(tuple(r) for r in storage.read_log(spark, log).collect())
    assert got == Counter(tuple(r) for r in raw.collect())
    # Repeated rows stay repeated; nothing is deduplicated.
    storage.append_to_log(first.limit(3), log, append_id="c")
    assert storage.read_log(spark, log).count() == raw.count() + 3


def test_log_prunes_by_crawl_day(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    storage.append_to_log(tables.scan_snapshots(spark, sf0001), log, append_id="x")
    df = storage.read_log(spark, log)
    full = spark.read.parquet(log).where(F.col("crawl_date") == F.lit("2023-03-01").cast("date"))
    plan = full._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crawl_date" in plan
    assert df.columns == [c for c in df.columns if c not in ("append_id", "crawl_date")]


def test_crawls_that_lie_together_are_written_where_they_lie(spark, tmp_path):
    rows = 4 * storage.MIN_FILE_ROWS
    together, scattered = sightings(spark, rows, f"id div {storage.MIN_FILE_ROWS}"), sightings(spark, rows, "id % 4")
    for name, df in (("together", together), ("scattered", scattered)):
        storage.append_crawls(df, str(tmp_path / name), "rows")
        stored = storage.read_log(spark, str(tmp_path / name))
        assert stored.count() == rows and stored.exceptAll(df.select(*stored.columns)).isEmpty()
    assert writers(tmp_path / "together") == {"01": [0], "02": [1], "03": [2], "04": [3]}
    assert [len(tasks) for tasks in writers(tmp_path / "scattered").values()] == [1, 1, 1, 1]


def test_scattered_rows_of_an_append_make_one_file_a_day(spark, tmp_path):
    df, split = sightings(spark, 400, "id % 4"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    storage.append_to_log(df, str(tmp_path), "a")
    assert [len(tasks) for tasks in writers(tmp_path).values()] == [1, 1, 1, 1]
    assert storage.read_log(spark, str(tmp_path)).exceptAll(df).isEmpty()
    # Later scans of the session are split as before.
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split


def test_materialize_view_and_table(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "n")
    view = storage.materialize(df, "numbers_view", "view")
    assert view.count() == 5 and spark.table("numbers_view").count() == 5
    table = storage.materialize(df, "numbers", "table", str(tmp_path))
    assert table.count() == 5
    storage.materialize(df.limit(2), "numbers", "table", str(tmp_path))
    assert storage.read_table(spark, os.path.join(str(tmp_path), "numbers")).count() == 2
    # Who holds the earlier version can still read it, also after a failed write.
    assert table.count() == 5
    with pytest.raises(Exception, match="made to fail"):
        storage.write_table(df.select(F.raise_error(F.lit("made to fail")).cast("long").alias("n")), str(tmp_path / "numbers"))
    assert storage.read_table(spark, str(tmp_path / "numbers")).count() == 2


def test_size_is_measured_again_when_a_table_grows(spark, tmp_path):
    path = str(tmp_path / "growing")
    spark.range(3).write.parquet(path)
    assert storage.fits(spark.read.parquet(path), 10)
    spark.range(50).write.mode("append").parquet(path)
    assert not storage.fits(spark.read.parquet(path), 10)


def test_broadcast_only_when_small(spark):
    small = spark.range(3)
    big = spark.range(50)
    assert storage.fits(small, 10) and not storage.fits(big, 10)
    joined = spark.range(100).join(storage.bounded_broadcast(small, 10), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_work_folders_go_when_their_block_ends(spark, tmp_path):
    kept = storage.fresh_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with storage.work_folders(spark):
        outer = storage.fresh_dir(spark, "outer")
        spark.range(3).write.parquet(outer)
        with pytest.raises(ValueError), storage.work_folders(spark):
            inner = storage.fresh_dir(spark, "inner")
            spark.range(3).write.parquet(inner)
            raise ValueError
        assert not storage.path_exists(spark, inner) and spark.read.parquet(outer).count() == 3
        storage.fresh_dir(spark, "never-written")
    assert not storage.path_exists(spark, outer) and spark.read.parquet(kept).count() == 3


def test_digest_follows_the_files(spark, tmp_path):
    paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    for path in paths:
        spark.range(3).withColumn("day", F.col("id")).write.partitionBy("day").parquet(path)
    before = storage.files_digest(spark, paths)
    assert storage.files_digest(spark, paths) == before != storage.files_digest(spark, paths[:1])
    spark.range(1).withColumn("day", F.col("id")).write.mode("append").partitionBy("day").parquet(paths[1])
    assert storage.files_digest(spark, paths) != before
