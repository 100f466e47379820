"""Listing lifecycles maintained one crawl at a time.

The stored state holds, per listing, only mergeable partial aggregates: the
newest sighting's attributes keyed by crawl stamp, sums and counts of price and
mileage, the number of distinct sightings, the earliest publication and the
latest crawl.  Ranks are never stored: they are derived from the set of crawls
folded so far when the state is read, so folding a crawl older than the newest
one simply renumbers everything after it.  Distinct sightings ignoring the read
time never span two crawls (the crawl stamp is part of the row), so each crawl is
deduplicated on its own.

Each fold writes only the partial aggregates of its own crawls, as a new version, in
one Spark job; the folded crawls are marker rows of that same table, so a version is
committed exactly when its write succeeds, a stopped job resumes from the last
committed version, and a crawl is never folded twice.  The state is what all versions
merge into; now and then it is stored whole, so that reading it stays cheap.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import lifecycle, staging
from lotwatch.sources import storage
from lotwatch.sources.tables import Lookups

CRAWL = "started_scrape_at"
# After so many folds the merged state is stored whole.
FOLDS_PER_BASE = 32
# Tasks that reduce one crawl when many are reduced together.
SHARES_PER_CRAWL = 8


def _version_dir(root: str, version: int) -> str:
    return os.path.join(root, f"v{version:08d}")


def _newest(spark: SparkSession, root: str, part: str) -> int:
    """Newest version under ``root`` whose ``part`` was written completely, 0 when there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"v*/{part}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getParent().getName()[1:]) for f in found or []), default=0)


def committed_version(spark: SparkSession, root: str) -> int:
    """Number of folds committed so far."""
    return _newest(spark, root, "changes")


MARK = "crawl"


def _figures() -> list[Column]:
    """What the state keeps of deduplicated observations besides the newest attributes."""
    return [F.sum("price").cast("bigint").alias("price_sum"), F.count("price").alias("price_n"),
            F.sum("km").cast("bigint").alias("km_sum"), F.count("km").alias("km_n"),
            F.count(F.lit(1)).alias("number_scraped"), F.min("published_at").alias("published_at")]


def _partials(observations: DataFrame) -> DataFrame:
    """Per-listing partial aggregates of deduplicated observations."""
    figures = lifecycle.dedup_observations(observations, CRAWL).groupBy(F.col("ad_id").alias("_id")).agg(*_figures())
    newest = lifecycle.newest_attributes(observations, CRAWL).withColumnRenamed("_latest", "latest")
    return (newest.join(figures, F.col("ad_id").eqNullSafe(F.col("_id"))).drop("_id")
            .withColumn(MARK, F.lit(None).cast("timestamp_ntz")))


def _partials_by_crawl(observations: DataFrame) -> DataFrame:
    """The partial aggregates of every crawl on its own.

    Rows are dealt by crawl and share of its listings first, so they move once.
    """
    dealt = (observations.drop("scraped_at").withColumn("_share", F.pmod(F.hash("ad_id"), F.lit(SHARES_PER_CRAWL)))
             .repartition(CRAWL, "_share").distinct())
    return dealt.groupBy(CRAWL, "_share", "ad_id").agg(
        F.max(F.struct(CRAWL, *schemas.LATEST_ATTRIBUTES)).alias("latest"), F.max(CRAWL).alias("last_scraped_at"),
        *_figures()).drop("_share").withColumn(MARK, F.lit(None).cast("timestamp_ntz"))


def _markers(stamps: DataFrame, like: DataFrame) -> DataFrame:
    """One state row per folded crawl: NULL listing, the crawl stamp in ``crawl``."""
    schema = like.schema
    return stamps.select(*[
        F.col(CRAWL).alias(MARK) if f.name == MARK else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ad_id", MARK).agg(
        F.max("latest").alias("latest"),
        F.sum("price_sum").cast("bigint").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum("km_sum").cast("bigint").alias("km_sum"), F.sum("km_n").alias("km_n"),
        F.sum("number_scraped").alias("number_scraped"), F.min("published_at").alias("published_at"),
        F.max("last_scraped_at").alias("last_scraped_at"))


def _stored_parts(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The last whole state and the changes since then, not merged; None before the first fold."""
    base = _newest(spark, root, "base")
    paths = [os.path.join(_version_dir(root, v), "changes") for v in range(base + 1, version + 1)]
    if base:
        paths.append(os.path.join(_version_dir(root, base), "base"))
    return spark.read.parquet(*paths) if paths else None


def load_state(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """(version, state) after all committed folds; (0, None) before the first."""
    version = committed_version(spark, root)
    parts = _stored_parts(spark, root, version)
    return version, None if parts is None else _merge(parts)


def folded_crawls(spark: SparkSession, root: str) -> list:
    """Stamps of the crawls folded so far (one value per crawl)."""
    parts = _stored_parts(spark, root, committed_version(spark, root))
    return [] if parts is None else [r[MARK] for r in parts.where("ad_id IS NULL").select(MARK).collect()]


def observe(raw: DataFrame, lookups: Lookups, settings: Settings = Settings()) -> DataFrame:
    """Typed, mapped and corrected observations without crawl ranks.  Every step
    is row-local, so staging a crawl alone or with others gives the same rows."""
    rows = raw.where(F.col(CRAWL).isNotNull())
    return staging.deflate_snapshots(staging.clean_snapshots(
        staging.cast_snapshots(rows, settings), lookups, settings), settings)


def fold_crawl(spark: SparkSession, root: str, crawl_rows: DataFrame, lookups: Lookups,
               settings: Settings = Settings()) -> int:
    """Fold raw rows of one or more newly arrived crawls into the stored state as
    one Spark job; returns the new version.  Rows of crawls already folded are
    ignored, so a replayed fold changes nothing."""
    return fold_observations(spark, root, observe(crawl_rows, lookups, settings), settings, skip_folded=True)


def fold_observations(spark: SparkSession, root: str, observations: DataFrame,
                      settings: Settings = Settings(), skip_folded: bool = False,
                      version: int | None = None) -> int:
    """Fold already staged observations (see :func:`observe`) into the state.
    With ``skip_folded``, rows of crawls the state already holds are dropped.
    ``version`` is the committed version when the caller knows it."""
    version = committed_version(spark, root) if version is None else version
    rows = observations
    stored = _stored_parts(spark, root, version) if skip_folded else None
    if stored is not None:
        seen = stored.where("ad_id IS NULL").select(F.col(MARK).alias(CRAWL))
        rows = rows.join(storage.bounded_broadcast(seen, settings.broadcast_max_rows), CRAWL, "left_anti")
    return _commit_fold(spark, root, _partials(rows), rows.select(CRAWL).distinct(), version)


def _commit_fold(spark: SparkSession, root: str, parts: DataFrame, stamps: DataFrame, version: int) -> int:
    """Store the partial aggregates and stamps of new crawls as the version after ``version``; returns it."""
    parts = parts.unionByName(_markers(stamps, parts))
    version += 1
    parts.write.mode("overwrite").parquet(os.path.join(_version_dir(root, version), "changes"))
    if version % FOLDS_PER_BASE == 0:
        _merge(_stored_parts(spark, root, version)).write.parquet(os.path.join(_version_dir(root, version), "base"))
    return version


def current_summary(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """The listing summary over every crawl folded so far."""
    version, state = load_state(spark, root)
    if state is None:
        raise ValueError("no crawl folded yet")
    listings = state.where(F.col("ad_id").isNotNull())
    crawls = state.where(F.col("ad_id").isNull()).select(F.col(MARK).alias(CRAWL))
    ranks = crawls.select(CRAWL, F.row_number().over(Window.orderBy(CRAWL)).cast("bigint").alias("last_scrape_rank"))
    if version <= settings.broadcast_max_rows:
        ranks = F.broadcast(ranks)
    newest = crawls.select(F.count(F.lit(1)).cast("bigint")).scalar()
    agg = listings.join(ranks, listings["last_scraped_at"] == ranks[CRAWL], "inner").select(
        "ad_id", F.col("latest").alias("_latest"),
        F.round(F.try_divide(F.col("price_sum").cast("double"), F.col("price_n").cast("double"))).cast("int").alias("price"),
        F.round(F.try_divide(F.col("km_sum").cast("double"), F.col("km_n").cast("double"))).cast("int").alias("km"),
        "last_scraped_at", "last_scrape_rank", "number_scraped", "published_at")
    return lifecycle.finish_summary(agg, newest, settings)


def stamp_literal(stamp) -> Column:
    """An exact naive-timestamp literal, independent of any time zone setting."""
    return F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")


def arrival_order(raw: DataFrame) -> list:
    """Crawl stamps in the order their first row appears in the log (a crawl
    whose rows arrive late is folded late).  One value per crawl."""
    positions = raw.where(F.col(CRAWL).isNotNull()).select(CRAWL, F.monotonically_increasing_id().alias("_pos"))
    first = positions.groupBy(CRAWL).agg(F.min("_pos").alias("_first"))
    return [r[CRAWL] for r in first.orderBy("_first").collect()]


def lifecycle_incremental(spark: SparkSession, raw: DataFrame, lookups: Lookups, root: str,
                          settings: Settings = Settings(), order: list | None = None) -> DataFrame:
    """Fold every crawl of ``raw`` into the state under ``root``, one at a time
    (in arrival order unless ``order`` is given), then return the summary.

    Crawls that are not folded yet are staged and reduced to their partial aggregates
    together, in a work table partitioned by crawl day; each fold then only adds its
    crawl's rows of it to the state.
    """
    done = set(folded_crawls(spark, root))
    todo = [s for s in (order if order is not None else arrival_order(raw)) if s not in done]
    if todo:
        path = storage.fresh_dir(spark, "crawl-partials")
        new = observe(raw.where(F.col(CRAWL).isin([stamp_literal(s) for s in todo])), lookups, settings)
        _partials_by_crawl(new).withColumn("crawl_date", F.to_date(CRAWL)).write.partitionBy("crawl_date").parquet(path)
        partials = spark.read.parquet(path)
        version = committed_version(spark, root)
        for stamp in todo:
            crawl = partials.where((F.col("crawl_date") == F.lit(stamp.date())) & (F.col(CRAWL) == stamp_literal(stamp)))
            marker = spark.range(1).select(stamp_literal(stamp).alias(CRAWL))
            version = _commit_fold(spark, root, crawl.drop("crawl_date", CRAWL), marker, version)
    return current_summary(spark, root, settings)
