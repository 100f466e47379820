"""Where intermediate and published data lives, and how it is written.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can read them and they survive the
loss of any one machine.  Only a local session without that setting gets a
private temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import contextlib
import contextvars
import os
import tempfile
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch import schemas

# Partition columns of the crawl log: one folder per append, then one per crawl day.
APPEND_COLUMN = "append_id"
CRAWL_DATE_COLUMN = "crawl_date"
# A task that writes partitions sorts its rows in memory, and a megabyte of a compressed log is some 15 MB of rows there.
SORTED_SCAN = "24m"
# Rows that already lie together are written as they lie, if that gives files of so many rows on average.
MIN_FILE_ROWS = 5_000
# Folders of a published table's versions begin with this and sort by time.
VERSION = "version-"

# Work folders made inside the innermost `work_folders` block.
_made: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the running context (which honours ``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh temporary folder; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lotwatch-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"lotwatch-{name}-{uuid.uuid4().hex}")
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextlib.contextmanager
def work_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that jobs make inside this block when it ends.

    Store or collect the results inside the block: a DataFrame that still reads a work
    folder is of no use after it.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """One text that changes when a file under ``paths`` is added, removed or rewritten.

    Spark lists the files and sums up their names, sizes and times of change; none is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{count}:{total}"


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, counted anew each time because
    tables grow (the answer only steers join planning)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int, sized: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it (or ``sized``, the table it
    was projected from) has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a shuffle join
    (AQE may still pick a broadcast from runtime statistics).
    """
    return F.broadcast(df) if fits(sized if sized is not None else df, max_rows) else df


def small_table(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a derived table that is small by construction (one row per crawl,
    per day, ...), cutting its lineage with a reliable checkpoint, then broadcast it
    if its size is within ``max_rows``."""
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return bounded_broadcast(stored, max_rows)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the newest version of the Parquet table at ``path`` and return
    the stored table (its lineage cut).

    Each version has a folder of its own, so whoever still reads an earlier one can
    finish, and a failed write leaves the table as it was.  Old versions are kept until
    their owner deletes them.
    """
    version = os.path.join(path, f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if partition_by:
        # Few files for each partition, and more for large ones.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(version)
    else:
        df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely written version of the table at ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{VERSION}*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((str(f.getPath().getParent().toString()) for f in found or []), default=None)


def published_before(spark: SparkSession, path: str, other: str) -> bool:
    """Whether the table at ``path`` is missing or older than the one at ``other``."""
    mine, theirs = newest_version(spark, path), newest_version(spark, other)
    return theirs is not None and (mine is None or os.path.basename(mine) < os.path.basename(theirs))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_table` last published at ``path``."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table was published at {path}")
    return spark.read.parquet(version)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a table that replaces the previous
    one (S6)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        return write_table(df, os.path.join(root, name))
    raise ValueError(f"unknown kind {kind!r}")


def _log_schema() -> T.StructType:
    return T.StructType(
        schemas.RAW_SNAPSHOT.fields
        + [T.StructField(APPEND_COLUMN, T.StringType()), T.StructField(CRAWL_DATE_COLUMN, T.DateType())]
    )


@contextlib.contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Give each task of the file scans that start inside this block at most ``SORTED_SCAN`` to read."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, SORTED_SCAN)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def lies_together(df: DataFrame, column: str) -> bool:
    """Whether the partitions of ``df`` hold ``MIN_FILE_ROWS`` rows or more per value of ``column``, on average."""
    pieces = df.select(F.spark_partition_id().alias("_part"), column).groupBy("_part", column).count()
    return (pieces.agg(F.avg("count")).first()[0] or 0) >= MIN_FILE_ROWS


def _write_log(df: DataFrame, path: str, partition_by: list[str], **options: str) -> None:
    """Write raw records in folders by ``partition_by``, replacing what the options say.

    A log is mostly stored in the order of its crawls.  Then its rows, which are wide, stay
    where they are; only scattered ones are dealt out by the first column, for fewer files.
    """
    with short_scans(df.sparkSession):
        rows = df if lies_together(df, partition_by[0]) else df.hint("rebalance", partition_by[0])
        rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path)


def append_to_log(df: DataFrame, log_path: str, append_id: str | None = None) -> str:
    """Append raw records to the crawl log, creating it if needed.

    Nothing is deduplicated or updated.  Each append lands in its own folder
    ``append_id=<id>``; writing the same id again replaces that folder only, which
    makes a replayed append idempotent.  Inside it, rows are partitioned by crawl day
    so later reads can prune whole days.
    """
    append_id = append_id or uuid.uuid4().hex
    target = os.path.join(log_path, f"{APPEND_COLUMN}={append_id}")
    rows = df.select(*schemas.RAW_COLUMNS).withColumn(CRAWL_DATE_COLUMN, F.to_date("started_scrape_at"))
    _write_log(rows, target, [CRAWL_DATE_COLUMN])
    return append_id


def append_crawls(df: DataFrame, log_path: str, origin: str) -> None:
    """Append whole crawls to the log, each under an id made of ``origin`` and its stamp.

    A crawl that is delivered again replaces its own rows only, so running a job twice
    on the same or on a grown input doubles nothing.  Rows repeated within a crawl stay.
    """
    stamp = F.date_format("started_scrape_at", "yyyyMMdd-HHmmss-SSSSSS")
    rows = (df.select(*schemas.RAW_COLUMNS)
            .withColumn(APPEND_COLUMN, F.concat_ws("-", F.lit(origin), stamp))
            .withColumn(CRAWL_DATE_COLUMN, F.to_date("started_scrape_at")))
    _write_log(rows, log_path, [APPEND_COLUMN, CRAWL_DATE_COLUMN], partitionOverwriteMode="dynamic")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The crawl log as raw records (an empty frame if nothing was appended yet)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schemas.RAW_SNAPSHOT)
    return (spark.read.schema(_log_schema()).option("basePath", log_path)
            .parquet(log_path).select(*schemas.RAW_COLUMNS))


def read_append(spark: SparkSession, log_path: str, append_id: str) -> DataFrame:
    """The raw records of one append."""
    folder = os.path.join(log_path, f"{APPEND_COLUMN}={append_id}")
    return spark.read.schema(schemas.RAW_SNAPSHOT).parquet(folder).select(*schemas.RAW_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders pass unchanged; a single file
    becomes a glob matching exactly that file."""
    if not is_file(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


OUTPUT_DIR_CONF = "spark.lotwatch.outputDir"


def output_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the published tables derived from ``source_root``: the session's
    ``spark.lotwatch.outputDir`` if set, else a stable folder under the shared
    checkpoint folder, one per source (so a rerun replaces its tables)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    import hashlib

    key = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "lotwatch-tables", key)
