"""Scans of the stored tables, always with a declared schema (S1, S2 inputs)."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwatch import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Rows, repeats and values come back unchanged; Catalyst prunes columns and pushes
    filters into the scan, so callers select only what they need.
    """
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for a scan feeding CPU-heavy narrow work.

    A large log is split into far more partitions than cores and passes
    unchanged.  A table stored as one or two large row groups would otherwise run
    every narrow step that follows (parsing, lookups, map-side aggregation) on one
    or two cores, so it is spread round-robin; filters and column pruning still
    reach the scan below it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The crawl log with its 20 declared columns, unchanged."""
    return scan_table(spark, table_path(root, "ad_snapshots"), schemas.RAW_SNAPSHOT)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored crawled pages."""
    return scan_table(spark, table_path(root, "stored_pages"), schemas.STORED_PAGES)


@dataclasses.dataclass(frozen=True)
class Lookups:
    """The hand-kept lookup tables, each a small DataFrame."""

    color_map: DataFrame
    model_map: DataFrame
    region_map: DataFrame
    trim_map: DataFrame
    model_classes: DataFrame
    year_bands: DataFrame
    km_bands: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Lookups":
        """Read every lookup table stored as Parquet under ``root``."""
        return cls(**{
            name: scan_table(spark, table_path(root, name), schema)
            for name, schema in schemas.LOOKUP_SCHEMAS.items()
        })
