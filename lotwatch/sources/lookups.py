"""Hand-kept lookup files: headed CSV with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch import schemas

# Quoting as spreadsheet tools write it: '"' quotes, an inner quote is doubled.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "false",
}


def load_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed lookup CSV with its declared schema.  Quoted commas, doubled
    quotes, backslashes, surrounding spaces and the text ``NA`` are kept as
    written; only an empty unquoted field is NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def load_lookup_with_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The lookup with ``line``, each row's 1-based position in the file.  Lookups
    are small by nature; the position comes from the scan order of the file."""
    df = load_lookup(spark, path, schema).withColumn("_pos", F.monotonically_increasing_id())
    return df.withColumn("line", F.row_number().over(Window.orderBy("_pos")).cast("int")).drop("_pos")


def lookup_rows(name: str, df: DataFrame) -> DataFrame:
    """A lookup as generic text rows: (lookup, line, c1..c4), NULL past its last
    column."""
    cols = [c for c in df.columns if c != "line"]
    values = [F.col(c).cast("string") for c in cols] + [F.lit(None).cast("string")] * (4 - len(cols))
    return df.select(F.lit(name).alias("lookup"), "line", *[v.alias(f"c{i + 1}") for i, v in enumerate(values)])


def load_lookups(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every lookup file of ``paths`` (name -> CSV path), as generic text rows."""
    out = None
    for name, path in paths.items():
        rows = lookup_rows(name, load_lookup_with_lines(spark, path, schemas.LOOKUP_SCHEMAS[name]))
        out = rows if out is None else out.unionByName(rows)
    return out
