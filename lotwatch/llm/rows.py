"""Helpers that let an operator add columns to rows whose other columns it knows nothing of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.sources import storage

# Name under which an operator keeps the whole input row while it works beside it.
ROW = "input_row"


def carry(df: DataFrame, names: list[str] | None = None, **columns) -> DataFrame:
    """The input row (or its columns ``names``) as one struct, and beside it the named
    expressions to work on.

    Because every input column sits inside the struct, no name can clash.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in names or df.columns]).alias(ROW),
                     *[value.alias(name) for name, value in columns.items()])


def fields(ddl: str) -> list[T.StructField]:
    return T.StructType.fromDDL(ddl).fields


def with_fields(carried: DataFrame, ddl: str) -> T.StructType:
    """Schema of the carried row followed by more fields."""
    return T.StructType([carried.schema[ROW], *fields(ddl)])


def restore(df: DataFrame, *extra, **replaced) -> DataFrame:
    """The columns of the carried row, some of them replaced, then ``extra``."""
    names = df.schema[ROW].dataType.names
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(f"{ROW}.`{c}`").alias(c) for c in names],
                     *extra)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = storage.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
