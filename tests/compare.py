"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import functools
import glob
import math
import os
import re
import tempfile
from collections import Counter

import duckdb

from lotwatch.plans import jobs

TABLES = [
    "ad_snapshots", "stored_pages", "color_map", "model_map", "region_map", "trim_map",
    "model_classes", "year_bands", "km_bands", "search_roots",
]


# Tables that other results build on, stored once per folder.
DERIVED = {"typed": jobs.cast_snapshots, "flow": jobs.daily_flow, "inventory": jobs.daily_inventory, "calendar": jobs.date_dimension,
           "lifecycle": jobs.listing_lifecycle}


@functools.cache
def derived_table(spark, root: str, name: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="lotwatch-derived-"), name)
    DERIVED[name](spark, root).write.parquet(path)
    return path


def duckdb_rows(spark, root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in DERIVED:
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{derived_table(spark, root, name)}/*.parquet')")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df, root: str, sql: str, digits: int = 6) -> None:
    """The Spark frame and the DuckDB statement return the same multiset of rows
    with the same column names."""
    cols, expected = duckdb_rows(df.sparkSession, root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
