"""Physical-plan checks: the properties the jobs rely on to scale.

- Python runs only in page extraction; everything else stays in the JVM.
- The inventory never plans a nested-loop (days x listings) join.
- No job moves all observations or all listings into one partition.
- Filters and column pruning reach the Parquet scan.
"""

import shutil

import pyarrow.parquet as pq
import pytest

from lotwatch import schemas
from lotwatch.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PY_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["listing_summary", "daily_flow", "on_sale_per_day", "metric_sold_price",
                                  "crawl_health", "repeated_sightings", "unmapped_lookup_values",
                                  "inventory_by_region_week", "attribute_changes_per_crawl"])
def test_no_python_outside_extraction(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in p for node in PY_NODES), p


def test_extraction_uses_arrow_batches(spark, sf0001):
    p = plan(jobs.extract_detail_fields(spark, sf0001))
    assert "ArrowEvalPython" in p


def test_inventory_has_no_nested_loop(spark, sf0001):
    from lotwatch.operators import timeseries

    ctx = jobs.Context(spark, sf0001)
    p = plan(timeseries.daily_inventory(spark, ctx.wide, ctx.settings))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_no_single_partition_exchange_of_observations(spark, sf0001):
    """Listing-grain work never funnels through one partition.  The only global
    step is the newest crawl rank, a scalar subquery over the small crawl table
    (its plan lines start with ':')."""
    ctx = jobs.Context(spark, sf0001)
    for df in [ctx.summary, jobs.repeated_sightings(spark, sf0001), jobs.price_changes(spark, sf0001)]:
        lines = [ln for ln in plan(df).splitlines() if "SinglePartition" in ln]
        assert all(ln.lstrip().startswith(":") for ln in lines), lines


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    from pyspark.sql import functions as F

    from lotwatch.sources import tables

    raw = tables.scan_snapshots(spark, sf0001)
    df = raw.where(F.col("seller") == "PRO").select("ad_id", "price")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(seller), EqualTo(seller,PRO)]" in p
    assert "ReadSchema: struct<ad_id:string,price:string,seller:string>" in p


def test_reports_read_the_stored_listings_until_an_input_changes(spark, sf0001, tmp_path, monkeypatch):
    from lotwatch.operators import lifecycle
    from lotwatch.sources import tables

    for name in ("ad_snapshots", *schemas.LOOKUP_SCHEMAS):
        shutil.copyfile(tables.table_path(sf0001, name), tables.table_path(tmp_path, name))
    root, built = str(tmp_path), []
    build = lifecycle.listing_lifecycle
    monkeypatch.setattr(lifecycle, "listing_lifecycle", lambda *given: built.append(1) or build(*given))
    sales = jobs.sales_by_model(spark, root).collect()
    assert len(sales) and sorted(jobs.sales_by_model(spark, root).collect()) == sorted(sales) and len(built) == 1
    settings = jobs.Context(spark, root).settings
    assert jobs.Context(spark, root, settings.with_(max_gap=1)).wide.count() and len(built) == 2
    # Without its classes, no listing is of a known class.
    path = tables.table_path(root, "model_classes")
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert jobs.sales_by_model(spark, root).count() == 0 and len(built) == 3


def exchanged_keys(df) -> list[str]:
    return [ln for ln in plan(df).splitlines() if "Exchange hashpartitioning" in ln]


def test_repeated_sightings_shuffle_no_texts(spark, sf0001):
    keys = exchanged_keys(jobs.repeated_sightings(spark, sf0001))
    assert keys and not any("url" in ln for ln in keys), keys


def test_sightings_are_deduplicated_without_their_texts(spark, sf0001):
    from lotwatch.operators import lifecycle

    keys = exchanged_keys(lifecycle.dedup_observations(jobs.Context(spark, sf0001).staged))
    assert keys and not any("url" in ln for ln in keys), keys


def test_folds_deduplicate_without_texts(spark, sf0001):
    from lotwatch.plans import incremental

    ctx = jobs.Context(spark, sf0001)
    keys = exchanged_keys(incremental._partials(incremental.observe(ctx.raw, ctx.lookups, ctx.settings)))
    assert keys and not any("url" in ln and "price" in ln for ln in keys), keys


def test_crawls_reduced_together_move_once(spark, sf0001):
    from lotwatch.plans import incremental

    ctx = jobs.Context(spark, sf0001)
    seen = incremental.observe(ctx.raw, ctx.lookups, ctx.settings)
    split = incremental._partials_by_crawl(seen)
    assert plan(split).count("Exchange hash") == 1
    together = incremental._merge(incremental._partials(seen))
    assert sorted(map(str, incremental._merge(split).collect())) == sorted(map(str, together.collect()))
