"""Scans, seed URLs and the streaming monitors equal their SQL statements."""

import pytest

from lotwatch.plans import jobs
from lotwatch.sources import seeds
from lotwatch.streaming import monitors
from tests.compare import assert_same

CASES = [
    ("scan_snapshots", "SELECT * FROM ad_snapshots"),
    ("load_seed_urls", seeds.LOAD_SEED_URLS_SQL),
    ("crawl_row_counts_stream", monitors.CRAWL_ROW_COUNTS_SQL),
    ("stream_listing_last_seen", monitors.LISTING_LAST_SEEN_SQL),
]

@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)

@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)

def test_seed_list_must_be_strings(spark):

    bad = spark.createDataFrame([(1, "[1, 2]")], "list_id bigint, body string")
    with pytest.raises(Exception):
        seeds.load_seed_urls(bad).collect()


def test_seed_file_reader(spark, tmp_path):
    # Made-up search URLs for the test.
    (tmp_path / "a.json").write_text('["https://cars.example/list?s=1", "https://cars.example/list?s=\\u00e9 "]')
    (tmp_path / "b.json").write_text('[]')
    rows = sorted(tuple(r) for r in seeds.read_seed_file(spark, str(tmp_path)).collect())
    assert rows == [(1, 1, "https://cars.example/list?s=1"), (1, 2, "https://cars.example/list?s=é ")]
