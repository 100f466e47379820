"""Hand-worked cases of the market views."""

import datetime as dt
import math

import pytest

from lotwatch.config import Settings
from lotwatch.operators import market

D = dt.date
SEEN = dt.datetime(2023, 3, 10, 9)


@pytest.fixture(scope="module")
def wide(spark):
    rows = [
        ("A", "SUV", "North", "SOLD", 2018, 8000, D(2023, 3, 1), D(2023, 3, 4), 3),
        ("A", "SUV", "North", "SOLD", 2019, 10000, D(2023, 3, 6), D(2023, 3, 8), 2),
        ("A", "SUV", None, "ON SALE", 2020, 9000, D(2023, 3, 9), None, None),
        ("A", "SUV", "North", "SOLD", 2020, 0, D(2022, 12, 30), D(2023, 2, 28), 60),
        ("B", "SEDAN", "North", "SOLD", 2020, 5000, D(2023, 3, 6), D(2023, 3, 7), 1),
    ]
    return spark.createDataFrame(
        [(*r, SEEN) for r in rows], "model string, class string, region string, status string, year int, price int, "
        "published_at date, sold_at date, time_to_sell int, last_scraped_at timestamp_ntz")


def test_region_share(wide):
    rows = {(r.week_start, r.region, r["class"]): r for r in market.region_share_per_week(wide, Settings(as_of=D(2023, 3, 12))).collect()}
    assert {k: r.on_sale_days for k, r in rows.items()} == {
        (D(2023, 2, 27), "North", "SUV"): 4, (D(2023, 3, 6), "North", "SUV"): 2, (D(2023, 3, 6), None, "SUV"): 2,
        (D(2023, 3, 6), "North", "SEDAN"): 1}
    row = rows[D(2023, 3, 6), None, "SUV"]
    assert (row.share, row.class_share) == (pytest.approx(0.4), 0.5)


def test_value_kept(wide):
    rows = {r.model: r for r in market.value_kept_by_model(wide).collect()}
    assert (rows["A"].sold, rows["A"].avg_price) == (2, 9000) and math.isclose(rows["A"].value_kept, 0.8)
    assert rows["B"].value_kept is None


def test_time_to_sell_curve(wide):
    rows = sorted(tuple(r) for r in market.time_to_sell_curve(wide).collect())
    assert rows == [("A", 2, 3, 1, pytest.approx(2 / 3)), ("A", 3, 1, 1, 0.0), ("B", 1, 1, 1, 0.0)]


def test_on_sale_price_check(spark):
    # Two comparable sales, one without price, one of another age; an offer without comparables.
    rows = [(1, "A", "new", "SOLD", 8000), (2, "A", "new", "SOLD", 12000), (3, "A", "new", "SOLD", None),
            (4, "A", "old", "SOLD", 0), (5, "A", "new", "ONGOING", 9000), (6, "A", "old", "ONGOING", 9000),
            (7, "B", "new", "ONGOING", 9000), (8, "A", "new", "ONGOING", None)]
    wide = spark.createDataFrame([(*r, "u", "fair", "low") for r in rows], "ad_id long, model string, recency string, "
                                 "status string, price int, url string, site_rec string, km_bracket string")
    got = {r.ad_id: (r.comparables, r.sold_price, r.price_ratio) for r in market.on_sale_price_check(wide).collect()}
    assert got == {5: (2, 10000.0, 0.9), 6: (1, 0.0, None), 7: (0, None, None), 8: (2, 10000.0, None)}
