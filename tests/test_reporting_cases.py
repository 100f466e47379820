"""Hand-worked cases of typing, calendar, flow and inventory."""

import datetime as dt

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import calendar, lifecycle, quality, timeseries

D = dt.date


def _wide(spark, rows):
    """Listings of (ad_id, published_at, sold_at, class), all else equal."""
    names = ["model", "color", "engine", "hp", "region", "transmission", "recency", "km_bracket"]
    return spark.createDataFrame(
        [(i, p, s, c, "SOLD" if s else "ON SALE", 1000, 10, *["x"] * len(names)) for i, p, s, c in rows],
        "ad_id long, published_at date, sold_at date, class string, status string, price int, km int, "
        + ", ".join(f"{n} string" for n in names))


def test_calendar_reaches_the_reporting_date(spark):
    days = [r.date for r in calendar.date_spine(spark, Settings(as_of=D(2027, 1, 9))).collect()]
    assert (min(days), max(days), len(days)) == (D(2022, 12, 30), D(2027, 1, 7), 1470)
    assert Settings().as_of == dt.date.today()


def test_flow_counts_events_and_keeps_empty_days(spark):
    wide = _wide(spark, [(1, D(2023, 3, 1), D(2023, 3, 3), "SUV"), (2, D(2023, 3, 1), None, "SUV"), (3, D(2027, 1, 5), None, "SUV")])
    flow = timeseries.daily_flow(spark, wide, Settings(as_of=D(2027, 1, 9))).collect()
    seen = sorted((r.date, r.status, r.count_published, r.count_sold) for r in flow if r["class"])
    assert seen == [(D(2023, 3, 1), "ON SALE", 1, 0), (D(2023, 3, 1), "SOLD", 1, 0), (D(2023, 3, 3), "SOLD", 0, 1), (D(2027, 1, 5), "ON SALE", 1, 0)]
    empty = [r for r in flow if r["class"] is None]
    assert len(empty) == 1470 - 3 and {(r.count_published, r.count_sold) for r in empty} == {(0, 0)}


def test_inventory_leaves_out_listings_without_a_date(spark):
    wide = _wide(spark, [(1, D(2023, 2, 1), D(2023, 3, 1), "SUV"), (2, None, None, "SUV"), (3, D(2023, 3, 2), None, "SUV")])
    days = timeseries.expand_active_days(wide, Settings(as_of=D(2023, 3, 5))).collect()
    assert sorted((r.ad_id, r.date) for r in days) == [(1, D(2023, 2, 27)), (1, D(2023, 2, 28)), (3, D(2023, 3, 2)), (3, D(2023, 3, 3))]


def test_any_number_of_mileage_bands(spark):
    bands = spark.range(12_000).selectExpr("int(id * 10) km_lower_range", "int(id * 10 + 10) km_upper_range", "string(id) km_bracket")
    cars = spark.createDataFrame([(10,), (119_995,), (None,)], "km int")
    found = {r.km: r.km_bracket for r in lifecycle.attach_km_bracket(cars, bands).collect()}
    assert found[10] == "0" and found[119_995] == "11999" and found[None] == Settings().top_km_bracket


def test_an_id_with_a_line_break_is_invalid(spark):
    raw = {f.name: None for f in schemas.RAW_SNAPSHOT.fields} | {"ad_id": "12\n"}
    found = quality.validate_snapshots(spark.createDataFrame([raw], schemas.RAW_SNAPSHOT)).collect()
    assert any("ad_id" in [str(v) for v in r] for r in found)
