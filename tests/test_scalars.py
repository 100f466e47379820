"""Boundary cases of the parsing, lookup and calendar functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.functions import calendar as cal
from lotwatch.functions import parsing
from lotwatch.operators import lifecycle, quality


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("-12,50 €", 1250), (None, None), ("26 990 €", 26990), ("69 575", 69575)])
def test_grouped_int(spark, text, expected):
    assert one(spark, parsing.parse_grouped_int(F.col("v")), text) == expected


@pytest.mark.parametrize("text", ["69 575 km", "", "é12"])
def test_grouped_int_fails_on_bad_text(spark, text):
    with pytest.raises(Exception):
        one(spark, parsing.parse_grouped_int(F.col("v")), text)
    assert one(spark, parsing.parse_grouped_int(F.col("v"), strict=False), text) is None


def test_day_first_dates(spark):
    assert one(spark, parsing.parse_day_first_date(F.col("v")), "1/4/2019") == dt.date(2019, 4, 1)
    assert one(spark, parsing.parse_day_first_date(F.col("v")), "10/04/2019") == dt.date(2019, 4, 10)
    with pytest.raises(Exception):
        one(spark, parsing.parse_day_first_date(F.col("v")), "31/02/2019")


@pytest.mark.parametrize("text,expected", [
    (None, dt.date(2023, 3, 10)), (" il y a 59 jours", dt.date(2023, 1, 10)),
    (" il y a 60 jours", dt.date(2022, 12, 30)), (" il y a 61 jours", dt.date(2023, 1, 8)),
    (" il y a 5 heures", dt.date(2023, 3, 5))])
def test_relative_dates(spark, text, expected):
    s = Settings()
    expr = parsing.resolve_relative_date(F.col("v"), F.lit(dt.datetime(2023, 3, 10, 9)),
                                         s.age_cap_days, s.sentinel_date)
    assert one(spark, expr, text) == expected


def test_relative_date_without_digits_fails(spark):
    s = Settings()
    expr = parsing.resolve_relative_date(F.col("v"), F.lit(dt.datetime(2023, 3, 10)), s.age_cap_days, s.sentinel_date)
    with pytest.raises(Exception):
        one(spark, expr, "hier")


@pytest.mark.parametrize("value,expected", [(100, 87), (115, 100), (101, 88), (None, None)])
def test_deflate(spark, value, expected):
    assert one(spark, parsing.deflate(F.col("v"), Decimal("1.15")), value, "v int") == expected


def test_shift_age(spark):
    assert one(spark, parsing.shift_date(F.col("v"), 365), dt.date(2020, 4, 10), "v date") == dt.date(2019, 4, 11)
    assert one(spark, parsing.shift_year(F.col("v"), 1), 2020, "v int") == 2019


def test_listing_id_is_first_digit_run(spark):
    assert one(spark, parsing.extract_listing_id(F.col("v")), "https://h9.example/a-123-b-456") == "9"
    assert one(spark, parsing.extract_listing_id(F.col("v")), "https://example/none") is None


def test_recency_and_km_bands(spark):
    years = spark.createDataFrame([(2021, "< 2 years"), (2020, "< 5 years")], "year int, recency string")
    bands = spark.createDataFrame([(-1, 1000, "[0, 1k]"), (1000, 20000, "]1k, 20k]"), (100000, 150000, "]100k, 150k]")],
                                  "km_lower_range int, km_upper_range int, km_bracket string")
    df = spark.createDataFrame([(2021, 0), (2020, 1000), (2010, 1001), (2024, 150000), (None, 150001), (None, None)],
                               "year int, km int")
    out = lifecycle.attach_km_bracket(lifecycle.attach_recency(df, years), bands).collect()
    got = [(r["year"], r["km"], r["recency"], r["km_bracket"]) for r in out]
    top = "]150k,\t∞["
    assert sorted(got, key=str) == sorted([
        (2021, 0, "< 2 years", "[0, 1k]"), (2020, 1000, "< 5 years", "[0, 1k]"),
        (2010, 1001, "> 10 years", "]1k, 20k]"), (2024, 150000, "> 10 years", "]100k, 150k]"),
        (None, 150001, "> 10 years", top), (None, None, "> 10 years", top)], key=str)


def test_calendar_fields_of_new_year(spark):
    d = F.col("v")
    row = spark.createDataFrame([(dt.date(2023, 1, 1),)], "v date").select(
        *cal.calendar_parts(d), *cal.calendar_labels(d), *cal.calendar_bounds(d),
        *cal.calendar_flags(d, dt.date(2023, 6, 2))).first()
    assert row["epoch"] == 1672531200 and row["day_suffix"] == "1st" and row["day_name"] == "Sunday"
    assert row["day_of_week"] == 7 and row["week_year_iso"] == "2022-W52"
    assert row["first_day_of_week"] == dt.date(2022, 12, 26)
    assert row["last_day_of_quarter"] == dt.date(2023, 3, 31) and row["weekend_indr"] is True


@pytest.mark.parametrize("n,suffix", [(2, "2nd"), (3, "3rd"), (11, "11th"), (12, "12th"), (13, "13th"),
                                      (21, "21st"), (22, "22nd"), (23, "23rd"), (31, "31st")])
def test_day_suffix(spark, n, suffix):
    assert one(spark, cal.day_suffix(F.col("v")), dt.date(2023, 1, n), "v date") == suffix


def test_gate_boundary(spark):
    stamp = dt.datetime(2023, 3, 1, 8)
    rows = spark.range(12001).select(F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("started_scrape_at"),
                                     F.col("id").cast("string").alias("ad_id"))
    assert quality.gate_batches(rows, 12000).first()["accepted"] is True
    assert quality.gate_batches(rows.limit(12000), 12000).first()["accepted"] is False
    assert quality.accepted_rows(rows.limit(12000), 12000).count() == 0
    assert quality.accepted_rows(rows, 12000).count() == 12001
