"""The calendar dimension (C1-C5): one row per day, 29 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.functions import calendar as cal

CALENDAR_COLUMNS = [
    "date", "epoch", "day_suffix", "day_name", "day_of_week", "day_of_month", "day_of_quarter",
    "day_of_year", "week_of_month", "week_of_year", "week_year_iso", "month_actual", "month_name",
    "month_name_abbreviated", "quarter_actual", "quarter_name", "year_actual", "first_day_of_week",
    "last_day_of_week", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
    "last_day_of_quarter", "first_day_of_year", "last_day_of_year", "mmyyyy", "mmddyyyy",
    "weekend_indr", "is_next_month",
]


def date_spine(spark: SparkSession, settings: Settings = Settings()) -> DataFrame:
    """Days from the calendar start to ``calendar_lag`` days before ``as_of``."""
    days = (settings.as_of - settings.calendar_start).days - settings.calendar_lag + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(settings.calendar_start), F.col("id").cast("int")).alias("date"))


def date_dimension(spark: SparkSession, settings: Settings = Settings()) -> DataFrame:
    """The full calendar table, in date order."""
    d = F.col("date")
    out = date_spine(spark, settings).select(
        "date", *cal.calendar_parts(d), *cal.calendar_labels(d), *cal.calendar_bounds(d),
        *cal.calendar_flags(d, settings.as_of))
    return out.select(*CALENDAR_COLUMNS).orderBy("date")


def reporting_days(spark: SparkSession, settings: Settings, start=None) -> DataFrame:
    """Calendar dates usable by the daily tables: not in a month after as_of, and on
    or after ``start`` when given."""
    days = date_spine(spark, settings)
    next_month = F.add_months(F.trunc(F.lit(settings.as_of), "month"), 1)
    days = days.where(F.col("date") < next_month)
    if start is not None:
        days = days.where(F.col("date") >= F.lit(start))
    return days
