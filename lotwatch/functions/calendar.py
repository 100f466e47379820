"""Calendar fields of a date column (C2-C5), all Spark built-ins.

Weeks run Monday to Sunday and follow ISO-8601 numbering; names are English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names of the quarters, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def iso_day_of_week(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + F.lit(1)).cast("int")


def day_suffix(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 22nd."""
    n = F.dayofmonth(d)
    suffix = (F.when((n % 100).between(11, 13), F.lit("th"))
               .when(n % 10 == 1, F.lit("st"))
               .when(n % 10 == 2, F.lit("nd"))
               .when(n % 10 == 3, F.lit("rd"))
               .otherwise(F.lit("th")))
    return F.concat(n.cast("string"), suffix)


def calendar_parts(d: Column) -> list[Column]:
    """The ten numeric fields."""
    return [
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        iso_day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, F.trunc(d, "quarter")) + F.lit(1)).cast("int").alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_actual"),
        F.quarter(d).alias("quarter_actual"),
        F.year(d).alias("year_actual"),
    ]


def week_year_iso(d: Column) -> Column:
    """ISO year and week, such as ``2022-W52`` for 2023-01-01."""
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def quarter_name(d: Column) -> Column:
    q = F.quarter(d)
    expr = F.when(q == 1, F.lit(QUARTER_NAMES[0]))
    for i, name in enumerate(QUARTER_NAMES[1:], start=2):
        expr = expr.when(q == i, F.lit(name))
    return expr


def calendar_labels(d: Column) -> list[Column]:
    """The eight text fields."""
    return [
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        week_year_iso(d).alias("week_year_iso"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        quarter_name(d).alias("quarter_name"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
    ]


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def calendar_bounds(d: Column) -> list[Column]:
    """First and last days of the week, month, quarter and year (C4)."""
    q = F.trunc(d, "quarter")
    return [
        week_start(d).alias("first_day_of_week"),
        F.date_add(week_start(d), 6).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
    ]


def calendar_flags(d: Column, as_of: dt.date) -> list[Column]:
    """Weekend flag, and whether the date lies in a month after as_of's."""
    next_month = F.add_months(F.trunc(F.lit(as_of), "month"), 1)
    return [
        (F.weekday(d) >= 5).alias("weekend_indr"),
        (d >= next_month).alias("is_next_month"),
    ]
