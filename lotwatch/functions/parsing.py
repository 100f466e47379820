"""Scalar parsing of raw crawl text into typed values.

Every function returns a Column built from Spark built-ins, so it runs inside
whole-stage code generation.  Strict variants fail the job on text that cannot be
converted (Spark's ANSI casts); lenient variants return NULL instead.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not a Unicode letter, a decimal digit or an underscore.  The
# crawled numbers hold U+202F and U+00A0 group separators and a currency sign.
NON_WORD = r"[^\p{L}\p{Nd}_]+"
# Day/month/year with one or two digits for day and month.
DAY_FIRST_DATE = "d/M/yyyy"


def _cast(c: Column, to: str, strict: bool) -> Column:
    return c.cast(to) if strict else c.try_cast(to)


def cast_listing_id(c: Column, strict: bool = True) -> Column:
    """Listing id text to bigint."""
    return _cast(c, "bigint", strict)


def cast_int(c: Column, strict: bool = True) -> Column:
    """Integer text such as a model year to int."""
    return _cast(c, "int", strict)


def parse_grouped_int(c: Column, strict: bool = True) -> Column:
    """Grouped number text such as ``26 990 €`` to int.

    Deletes every character that is not a letter, digit or underscore, then casts:
    letters survive and fail the cast, signs and decimal commas vanish.
    """
    return _cast(F.regexp_replace(c, NON_WORD, ""), "int", strict)


def parse_day_first_date(c: Column, strict: bool = True) -> Column:
    """Day/month/year text to a date."""
    return F.to_date(c, DAY_FIRST_DATE) if strict else F.try_to_date(c, DAY_FIRST_DATE)


def strip_marker(c: Column, marker: str) -> Column:
    """Remove every occurrence of a literal marker; the result stays text."""
    return F.replace(c, F.lit(marker), F.lit(""))


def age_digits(c: Column, strict: bool = True) -> Column:
    """All ASCII digits of an age text joined into one number (unit word ignored)."""
    return _cast(F.regexp_replace(c, r"\D+", ""), "int", strict)


def resolve_relative_date(
    age_text: Column,
    scraped_at: Column,
    cap_days: int,
    sentinel: dt.date,
    strict: bool = True,
) -> Column:
    """Publication date from an age text such as `` il y a 26 jours`` (P5).

    NULL text gives the scrape date; an age of exactly ``cap_days`` gives the
    sentinel date (the site's "older than" cap); otherwise the scrape date minus
    the age in days.
    """
    n = age_digits(age_text, strict)
    scraped_day = F.to_date(scraped_at)
    return (F.when(age_text.isNull(), scraped_day)
             .when(n == F.lit(cap_days), F.lit(sentinel))
             .otherwise(F.date_sub(scraped_day, n)))


def deflate(c: Column, factor: Decimal) -> Column:
    """Undo an assumed inflation: exact decimal division, rounded half away from
    zero, back to int (P6)."""
    return F.round(c / F.lit(factor)).cast("int")


def shift_date(c: Column, days: int) -> Column:
    """Move a date back by a fixed number of days, not calendar years."""
    return F.date_sub(c, days)


def shift_year(c: Column, years: int) -> Column:
    """Move a model year back."""
    return c - F.lit(years)


def extract_listing_id(url: Column) -> Column:
    """First run of ASCII digits anywhere in a URL, NULL when it has none."""
    return F.regexp_substr(url, F.lit("[0-9]+"))
