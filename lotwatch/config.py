"""Tunable constants of the pipeline, gathered in one frozen settings object."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

# Spark configuration keys that override the defaults below at run time, so a
# scheduled job can move its reporting date without code changes.
AS_OF_CONF = "spark.lotwatch.asOf"
AS_OF_VARIABLE = "LOTWATCH_AS_OF"  # used where the session does not set the date
MIN_ROWS_CONF = "spark.lotwatch.minRows"
# Gate of crawls that are read from stored pages, where it differs from the general one.
PAGE_MIN_ROWS_CONF = "spark.lotwatch.pageMinRows"
PAGE_MIN_ROWS_VARIABLE = "LOTWATCH_PAGE_MIN_ROWS"
# Time from which the sale probability looks ahead, where it is not the end of the log.
SALE_CUTOFF_CONF = "spark.lotwatch.saleCutoff"
SALE_CUTOFF_VARIABLE = "LOTWATCH_SALE_CUTOFF"


@dataclasses.dataclass(frozen=True)
class Settings:
    """Business constants of the marketplace pipeline.

    The defaults are the values the analyses were designed with: a crawl needs more
    than 12,000 records to be trusted, prices and mileages are published 15% too
    high, a listing missed by more than four consecutive crawls counts as sold, and
    the calendar runs from 2022-12-30 to two days before the reporting date.
    """

    # A crawl is accepted only with strictly more records than this.
    min_rows: int = 12000
    # An age text of exactly this many days means "at least that old": the site
    # caps it, so the publication date becomes the sentinel below.
    age_cap_days: int = 60
    sentinel_date: dt.date = dt.date(2022, 12, 30)
    # Prices and mileages are divided by this factor (exact decimal arithmetic).
    deflate_factor: Decimal = Decimal("1.15")
    # Registration dates move back by this many days, model years by this many years.
    day_shift: int = 365
    year_shift: int = 1
    # A listing is sold when the newest crawl rank exceeds its last rank by more.
    max_gap: int = 4
    # Calendar: first day, and the lag behind the reporting date.
    calendar_start: dt.date = dt.date(2022, 12, 30)
    calendar_lag: int = 2
    # Inventory is tracked from this day; earlier publications are clamped to it.
    tracking_start: dt.date = dt.date(2023, 2, 27)
    # Daily reports start on this day.
    report_start: dt.date = dt.date(2023, 2, 28)
    # Reporting date: today, unless a rerun is to reproduce the tables of another day
    # (see AS_OF_CONF).
    as_of: dt.date = dataclasses.field(default_factory=dt.date.today)
    # Sightings from this time on are not used to tell which listings are gone (None: all are).
    sale_cutoff: dt.datetime | None = None
    # Marker removed from the horsepower text.
    power_marker: str = "(DIN) "
    # Label of unmapped colours, models and trims.
    missing_label: str = "MISSING"
    # Age band of years no band covers, and mileage band of mileages no band covers.
    oldest_recency: str = "> 10 years"
    top_km_bracket: str = "]150k,\t∞["
    # Strict staging fails the job on text that cannot be converted; lenient
    # staging turns such values into NULL (see validate_snapshots to find them).
    strict: bool = True
    # Largest dimension or lookup table (in rows) that is ever broadcast.
    broadcast_max_rows: int = 2_000_000

    def with_(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_session(cls, spark: SparkSession, **changes) -> "Settings":
        """Defaults, overridden by the session's lotwatch configuration keys."""
        base = cls()
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
        if as_of:
            base = base.with_(as_of=dt.date.fromisoformat(as_of))
        cutoff = spark.conf.get(SALE_CUTOFF_CONF, None) or os.environ.get(SALE_CUTOFF_VARIABLE)
        if cutoff:
            base = base.with_(sale_cutoff=dt.datetime.fromisoformat(cutoff))
        min_rows = spark.conf.get(MIN_ROWS_CONF, None)
        if min_rows:
            base = base.with_(min_rows=int(min_rows))
        return base.with_(**changes)

    @classmethod
    def for_pages(cls, spark: SparkSession) -> "Settings":
        """Settings of the crawl cycle, whose gate can be set on its own."""
        min_rows = spark.conf.get(PAGE_MIN_ROWS_CONF, None) or os.environ.get(PAGE_MIN_ROWS_VARIABLE)
        return cls.from_session(spark, **({"min_rows": int(min_rows)} if min_rows else {}))

    @property
    def calendar_end(self) -> dt.date:
        """Last calendar day."""
        return self.as_of - dt.timedelta(days=self.calendar_lag)
