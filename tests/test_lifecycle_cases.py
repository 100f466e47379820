"""Listing lifecycle on a small hand-built history of seven crawls.

Listings: 1 seen in every crawl; 2 gone after crawl 2 (sold, price 100 and 101
rounds up); 3 seen only in crawl 3 (a gap of exactly 4 is not a sale); 4 seen
once, scraped after midnight (time to sell 0); 5 read twice identically in crawl
1 then back in crawl 7; 6 seen once (sold the same day).
"""

import datetime as dt

import pytest
from lotwatch.config import Settings
from lotwatch.operators import lifecycle, timeseries

D = dt.date
T = dt.datetime
BATCHES = [T(2023, 3, 1, 8), T(2023, 3, 1, 23), T(2023, 3, 2, 8), T(2023, 3, 2, 20),
           T(2023, 3, 3, 8), T(2023, 3, 3, 20), T(2023, 3, 4, 8)]
SETTINGS = Settings(as_of=D(2023, 3, 7))


def _row(ad_id, batch, price, published, scraped=None, region="PACA", url=None):
    b = BATCHES[batch - 1]
    return {
        "ad_id": ad_id, "url": url or f"u{ad_id}", "model": "PEUGEOT 3008", "trim": "MISSING",
        "trim_level": "MISSING", "price": price, "seller": "PRO", "registered_on": D(2020, 1, 1),
        "year": 2020, "km": 10000, "transmission": "Manuelle", "engine": "Essence", "hp": "130 ch",
        "color": "GREY", "efficiency": "", "co2": "", "site_rec": None, "region": region,
        "published_at": published, "scraped_at": scraped or b, "started_scrape_at": b,
    }


def history(variant=None):
    rows = [_row(1, b, 100, D(2023, 2, 28)) for b in range(1, 8)]
    rows += [_row(2, 1, 100, D(2023, 2, 28)), _row(2, 2, 101, D(2023, 2, 28))]
    rows += [_row(3, 3, 200, D(2023, 3, 2))]
    rows += [_row(4, 2, 300, D(2023, 3, 2), scraped=T(2023, 3, 2, 0, 30))]
    rows += [_row(5, 1, 100, D(2023, 3, 1)), _row(5, 1, 100, D(2023, 3, 1), scraped=T(2023, 3, 1, 9)),
             _row(5, 7, 400, D(2023, 3, 1))]
    rows += [_row(6, 1, 500, D(2023, 3, 1))]
    if variant == "newest_null_region":
        rows = [r if r["ad_id"] != 5 else {**r, "region": "PACA" if r["started_scrape_at"] == BATCHES[0] else None}
                for r in rows]
    if variant == "sentinel":
        rows[7] = {**rows[7], "published_at": D(2022, 12, 30)}
    return rows


EXPECTED = {
    1: (100, 7, "ONGOING", None, None),
    2: (101, 2, "SOLD", D(2023, 3, 1), 2),
    3: (200, 1, "ONGOING", None, None),
    4: (300, 1, "SOLD", D(2023, 3, 1), 0),
    5: (250, 2, "ONGOING", None, None),
    6: (500, 1, "SOLD", D(2023, 3, 1), 1),
}


def test_on_sale_equals_published_minus_sold(spark, sf0001):
    """A day's count equals cumulative starts minus cumulative sales, for listings
    whose start lies in the calendar and is not after their sale."""
    from lotwatch.plans.jobs import Context

    ctx = Context(spark, sf0001)
    s = ctx.settings
    iv = timeseries.on_sale_intervals(ctx.wide, s).select("_lo", "sold_at").collect()
    on_sale = {r["date"]: r["on_sale"] for r in timeseries.on_sale_per_day(spark, ctx.wide, s).collect()}
    for day in sorted(on_sale)[::7]:
        started = sum(1 for r in iv if r["_lo"] <= day)
        ended = sum(1 for r in iv if r["_lo"] <= day and r["sold_at"] is not None and r["sold_at"] <= day)
        assert on_sale[day] == started - ended
