"""Price index, prices in force, unbeaten offers, breaks and lookup suggestions against plain versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from lotwatch.operators import breaks, offers, prices, suggestions
from lotwatch.plans import jobs
from lotwatch.config import Settings
from lotwatch.sources import tables

WIDE = "ad_id long, url string, status string, model string, price int, km int, year int, sold_at date"


def test_price_index_recovers_a_planted_trend(spark):
    """Prices rise by 2% a month while ever cheaper cars sell; one month has no car to compare."""
    rng, rows = random.Random(1), []
    for i in range(900):
        month, year, km = rng.randrange(6), rng.randint(2012, 2022), rng.randint(0, 150_000)
        model = rng.choices(["A", "B", "C"], [6 - month, month, 1])[0]
        price = {"A": 30_000, "B": 9_000, "C": 15_000}[model] * 1.02 ** month * 0.9 ** (2022 - year) * 0.95 ** (km / 10_000)
        rows.append((i, "u", "SOLD", model, round(price), km, year, dt.date(2023, 1 + month, rng.randint(1, 28))))
    rows += [(1000 + i, "u", "SOLD", "alone", 5000 + i, 10 * i, 2020, dt.date(2023, 8, 1)) for i in range(3)]
    rows += [(2000, "u", "SOLD", "A", 0, 5, 2020, dt.date(2022, 1, 1)), (2001, "u", "ONGOING", "A", 10, 5, 2020, None), (2002, "u", "SOLD", "A", 10, None, 2020, dt.date(2023, 1, 1))]
    index = {r.month: r for r in prices.constant_quality_price_index(spark.createDataFrame(rows, WIDE)).collect()}
    assert [index[dt.date(2023, m, 1)].price_index for m in range(1, 7)] == pytest.approx([1.02 ** m for m in range(6)], rel=1e-3)
    assert index[dt.date(2023, 8, 1)].price_index is None and index[dt.date(2023, 8, 1)].sold == 3 and len(index) == 7
    assert prices.constant_quality_price_index(spark.createDataFrame([], WIDE)).count() == 0


def test_price_index_equals_plain_least_squares(spark, sf001):
    wide = jobs.Context(spark, sf001, Settings(as_of=dt.date(2023, 6, 2))).wide
    cars = wide.where("status = 'SOLD' AND price > 0 AND year IS NOT NULL AND km IS NOT NULL").toPandas()
    months = sorted({d.replace(day=1) for d in cars["sold_at"]})
    columns = [cars["model"] == m for m in cars["model"].unique()] + [cars["year"] - 2018, cars["km"] / 1e5]
    columns += [[d.replace(day=1) == m for d in cars["sold_at"]] for m in months[1:]]
    found = np.linalg.lstsq(np.array(columns, float).T, np.log(cars["price"].to_numpy(float)), rcond=None)[0]
    index = {r.month: r.price_index for r in prices.constant_quality_price_index(wide).collect()}
    assert [index[m] for m in months] == pytest.approx([1.0, *np.exp(found[len(found) - len(months) + 1:])], rel=1e-6)


def test_price_in_force_equals_a_scan_of_sightings(spark, odd):
    raw = tables.scan_snapshots(spark, odd)
    history = prices.price_history(raw)
    moments = spark.createDataFrame([(r.ad_id, dt.datetime(2023, 3, 20) + dt.timedelta(days=7 * k)) for r in history.select("ad_id").distinct().collect()
                                     for k in range(8)] + [(-1, dt.datetime(2023, 4, 1))], "ad_id long, at timestamp_ntz")
    seen = {}
    for r in raw.where("price IS NOT NULL AND started_scrape_at IS NOT NULL").select("ad_id", "started_scrape_at", "price").collect():
        price = int("".join(c for c in r.price if c.isdigit()))
        crawls = seen.setdefault(int(r.ad_id), {})
        crawls[r.started_scrape_at] = min(price, crawls.get(r.started_scrape_at, price))
    found = prices.price_at(history, moments).collect()
    assert len(found) == moments.count()
    for r in found:
        before = [t for t in seen.get(r.ad_id, {}) if t <= r.at]
        assert r.price == (seen[r.ad_id][max(before)] if before else None)


def test_unbeaten_offers_equal_the_definition(spark):
    rng = random.Random(2)
    rows = [(i, "u", "ONGOING", rng.choice("AB"), rng.randint(1, 9), rng.randint(1, 9), rng.randint(2015, 2020), None) for i in range(300)]
    rows += [(500, "u", "SOLD", "A", 0, 0, 2030, None), (501, "u", "ONGOING", "A", None, 0, 2030, None), (502, "u", "ONGOING", "C", 9, 9, 2000, None)]
    usable = [r for r in rows if r[2] == "ONGOING" and None not in r[3:7]]
    beats = lambda b, o: b[3] == o[3] and b[4] <= o[4] and b[5] <= o[5] and b[6] >= o[6] and b[4:7] != o[4:7]
    want = {o[0] for o in usable if not any(beats(b, o) for b in usable)}
    found = [r.ad_id for r in offers.unbeaten_offers(spark.createDataFrame(rows, WIDE)).collect()]
    assert set(found) == want and len(found) == len(want)


def _all_cuts(n, shortest):
    for number in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), number):
            if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, n))):
                yield cuts


def test_cuts_equal_a_search_of_all():
    rng = np.random.default_rng(3)
    for n in (5, 6, 11, 15):
        for _ in range(15):
            counts = rng.poisson(3, n) + np.where(np.arange(n) >= rng.integers(n), rng.integers(0, 12), 0)
            price = 3 * (np.diff(counts) ** 2).mean() / 2 * np.log(n)
            cost = lambda cuts: sum(((run - run.mean()) ** 2).sum() for run in np.split(counts, cuts)) + price * len(cuts)
            best = min(_all_cuts(n, 3), key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts)) if n >= 6 else ()
            assert tuple(breaks.find_cuts(counts, 3)) == best
    assert breaks.find_cuts(np.zeros(60)) == [] == breaks.find_cuts(rng.poisson(9, 90))


def test_planted_break_in_published_listings(spark):
    days = [dt.date(2023, 2, 28) + dt.timedelta(days=i) for i in range(60)]
    rows = [("SUV", d, None) for i, d in enumerate(days) for _ in range((9 if i >= 25 else 3) + i % 2)]
    found = breaks.market_breaks(spark.createDataFrame(rows, "class string, published_at date, sold_at date"), Settings(as_of=days[-1] + dt.timedelta(days=2))).collect()
    (one,) = found
    assert (one["class"], one.measure, one.date) == ("SUV", "published", days[25]) and one.level_before < 4 < 9 < one.level_after


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_suggestions_equal_plain_edit_distance(spark, odd, most):
    ctx = jobs.Context(spark, odd)
    look = lambda name, *columns: [tuple(r) for r in getattr(ctx.lookups, name).select(*columns).collect()]
    families, trims = look("model_map", "model", "model_refined"), look("trim_map", "model", "trim", "trim_refined")
    seen = {(r.trim, family) for r in ctx.raw.where("trim IS NOT NULL AND model IS NOT NULL").select("model", "trim").distinct().collect()
            for model, family in families if model == r.model.upper()}
    want = set()
    for r in jobs.unmapped_lookup_values(spark, odd).collect():
        if r.lookup == "trim":
            mine = {f for t, f in seen if t == r.raw_value and (f, t) not in {k[:2] for k in trims}}
            known = {(t, refined) for f, t, refined in trims if f in mine}
        else:
            known = set(look("color_map", "color", "color_refined")) if r.lookup == "color" else set(families) if r.lookup == "model" else set()
        near = [(_edits(r.raw_value.lower(), s.lower()), s, c) for s, c in known if abs(len(s) - len(r.raw_value)) <= most]
        want |= {(r.lookup, r.raw_value, s, c, e, r.listings) for e, s, c in near if e <= most and e == min(near)[0]}
    found = [tuple(r) for r in suggestions.lookup_suggestions(ctx.raw, ctx.lookups, most).collect()]
    assert set(found) == want and len(found) == len(want) and want


def test_deletions_meet_within_their_edits(spark):
    """Texts that random edits keep within the limit always share a deletion."""
    rng, rows = random.Random(7), []
    for _ in range(400):
        a = b = "".join(rng.choices("abé ", k=rng.randint(0, 20)))
        for _ in range(2):
            i = rng.randint(0, len(b))
            b = b[:i] + rng.choice(["", "x", "a"]) + b[i + rng.randint(0, 1):]
        rows.append((a, b))
    pairs = spark.createDataFrame(rows, "a string, b string")
    from pyspark.sql import functions as F
    assert pairs.where(~F.arrays_overlap(suggestions.deletions(F.col("a"), 2), suggestions.deletions(F.col("b"), 2))).collect() == []
