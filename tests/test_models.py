"""Held-out quality of the learnt models, and the price-driver ranking against a
brute-force computation."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import models
from lotwatch.plans.jobs import Context


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return Context(spark, sf001).wide


def test_price_model_beats_median_baseline(wide):
    pred = {r["ad_id"]: r["predicted_price"] for r in models.price_model(wide).collect()}
    sold = [r for r in wide.where("status = 'SOLD' AND price IS NOT NULL").collect()]
    train = [r for r in sold if r["sold_at"] < dt.date(2023, 5, 1)]
    test = [r for r in sold if r["sold_at"] >= dt.date(2023, 5, 1)]
    assert set(pred) == {r["ad_id"] for r in test}
    by_model = {}
    for r in train:
        by_model.setdefault(r["model"], []).append(r["price"])
    overall = statistics.median(r["price"] for r in train)
    base = sum(abs(r["price"] - statistics.median(by_model.get(r["model"], [overall]))) for r in test) / len(test)
    mae = sum(abs(r["price"] - pred[r["ad_id"]]) for r in test) / len(test)
    assert mae <= 0.85 * base


def test_price_model_is_deterministic(wide):
    a = sorted(tuple(r) for r in models.price_model(wide).collect())
    b = sorted(tuple(r) for r in models.price_model(wide).collect())
    assert a == b


def test_time_to_sell_model_beats_any_constant(wide):
    out = models.time_to_sell_model(wide, dt.date(2023, 5, 1)).collect()
    assert len(out) == wide.where("status = 'SOLD' AND sold_at >= DATE '2023-05-01'").count()
    assert all(r["predicted_time_to_sell"] > 0 for r in out)
    actual = [r["time_to_sell"] for r in out]
    constant = sum(abs(t - statistics.median(actual)) for t in actual)
    assert sum(abs(r["time_to_sell"] - r["predicted_time_to_sell"]) for r in out) <= 0.85 * constant


def test_time_to_sell_model_learns_from_any_period(wide):
    days = ["published_at", "registered_on", "sold_at"]
    later = wide.withColumns({c: F.date_add(c, 1000) for c in days})
    sold = [r["sold_at"] for r in later.where("status = 'SOLD'").collect()]
    split = models.later_sales_begin(later)
    assert 0.15 * len(sold) < sum(s >= split for s in sold) < 0.3 * len(sold)
    assert models.time_to_sell_model(later).count() == sum(s >= split for s in sold)
    assert models.time_to_sell_model(wide.where("status != 'SOLD'")).count() == 0


def test_price_drivers_matches_brute_force(wide):
    got = {r["attribute"]: r["eta_squared"] for r in models.price_drivers(wide, ["model", "seller"]).collect()}
    sold = [r for r in wide.where("status = 'SOLD' AND price IS NOT NULL").collect()]
    prices = [r["price"] for r in sold]
    mean = sum(prices) / len(prices)
    total = sum((p - mean) ** 2 for p in prices)
    for attr in ["model", "seller"]:
        groups = {}
        for r in sold:
            groups.setdefault(r[attr], []).append(r["price"])
        between = sum(len(v) * (sum(v) / len(v) - mean) ** 2 for v in groups.values())
        assert got[attr] == pytest.approx(between / total, rel=1e-9)
