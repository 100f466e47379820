"""Linking listings of one car: planted relistings among cars that look alike."""

import datetime as dt
import random

import numpy as np
import pytest

from lotwatch import schemas
from lotwatch.operators import relistings


def _sightings(ids):
    """Made-up cars: 240 alike in model and year, every sixth offered again days later; with nulls and repeats."""
    rng, rows = random.Random(5), []
    start = dt.datetime(2023, 3, 1, 8)
    for car in range(240):
        date = dt.date(2020, rng.randint(1, 3), rng.randint(1, 28))
        km, price = rng.randint(5, 90) * 1000, rng.randint(9, 30) * 1000
        fixed = {"model": "PEUGEOT 208 II", "registered_on": f"{date.day}/{date.month}/{date.year}", "year": "2020", "seller": rng.choice(["PRO", "Particulier"]),
                 "transmission": rng.choice(["Manuelle", "Automatique"]), "engine": rng.choice(["Essence", "Diesel"]), "hp": f"(DIN) {rng.choice([75, 100, 130])} ch",
                 "efficiency": "", "co2": f"{rng.randint(90, 120)} g/km", "region": rng.choice(["6", "06", "75", "13"])}
        came = rng.randrange(30)
        for turn in range(1 + (car % 6 == 0)):
            for crawl in range(came + 12 * turn, came + 12 * turn + 8):
                row = fixed | {"ad_id": ids(car, turn), "url": "u", "km": f"{km + 400 * turn}", "price": f"{price - 100 * turn} €",
                               "started_scrape_at": start + dt.timedelta(days=crawl), "scraped_at": start + dt.timedelta(days=crawl, hours=1)}
                if car % 12 == 0 and turn:
                    row |= {"registered_on": None, "engine": None}
                rows += [row] * (1 + (crawl % 5 == 0))
    rows.append({"ad_id": "5", "url": "u"})
    return [tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows]


@pytest.fixture(scope="module")
def found(spark):
    raw = spark.createDataFrame(_sightings(lambda car, turn: str(1000 * turn + car)), schemas.RAW_SNAPSHOT)
    return {(r.old_ad_id, r.new_ad_id): r.probability for r in relistings.relisted_cars(raw).collect()}


def test_planted_relistings_are_found(found):
    planted = {(car, 1000 + car) for car in range(0, 240, 6)}
    hits = len(planted & set(found))
    assert hits >= 0.9 * len(planted) and hits >= 0.9 * len(found)
    assert all(0.5 < p <= 1 for p in found.values())


def test_ids_and_repeats_play_no_part(spark, found):
    rows = _sightings(lambda car, turn: str(90_000 - 7 * (1000 * turn + car)))
    raw = spark.createDataFrame(rows + rows[:500], schemas.RAW_SNAPSHOT).repartition(5)
    other = {(r.old_ad_id, r.new_ad_id): r.probability for r in relistings.relisted_cars(raw).collect()}
    assert other == pytest.approx({(90_000 - 7 * a, 90_000 - 7 * b): p for (a, b), p in found.items()})


def test_no_listings(spark):
    assert relistings.relisted_cars(spark.createDataFrame([], schemas.RAW_SNAPSHOT)).count() == 0


def test_weights_are_learnt_from_patterns():
    """Pairs drawn with known chances give those chances back."""
    rng = np.random.default_rng(1)
    same, different = np.array([0.95, 0.9, 0.8, 0.97]), np.array([0.2, 0.4, 0.1, 0.3])
    levels = np.array([[a, b, c, d] for a in (0, 1) for b in (0, 1) for c in (0, 1) for d in (0, 1)])
    chance = lambda p: np.where(levels == 0, p, 1 - p).prod(axis=1)
    apart = rng.multinomial(60_000, 0.3 * chance(same) + 0.7 * chance(different))
    evidence, part = relistings.learn_weights(levels, apart.astype(float), rng.multinomial(60_000, chance(different)).astype(float))
    assert part == pytest.approx(0.3, abs=0.02)
    assert np.exp(evidence[0]) == pytest.approx(same / different, rel=0.1)
