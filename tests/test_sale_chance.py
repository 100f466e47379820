"""Learning how often crawls miss listings, from simulated histories."""

import datetime as dt

import numpy as np
import pytest

from lotwatch.operators import sale_chance

FIRST = dt.datetime(2023, 3, 1, 8)


def _simulate(listings, crawls, seed, leave=0.04):
    """Made-up histories: crawls see 90% of the listings on sale, every tenth only 30%."""
    rng = np.random.default_rng(seed)
    chance = np.where(np.arange(crawls) % 10 == 7, 0.3, 0.9)
    came, stays = rng.integers(0, crawls - 5, listings), rng.geometric(leave, listings)
    time = np.arange(crawls)
    on_sale = (time >= came[:, None]) & (time < (came + stays)[:, None])
    return on_sale & (rng.random((listings, crawls)) < chance), chance


def test_chances_of_sightings_are_learnt():
    seen, chance = _simulate(6000, 80, 1)
    gaps = [(a, b) for row in seen for at in [np.flatnonzero(row)] if len(at) for a, b in zip(at, [*at[1:], 80])]
    pairs, count = np.unique(gaps, axis=0, return_counts=True)
    model = sale_chance.SightingModel(80).learn(pairs[:, 0], pairs[:, 1], count)
    assert np.abs(model.seen - chance)[1:75].max() < 0.06
    assert model.change[0, 2] == pytest.approx(0.04, abs=0.01)


def test_probabilities_are_calibrated(spark):
    """Over listings that were seen before the cutoff, and better than a fixed number of missed crawls."""
    seen, _ = _simulate(3000, 110, 2)
    rows = [(str(i), FIRST + dt.timedelta(hours=8 * int(t))) for i, t in zip(*np.nonzero(seen))]
    raw = spark.createDataFrame(rows + rows[:900] + [("1", None)], "ad_id string, started_scrape_at timestamp_ntz")
    chance = {r.ad_id: r.gone for r in sale_chance.sale_probability(raw, FIRST + dt.timedelta(hours=8 * 70)).collect()}
    known = np.flatnonzero(seen[:, :70].any(axis=1))
    assert sorted(chance) == known.tolist()
    gone, guess = ~seen[known, 70:].any(axis=1), np.array([chance[i] for i in known])
    missed = seen[known, 69::-1].argmax(axis=1)
    assert ((guess - gone) ** 2).mean() < 0.6 * (((missed >= 5) - 1.0 * gone) ** 2).mean()
    for low, high in ((0, 0.2), (0.2, 0.8), (0.8, 1.01)):
        some = (guess >= low) & (guess < high)
        assert some.sum() < 30 or abs(guess[some].mean() - gone[some].mean()) < 0.12


def test_no_sightings(spark):
    assert sale_chance.sale_probability(spark.createDataFrame([], "ad_id string, started_scrape_at timestamp_ntz")).count() == 0
