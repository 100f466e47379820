"""Cars offered again under a new listing id, found by probabilistic record linkage.

The site gives a car that is offered again a new id, so its first listing looks sold and its
second one new.  Listings of similar cars are paired up and compared field by field.  How
often different cars agree in a field is known without labels: two listings that are on sale
at the same time are different cars.  How often the same car agrees is learnt from the
other pairs by expectation maximisation, and both give each pair its probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import parsing
from lotwatch.sources import storage

CRAWL = "started_scrape_at"
# Mileage a car gains at most between two listings to be paired without its registration date.
KM_STEP = 5000
# Texts that agree or not, when both listings have them.
TEXTS = ["trim", "seller", "transmission", "engine", "hp", "color", "efficiency", "co2"]
ROUNDS = 100


def car_profiles(raw: DataFrame) -> DataFrame:
    """One row per listing: when it was first and last seen, and the commonest value of each field."""
    text = {c: F.when(F.trim(c) != "", F.upper(F.trim(c))) for c in ["model", *TEXTS]}
    values = text | {
        "registered_on": parsing.parse_day_first_date(F.col("registered_on"), strict=False),
        "year": parsing.cast_int(F.col("year"), strict=False), "region": parsing.cast_int(F.col("region"), strict=False),
        "km": parsing.parse_grouped_int(F.col("km"), strict=False), "price": parsing.parse_grouped_int(F.col("price"), strict=False)}
    seen = raw.where(F.col(CRAWL).isNotNull()).select(
        parsing.cast_listing_id(F.col("ad_id"), strict=False).alias("ad_id"), CRAWL, *[value.alias(name) for name, value in values.items()])
    # Rows read again in the same crawl count once.
    return seen.where("ad_id IS NOT NULL").distinct().groupBy("ad_id").agg(
        F.min(CRAWL).alias("first_seen"), F.max(CRAWL).alias("last_seen"), *[F.mode(name, True).alias(name) for name in values])


def _levels() -> dict[str, Column]:
    """How well each field of two listings agrees: 0 is best, NULL says nothing."""
    old, new = (lambda c: F.col(f"old.{c}")), (lambda c: F.col(f"new.{c}"))
    same = {c: F.when(old(c) == new(c), 0).when(old(c) != new(c), 1) for c in [*TEXTS, "registered_on", "year", "region"]}
    driven, ratio = new("km") - old("km"), F.try_divide(new("price").cast("double"), old("price"))
    return same | {
        "km": F.when(driven.between(0, 1000), 0).when(driven.between(-100, KM_STEP), 1).when(driven.isNotNull(), 2),
        "price": F.when(ratio.between(0.97, 1.03), 0).when(ratio.between(0.8, 1.15), 1).when(ratio.isNotNull(), 2)}


def pair_listings(cars: DataFrame) -> DataFrame:
    """Pairs of listings of similar cars, the earlier one first, with the level of each field.

    They have the same model, and either the same registration date or the same model year
    and about the same mileage.  ``apart`` tells that the first was gone when the second came.
    """
    step = F.floor(F.col("km") / KM_STEP)
    keys = lambda steps: F.explode(F.concat(
        F.array(F.struct(F.lit("date").alias("kind"), F.col("registered_on").cast("string").alias("value"))),
        F.transform(steps, lambda s: F.struct(F.lit("year").alias("kind"), F.concat_ws("/", F.nullif("year", F.lit(-1)).cast("string"), s.cast("string")).alias("value")))))
    # A car gains mileage, so the later listing is in the same step or in the next.
    none = F.array().cast("array<bigint>")
    usable = F.col("km").isNotNull() & F.col("year").isNotNull()
    old = cars.select("*", keys(F.when(usable, F.array(step, step + 1)).otherwise(none)).alias("key")).alias("old")
    new = cars.select("*", keys(F.when(usable, F.array(step)).otherwise(none)).alias("key")).alias("new")
    met = old.join(new, (F.col("old.model") == F.col("new.model")) & (F.col("old.key") == F.col("new.key")) & (F.col("old.first_seen") < F.col("new.first_seen")))
    # A pair with the same registration date is met twice; it counts once.
    once = (F.col("old.key.kind") == "date") | ~F.coalesce(F.col("old.registered_on") == F.col("new.registered_on"), F.lit(False))
    return met.where(once).select(F.col("old.ad_id").alias("old_ad_id"), F.col("new.ad_id").alias("new_ad_id"),
                                  (F.col("old.last_seen") < F.col("new.first_seen")).alias("apart"),
                                  *[F.coalesce(level, F.lit(-1)).cast("int").alias(name) for name, level in _levels().items()])


def learn_weights(levels: np.ndarray, apart: np.ndarray, together: np.ndarray, rounds: int = ROUNDS) -> tuple[list[np.ndarray], float]:
    """Evidence of every level of every field, and the share of relistings among pairs that are apart.

    ``levels`` has a row for each pattern of levels; ``apart`` and ``together`` count its pairs
    of each kind.  Evidence is the logarithm of how much likelier the same car is to show a level.
    """
    shown = [levels == k for k in range(3)]
    rate = lambda weight: np.stack([(weight[:, None] * s).sum(axis=0) for s in shown])
    share = lambda counts: np.log(counts / counts.sum(axis=0))
    # What is expected of the same and of different cars counts like a few pairs, so that little data does not mislead.
    expected, chance = 4 * np.array([[0.9], [0.07], [0.03]]), 4 * np.array([[0.3], [0.3], [0.4]])
    different = share(rate(together) + chance)
    same = share(expected + np.zeros(levels.shape[1]))
    part = 0.1
    for _ in range(rounds):
        evidence = sum((s * (same[k] - different[k])).sum(axis=1) for k, s in enumerate(shown))
        chance = 1 / (1 + np.exp(-np.clip(evidence + np.log(part / (1 - part)), -500, 500)))
        relisted = apart * chance
        same = share(rate(relisted) + expected)
        part = float(np.clip((relisted.sum() + 0.5) / (apart.sum() + 1), 1e-9, 1 - 1e-9))
    return [same[k] - different[k] for k in range(3)], part


def relisted_cars(raw: DataFrame) -> DataFrame:
    """Pairs of listings that are more likely than not one car: ``old_ad_id``, ``new_ad_id``, ``probability``.

    The old listing was last seen before the new one came.  Ids and links play no part, so a
    car is recognised by what its listings say of it.  Missing values count neither way.
    """
    fields = list(_levels())
    storage.checkpoint_root(raw.sparkSession)
    pairs = pair_listings(car_profiles(raw).checkpoint()).checkpoint()
    # There are at most a few levels to each field, however many pairs.
    patterns = pairs.groupBy(*fields).agg(F.count_if("apart").alias("apart"), F.count_if(~F.col("apart")).alias("together")).orderBy(*fields).toPandas()
    evidence, part = learn_weights(patterns[fields].to_numpy(), patterns["apart"].to_numpy(float), patterns["together"].to_numpy(float))
    total = F.lit(float(np.log(part / (1 - part))))
    for i, name in enumerate(fields):
        total = total + F.when(F.col(name) >= 0, F.element_at(F.array(*[F.lit(float(e[i])) for e in evidence]), F.col(name) + 1)).otherwise(0.0)
    return pairs.where("apart").select("old_ad_id", "new_ad_id", (1 / (1 + F.exp(-total))).alias("probability")).where("probability > 0.5")
