"""Asking prices over time, and sold prices for the same kind of car."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import parsing

CRAWL = "started_scrape_at"


def price_history(raw: DataFrame) -> DataFrame:
    """Each listing's asking price with the time it was in force: ``ad_id``, ``valid_from``, ``valid_to``, ``price``.

    A price holds from the first crawl that shows it to the first that shows another; the
    newest has no end.  Of several prices in one crawl the lowest counts.  Crawls are reduced
    to one row per listing first, so a window never holds a listing's repeated sightings.
    """
    priced = raw.select(parsing.cast_listing_id(F.col("ad_id")).alias("ad_id"), CRAWL, parsing.parse_grouped_int(F.col("price")).alias("price"))
    crawls = priced.where(F.col("price").isNotNull() & F.col(CRAWL).isNotNull()).groupBy("ad_id", CRAWL).agg(F.min("price").alias("price"))
    order = Window.partitionBy("ad_id").orderBy(CRAWL)
    changes = crawls.withColumn("before", F.lag("price").over(order)).where(~F.col("price").eqNullSafe(F.col("before")))
    return changes.select("ad_id", F.col(CRAWL).alias("valid_from"), F.lead(CRAWL).over(order).alias("valid_to"), "price")


def price_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Add the ``price`` in force to rows with ``ad_id`` and a time ``at``; NULL before a listing's first price."""
    held = history.select(F.col("ad_id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), "price")
    in_force = (F.col("ad_id") == F.col("_id")) & (F.col("at") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("at") < F.col("_to")))
    return moments.join(held, in_force, "left").select(*[moments[c] for c in moments.columns], "price")


def _month_effects(sums: np.ndarray, model: np.ndarray, month: np.ndarray) -> np.ndarray:
    """Constant of each month (0 for the first) by least squares, NaN where it is undetermined.

    ``sums`` has a row for each model and month: number of cars, then the sums of year, km and
    log price, and of year², year·km, km², year·log price and km·log price.
    """
    months = month.max() + 1
    size = months + 1
    square, right = np.zeros((size, size)), np.zeros(size)
    for one in np.unique(model):
        some = model == one
        n, year, km, price, *products = sums[some].T
        by_month = lambda values: np.bincount(month[some], values, months)[1:]
        total = np.concatenate([[year.sum(), km.sum()], by_month(n)])
        square[:2, :2] += [[products[0].sum(), products[1].sum()], [products[1].sum(), products[2].sum()]]
        square[2:, 2:] += np.diag(by_month(n))
        for k, column in enumerate((year, km)):
            square[k, 2:] += by_month(column)
            square[2:, k] += by_month(column)
        right += np.concatenate([[products[3].sum(), products[4].sum()], by_month(price)])
        # A constant per model takes the model's means out of everything.
        square -= np.outer(total, total) / n.sum()
        right -= total * price.sum() / n.sum()
    scale = np.sqrt(np.maximum(np.diag(square), 1e-12))
    values, vectors = np.linalg.eigh(square / np.outer(scale, scale))
    free = values < 1e-9
    inverse = (vectors[:, ~free] / values[~free]) @ vectors[:, ~free].T
    effect = inverse @ (right / scale) / scale
    effect[(np.abs(vectors[:, free]) > 1e-6).any(axis=1)] = np.nan
    return np.concatenate([[0.0], effect[2:]])


def constant_quality_price_index(wide: DataFrame) -> DataFrame:
    """Sold prices by month of sale for the same kind of car: ``month``, ``sold``, ``price_index``.

    The logarithm of the price is explained by the model, the model year, the mileage and the
    month; the month's part is the index, 1 in the first month.  It is NULL where no
    comparison leads back to the first month.  Spark sums up the normal equations per model
    and month, so only these sums reach the driver.
    """
    sold = wide.where("status = 'SOLD' AND price > 0 AND year IS NOT NULL AND km IS NOT NULL AND sold_at IS NOT NULL")
    # Shifted and scaled, the squares keep their digits.
    cars = sold.select(F.coalesce("model", F.lit("")).alias("model"), F.trunc("sold_at", "month").alias("month"), (F.col("year") - 2015.0).alias("y"),
                       (F.col("km") / 100_000.0 - 0.5).alias("k"), F.log(F.col("price").cast("double")).alias("p"))
    products = [F.col("y") * F.col("y"), F.col("y") * F.col("k"), F.col("k") * F.col("k"), F.col("y") * F.col("p"), F.col("k") * F.col("p")]
    sums = cars.groupBy("model", "month").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in "ykp"], *[F.sum(c).alias(f"product_{i}") for i, c in enumerate(products)]).orderBy("month", "model").toPandas()
    schema = "month date, sold long, price_index double"
    if sums.empty:
        return wide.sparkSession.createDataFrame([], schema)
    months, month = np.unique(sums["month"].to_numpy(), return_inverse=True)
    model = np.unique(sums["model"].to_numpy(), return_inverse=True)[1]
    effect = _month_effects(sums.drop(columns=["model", "month"]).to_numpy(float), model, month)
    count = np.bincount(month, sums["n"])
    rows = [(m, int(n), None if np.isnan(e) else float(np.exp(e))) for m, n, e in zip(months, count, effect)]
    return wide.sparkSession.createDataFrame(rows, schema)


PRICE_HISTORY_SQL = r"""
WITH c AS (SELECT CAST(ad_id AS BIGINT) AS ad_id, started_scrape_at AS t,
                  min(CAST(regexp_replace(price, '[^\p{L}\p{Nd}_]+', '', 'g') AS INTEGER)) AS price
           FROM ad_snapshots WHERE price IS NOT NULL AND started_scrape_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT * FROM c WHERE price IS DISTINCT FROM (
        SELECT p.price FROM c p WHERE p.ad_id = c.ad_id AND p.t < c.t ORDER BY p.t DESC LIMIT 1))
SELECT ad_id, t AS valid_from, (SELECT min(n.t) FROM s n WHERE n.ad_id = s.ad_id AND n.t > s.t) AS valid_to, price FROM s
"""
