"""How likely a listing is really gone, from how often crawls miss listings on sale.

A listing is on sale, away for a while, or gone; a crawl shows it only while it is on sale,
and even then misses it at times.  These chances are learnt by expectation maximisation:
one for each crawl, as incomplete crawls miss most, and those of leaving and returning.

A sighting proves that the listing is on sale, so what happens between two sightings does
not depend on anything before.  Histories thus fall apart into gaps, and equal gaps of all
listings are counted together: learning takes a table whose size follows the number of
crawls, however many listings there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.functions import parsing
from lotwatch.operators.staging import crawl_ranks

CRAWL = "started_scrape_at"
# Newest crawls that are learnt from.  A listing unseen in all of them counts like one seen just before.
CRAWLS = 400
# Crawls ahead in which a listing that is not gone should show up again.
HORIZON = 50
ROUNDS = 60
# Weight of the mean chance of a sighting, in listings, next to each crawl's own.
PRIOR = 5.0


def _chain(leave: float, pause: float, resume: float) -> np.ndarray:
    """Chances to go from each state to each: on sale, away, gone."""
    return np.array([[1 - leave - pause, pause, leave], [resume, 1 - resume, 0], [0, 0, 1.0]])


class SightingModel:
    """Chance of a sighting in each crawl, and of changes from crawl to crawl."""

    def __init__(self, crawls: int):
        self.seen = np.full(crawls, 0.9)
        self.change = _chain(0.03, 0.003, 0.1)

    def _after(self, begin: np.ndarray, length: int) -> np.ndarray:
        """Chance of each state and no sighting, after each number of crawls since the last one."""
        state = np.zeros((length + 1, len(begin), 3))
        state[0, :, 0] = 1
        for step in range(1, length + 1):
            at = np.minimum(begin + step, len(self.seen) - 1)
            state[step] = state[step - 1] @ self.change
            state[step, :, 0] *= 1 - self.seen[at]
        return state

    def learn(self, begin: np.ndarray, end: np.ndarray, count: np.ndarray, rounds: int = ROUNDS) -> "SightingModel":
        """Fit to gaps: ``count`` listings were seen in crawl ``begin``, and next in ``end`` (or
        never, if that is the number of crawls)."""
        crawls = len(self.seen)
        returned, missed = end < crawls, end - begin - 1
        sightings = np.bincount(end[returned], count[returned], crawls)
        longest = int(missed.max(initial=0))
        for _ in range(rounds):
            ahead = self._after(begin, longest)
            moved, unseen = np.zeros((3, 3)), np.zeros(crawls)
            # Chance of what follows, from the end of each gap backwards.
            back_on_sale = self.change[:, 0] * self.seen[np.minimum(end, crawls - 1)][:, None]
            after = np.where(returned[:, None], back_on_sale, 1.0)
            last = ahead[missed, np.arange(len(begin))]
            weight = count / np.maximum((last * after).sum(axis=1), 1e-300)
            moved[:, 0] += ((weight * returned)[:, None] * last * back_on_sale).sum(axis=0)
            for step in range(longest, 0, -1):
                inside = np.flatnonzero(missed >= step)
                at = begin[inside] + step
                shown = np.ones((len(inside), 3))
                shown[:, 0] = 1 - self.seen[at]
                later = shown * after[inside]
                moved += (ahead[step - 1, inside] * weight[inside, None]).T @ later * self.change
                unseen += np.bincount(at, weight[inside] * ahead[step, inside, 0] * after[inside, 0], crawls)
                after[inside] = later @ self.change.T
            mean = sightings.sum() / max(sightings.sum() + unseen.sum(), 1e-9)
            self.seen = np.clip((sightings + PRIOR * mean) / (sightings + unseen + PRIOR), 1e-6, 1 - 1e-6)
            on_sale, away = moved[0].sum() + 10, moved[1].sum() + 1
            self.change = _chain((moved[0, 2] + 0.3) / on_sale, (moved[0, 1] + 0.03) / on_sale, (moved[1, 0] + 0.1) / away)
        return self

    def gone(self, horizon: int = HORIZON) -> np.ndarray:
        """For each crawl: the chance that a listing last seen then does not show up in the next ``horizon`` crawls."""
        crawls = len(self.seen)
        unseen = np.ones(3)
        for _ in range(horizon):
            unseen = self.change @ (unseen * [1 - self.seen.mean(), 1, 1])
        begin = np.arange(crawls)
        state = self._after(begin, crawls - 1)[crawls - 1 - begin, begin]
        return state @ unseen / state.sum(axis=1)


def sale_probability(raw: DataFrame, cutoff: dt.datetime | None = None, settings: Settings = Settings()) -> DataFrame:
    """Chance from 0 to 1 that no crawl from ``cutoff`` on shows a listing: ``ad_id``, ``gone``.

    Only earlier rows are used (all, without ``cutoff``).  Repeated sightings in one crawl
    count once; rows without a crawl are left out.
    """
    known = raw.where(F.col(CRAWL).isNotNull())
    if cutoff is not None:
        known = known.where(F.col(CRAWL) < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    ranks = crawl_ranks(known, settings)
    total = ranks.count()
    crawls = min(total, CRAWLS)
    # Crawls before the newest ones count as one.
    place = F.greatest(F.col("scrape_rank") - (total - crawls) - 1, F.lit(0)).cast("int")
    seen = known.select(parsing.cast_listing_id(F.col("ad_id")).alias("ad_id"), CRAWL).distinct().join(ranks, CRAWL).select(
        "ad_id", place.alias("begin")).distinct()
    gaps = seen.select("ad_id", "begin", F.coalesce(F.lead("begin").over(Window.partitionBy("ad_id").orderBy("begin")), F.lit(crawls)).alias("end"))
    counted = gaps.groupBy("begin", "end").agg(F.count("*").alias("n")).orderBy("begin", "end").toPandas()
    chances = SightingModel(crawls).learn(*(counted[c].to_numpy() for c in ("begin", "end", "n"))).gone() if crawls else []
    gone = raw.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(chances)], "begin int, gone double")
    return seen.groupBy("ad_id").agg(F.max("begin").alias("begin")).join(F.broadcast(gone), "begin").select("ad_id", "gone")
