"""Days on which the number of published or sold listings moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.config import Settings

# A level lasts for so many days at least.
SHORTEST = 7
BREAK = "class string, measure string, date date, level_before double, level_after double"


def find_cuts(counts: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series so that squared differences from each run's mean, plus a price for
    each cut, are least.  On a tie: the fewest cuts, then the earliest.

    A cut costs 3 v ln(n), with v half the mean squared difference of neighbouring days.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    counts = counts.astype(float)
    price = 3 * (np.diff(counts) ** 2).mean() / 2 * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (counts, counts ** 2))
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for begin in range(n - shortest, -1, -1):
        ends = np.arange(begin + shortest, n + 1)
        spread = squares[ends] - squares[begin] - (total[ends] - total[begin]) ** 2 / (ends - begin)
        whole = spread + price + cost[ends]
        tied = np.flatnonzero(whole <= whole.min() + 1e-9 * (1 + squares[n]))
        number = cuts[ends[tied]] + (ends[tied] < n)
        best = tied[np.flatnonzero(number == number.min())[0]]
        cost[begin], cuts[begin], following[begin] = whole[best], number.min(), ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def _series_breaks(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    counts = days["n"].to_numpy()
    cuts = find_cuts(counts)
    level = [run.mean() for run in np.split(counts, cuts)]
    first = days.iloc[0]
    return pd.DataFrame({"class": first["class"], "measure": first["measure"], "date": days["date"].to_numpy()[cuts],
                         "level_before": level[:-1], "level_after": level[1:]})


def market_breaks(wide: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """New levels of the daily published and sold listings of each vehicle class.

    Days without any count as 0.  Spark counts the listings; what is cut is one short series
    for each class and measure, from the report start to the end of the calendar.
    """
    first, last = F.lit(settings.report_start), F.lit(settings.calendar_end)
    events = wide.select("class", F.inline(F.array(
        F.struct(F.lit("published").alias("measure"), F.col("published_at").alias("date")),
        F.struct(F.lit("sold").alias("measure"), F.col("sold_at").alias("date")))))
    counted = events.where(F.col("date").between(first, last)).groupBy("class", "measure", "date").agg(F.count("*").alias("n"))
    series = wide.select("class").distinct().select("class", F.explode(F.array(F.lit("published"), F.lit("sold"))).alias("measure"))
    days = series.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("date"))
    filled = days.join(counted, ["class", "measure", "date"], "left").select("class", "measure", "date", F.coalesce("n", F.lit(0)).alias("n"))
    return filled.groupBy("class", "measure").applyInPandas(_series_breaks, BREAK)
