"""lotwatch: marketplace-snapshot analytics on Spark.

A classifieds site is crawled several times a day.  Every crawl stores one row per
listing sighting.  lotwatch turns that append-only log into typed, normalised
observations, reduces each listing's history to one lifecycle row (a listing that
stops appearing is inferred to be sold), and derives daily flow, daily inventory,
metrics and reports.  Every operator is a function over Spark DataFrames so that
Catalyst plans the whole chain and the work scales with the cluster.
"""

from lotwatch.config import Settings

__all__ = ["Settings"]
