"""Find the crawl from which a changed page layout hides a listing field, and where it went.

A field that no page of a crawl fills, though pages of the crawl before did, has lost its
place in the markup.  Listings seen in both crawls tell its new one: there, their pages
still show what the field held before.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.functions import html as pages_html
from lotwatch.operators import extraction
from lotwatch.sources import storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRAWL = "started_scrape_at"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _places(html: pd.Series, value: pd.Series) -> pd.Series:
    return pd.Series([pages_html.places_of_text(h, v) for h, v in zip(html, value)])


def page_layout_changes(pages: DataFrame) -> DataFrame:
    """One row per crawl with detail pages and listing field.

    ``pages``: the crawl's detail pages; ``filled``: those that fill the field.  ``broken``: none
    does, but some did in the crawl before.  ``found_in``: tag and class of the innermost elements
    that now hold the earlier values, by the number of links that agree; NULL where nothing
    broke or no element holds them.
    """
    storage.checkpoint_root(pages.sparkSession)
    fields = pages_html.DETAIL_FIELDS
    detail = extraction.detail_pages(pages).where(F.col(CRAWL).isNotNull())
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"read.{f}").alias("value")) for f in fields]))
    # Pages are parsed once; their markup is read again only where a field broke.
    values = detail.select(CRAWL, "url", extraction.read_details("html").alias("read")).select(CRAWL, "url", each).checkpoint()
    counted = values.groupBy(CRAWL, "field").agg(F.count("*").alias("pages"), F.count_if(F.col("value") != "").alias("filled"))
    # One row per crawl and field.
    by_time = Window.partitionBy("field").orderBy(CRAWL)
    broken = (F.col("filled") == 0) & (F.coalesce(F.lag("filled").over(by_time), F.lit(0)) > 0)
    counted = counted.select("*", broken.alias("broken"), F.lag(CRAWL).over(by_time).alias("before")).checkpoint()
    lost = counted.where("broken").select(F.col(CRAWL).alias("crawl"), "field", F.col("before").alias(CRAWL))
    earlier = values.where("value != ''").join(F.broadcast(lost), [CRAWL, "field"]).select("crawl", "field", "url", "value").distinct()
    shown = detail.select(F.col(CRAWL).alias("crawl"), "url", "html").join(earlier, ["crawl", "url"])
    places = shown.select("crawl", "field", "url", F.explode(_places("html", "value")).alias("place"))
    held = places.groupBy("crawl", "field", "place").agg(F.countDistinct("url").alias("urls"))
    best = held.groupBy(F.col("crawl").alias(CRAWL), "field").agg(F.min(F.struct((-F.col("urls")).alias("fewer"), "place")).alias("best"))
    return counted.join(best, [CRAWL, "field"], "left").select(CRAWL, "field", "pages", "filled", "broken", F.col("best.place").alias("found_in"))
