"""Learning from sold listings: a price model, a time-to-sell model and a
ranking of what drives sold prices.

Training and scoring run on Spark MLlib, so the work is distributed like every
other job.  Prices follow a regularised linear regression over one-hot categories
and numeric attributes (on a log scale, since depreciation is multiplicative); it
beats gradient-boosted trees, which overfit the few sales per model.  Days to sell
follow a survival regression, which also learns from listings that are not sold yet.
Splits are by date, so a model is always scored on sales later than those it learnt from.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.reports import sold_listings

# Descriptive attributes used as categories.
CATEGORIES = ["model", "trim", "trim_level", "seller", "transmission", "engine", "hp", "color", "region",
              "site_rec", "class", "recency", "km_bracket"]
SPLIT_DATE = dt.date(2023, 5, 1)
# Share of the sales, the latest ones, that the days to sell are predicted for.
LATER_SALES = 0.2


def _features(df: DataFrame, sentinel: dt.date) -> DataFrame:
    """Category values prefixed (so an empty text is a category of its own) and
    numeric features: model year, mileage and its logarithm, vehicle age in days
    at publication, publication day number and the placeholder-date flag."""
    km = F.coalesce(F.col("km"), F.lit(0)).cast("double")
    return df.select(
        *[c for c in df.columns if c not in CATEGORIES],
        *[F.concat(F.lit("="), F.col(c).cast("string")).alias(c) for c in CATEGORIES],
        F.coalesce(F.col("year"), F.lit(0)).cast("double").alias("f_year"),
        F.col("year").isNull().cast("double").alias("f_no_year"),
        km.alias("f_km"), F.log1p(F.greatest(km, F.lit(0.0))).alias("f_log_km"),
        F.coalesce(F.datediff("published_at", "registered_on"), F.lit(0)).cast("double").alias("f_age"),
        F.coalesce(F.unix_date("published_at"), F.lit(0)).cast("double").alias("f_published"),
        F.coalesce((F.col("published_at") == F.lit(sentinel)), F.lit(False)).cast("double").alias("f_placeholder"),
    )


NUMERIC = ["f_year", "f_no_year", "f_km", "f_log_km", "f_age", "f_published", "f_placeholder"]


# What days to sell are learnt from.  The survival regression is not regularised, and a
# category without any sale would be predicted never to sell, so there are none.
SALE_NUMERIC = ["f_placeholder", "f_log_km", "f_price"]


def _assembled(categories: list[str], numeric: list[str], regression) -> Pipeline:
    """One-hot categories and numeric columns as features of ``regression``."""
    indexed, coded = [f"i_{c}" for c in categories], [f"o_{c}" for c in categories]
    return Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=coded + numeric, outputCol="features", handleInvalid="keep"), regression])


def _split(wide: DataFrame, split: dt.date) -> tuple[DataFrame, DataFrame]:
    sold = sold_listings(wide)
    return sold.where(F.col("sold_at") < F.lit(split)), sold.where(F.col("sold_at") >= F.lit(split))


def price_model(wide: DataFrame, split: dt.date = SPLIT_DATE,
                sentinel: dt.date = dt.date(2022, 12, 30)) -> DataFrame:
    """Predicted price of every listing sold on or after ``split``, from a model
    trained on earlier sales (price, sale and crawl columns are not features)."""
    train, test = _split(wide.where(F.col("price").isNotNull()), split)
    fitted = _assembled(CATEGORIES, NUMERIC, LinearRegression(regParam=0.01)).fit(_features(train, sentinel).withColumn("label", F.log1p(F.col("price").cast("double"))))
    scored = fitted.transform(_features(test, sentinel))
    return scored.select("ad_id", F.expm1("prediction").alias("predicted_price"))


def later_sales_begin(wide: DataFrame) -> dt.date | None:
    """The day from which on the last ``LATER_SALES`` of the sales were made, but after the
    first day with a sale; none without sales."""
    day = F.unix_date("sold_at")
    begin = F.greatest(F.floor(F.percentile(day, 1 - LATER_SALES)), F.min(day) + 1)
    return sold_listings(wide).agg(F.date_from_unix_date(begin.cast("int"))).first()[0]


def time_to_sell_model(wide: DataFrame, split: dt.date | None = None,
                       sentinel: dt.date = dt.date(2022, 12, 30)) -> DataFrame:
    """Predicted days to sell of every listing sold on or after ``split``, next to the
    actual value, as far as ``split`` lets one know.  By default the split moves on with the
    sales (:func:`later_sales_begin`).

    A Weibull survival regression learns from all listings published by then; those still
    on sale count as lasting longer than they have.  The prediction is the median over the
    days that are left to a listing, given how long it has been on sale at ``split``.
    Listings without publication date are predicted like new ones.
    """
    split = split or later_sales_begin(wide)
    if split is None:
        return wide.limit(0).select("ad_id", "time_to_sell", F.lit(0.0).alias("predicted_time_to_sell"))
    known = F.greatest(F.coalesce(F.datediff(F.lit(split), "published_at"), F.lit(0)), F.lit(0)).cast("double")
    price = F.log1p(F.greatest(F.coalesce(F.col("price"), F.lit(0)), F.lit(0)).cast("double"))
    listings = _features(wide, sentinel).withColumns({"f_price": price, "known_days": known})
    sold = F.coalesce(F.col("sold_at") < F.lit(split), F.lit(False))
    train = listings.where(F.col("published_at") < F.lit(split)).withColumns({
        "censor": sold.cast("double"),
        "label": F.greatest(F.when(sold, F.col("time_to_sell")).otherwise(F.col("known_days")), F.lit(1)).cast("double")})
    later = listings.where((F.col("status") == "SOLD") & (F.col("sold_at") >= F.lit(split)))
    fitted = Pipeline(stages=[VectorAssembler(inputCols=SALE_NUMERIC, outputCol="features"), AFTSurvivalRegression()]).fit(train)
    spread = fitted.stages[-1].scale
    lasted = F.pow(F.col("known_days") / F.col("prediction"), F.lit(1 / spread))
    median = F.col("prediction") * F.pow(lasted + F.lit(math.log(2)), F.lit(spread))
    return fitted.transform(later).select("ad_id", "time_to_sell", median.alias("predicted_time_to_sell"))


def price_drivers(wide: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Rank listing attributes by how much of the variance of sold prices their
    groups explain (the correlation ratio, eta squared).

    One pass: every sold listing emits one (attribute, value, price) row per
    attribute; sums per group combine on the map side, so the cost is linear in
    listings x attributes whatever the group sizes.
    """
    attributes = attributes or [*CATEGORIES, "year"]
    sold = sold_listings(wide).where(F.col("price").isNotNull())
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    groups = (sold.select(F.col("price").cast("double").alias("p"), F.inline(pairs))
              .groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("ss")))
    per_attr = groups.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between_raw"))
    total = F.col("ss") - F.col("s") * F.col("s") / F.col("n")
    between = F.col("between_raw") - F.col("s") * F.col("s") / F.col("n")
    eta: Column = F.when(total > 0, between / total)
    out = per_attr.select("attribute", "groups", F.col("n").alias("listings"), eta.alias("eta_squared"))
    # One row per attribute: the ranking window sees a handful of rows.
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("eta_squared"))))
