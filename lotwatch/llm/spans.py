"""Where regular expressions match a text, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:long,end:long,value:string>"


def add_spans(df: DataFrame, name: str, pattern: str, text: str = "text", only_if: Column | None = None) -> DataFrame:
    """Add the matches of ``pattern`` as an array of (start, end, value), in order.

    Matches are leftmost and do not overlap; places count characters, the end excluded.
    Spark returns matched values but not their places, so these follow from the lengths
    of the matches and of the pieces between them.  ``only_if`` tells cheaply which texts
    can match at all; a null text has no matches.
    """
    there = F.col(text).isNotNull() if only_if is None else F.coalesce(only_if, F.lit(False))
    values, pieces = f"{name}_values", f"{name}_pieces"
    df = df.withColumn(values, F.when(there, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))))
    df = df.withColumn(pieces, F.when(F.size(values) > 0, F.split(F.col(text), pattern, -1)))

    def extend(done: Column, i: Column) -> Column:
        start = done["at"] + F.length(F.get(pieces, i))
        value = F.get(values, i)
        end = start + F.length(value)
        return F.struct(end.cast("long").alias("at"), F.concat(done["spans"], F.array(
            F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), value.alias("value")))).alias("spans"))

    none = F.expr(f"cast(array() as array<{SPAN}>)")
    placed = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")),
                         extend, lambda done: done["spans"])
    return df.withColumn(name, F.when(F.size(values) > 0, placed).otherwise(none)).drop(values, pieces)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(kind: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
