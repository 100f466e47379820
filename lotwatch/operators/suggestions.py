"""Lookup entries for values that the lookups fail to map, by their closest known spelling.

Two texts within k edits become equal when at most k characters are deleted from each, and
that already shows in their first characters.  So values and spellings are joined on what is
left of their beginnings after deletions, and only those pairs are measured in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.operators import quality
from lotwatch.sources import storage
from lotwatch.sources.tables import Lookups

# Deletions are tried among so many first characters.
BEGINNING = 12


def deletions(text: Column, most: int) -> Column:
    """The first characters of a text, and all that is left of them after up to ``most`` deletions."""
    found = shorter = F.array(F.left(text, F.lit(BEGINNING)))
    without = lambda s: F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(F.left(s, i - 1), F.substring(s, i + 1, F.lit(BEGINNING))))
    for _ in range(most):
        shorter = F.array_distinct(F.flatten(F.transform(F.filter(shorter, lambda s: s != ""), without)))
        found = F.concat(found, shorter)
    return F.array_distinct(found)


def _known_spellings(lookups: Lookups) -> DataFrame:
    """All spellings of the colour, model and trim lookups; trims belong to a model family."""
    part = lambda df, lookup, spelling, category, family=None: df.select(
        F.lit(lookup).alias("lookup"), (F.col(family) if family else F.lit("")).alias("family"), F.col(spelling).alias("spelling"), F.col(category).alias("category"))
    return (part(lookups.color_map, "color", "color", "color_refined").union(part(lookups.model_map, "model", "model", "model_refined"))
            .union(part(lookups.trim_map, "trim", "trim", "trim_refined", "model")).distinct())


def _trim_families(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """The model families that each trim was seen with and is not known in."""
    families = lookups.model_map.select(F.col("model").alias("known"), F.col("model_refined").alias("family")).distinct()
    seen = raw.where("trim IS NOT NULL").select("model", F.col("trim").alias("raw_value")).distinct()
    known = lookups.trim_map.select(F.col("model").alias("family"), F.col("trim").alias("raw_value"))
    return seen.join(families, F.upper("model") == F.col("known")).select("family", "raw_value").distinct().join(known, ["family", "raw_value"], "left_anti")


def lookup_suggestions(raw: DataFrame, lookups: Lookups, max_edits: int = 2, settings: Settings = Settings()) -> DataFrame:
    """For each unmapped colour, model or trim, the known spellings with the fewest edits, ``max_edits`` at most.

    An edit inserts, deletes or replaces one character; case plays no part.  All spellings on a
    tie are given; a value without a close spelling has no row.
    """
    unmapped = quality.unmapped_lookup_values(raw, lookups, settings).where("lookup IN ('color', 'model', 'trim')")
    storage.checkpoint_root(raw.sparkSession)
    unmapped = unmapped.select("lookup", "raw_value", "listings").checkpoint()
    plain = unmapped.where("lookup != 'trim'").withColumn("family", F.lit(""))
    trims = unmapped.where("lookup = 'trim'").join(_trim_families(raw, lookups), "raw_value")
    values = plain.unionByName(trims).withColumn("value", F.lower("raw_value"))
    left = lambda text: F.explode(deletions(F.col(text), max_edits)).alias("left")
    spellings = _known_spellings(lookups).withColumn("known", F.lower("spelling"))
    near = values.select("*", left("value")).join(spellings.select("*", left("known")), ["lookup", "family", "left"])
    near = near.where(F.abs(F.length("value") - F.length("known")) <= max_edits).select(
        "lookup", "raw_value", "listings", "spelling", "category", "value", "known").distinct()
    measured = near.withColumn("edits", F.levenshtein("value", "known", max_edits)).where("edits >= 0")
    fewest = F.min("edits").over(Window.partitionBy("lookup", "raw_value"))
    return measured.withColumn("fewest", fewest).where("edits = fewest").select("lookup", "raw_value", "spelling", "category", "edits", "listings")
