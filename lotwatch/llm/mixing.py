"""Mix the sources of a corpus to target weights, to the word.

Every document gets a random but repeatable place within its source.  Documents sorted
by place are read until the source's budget of words is spent; a budget above the
source's size reads it again from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.llm import rows

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
# No source is read more often than this.
MAX_EPOCHS = 3
# A word is a run of anything but space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """Text that sorts as the source does by code point, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def running_totals(df: DataFrame, order: list[str], group: str, values: list[str]) -> DataFrame:
    """Add ``before_<value>``: the sum of the values of earlier rows of the same group.

    ``order`` begins with ``group``, a string that is never null.  The rows are
    range-sorted, so a large group spreads over many partitions; each partition sums its
    own rows, and the sums of whole partitions tell where the next ones start.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, carried = TaskContext.get().partitionId(), None, [0] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch[group].dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False)
            begins = np.flatnonzero(np.diff(codes, prepend=-1))
            lengths = np.diff(np.append(begins, len(codes)))
            columns = []
            for i, value in enumerate(values):
                total = np.cumsum(batch[value].to_numpy(zero_copy_only=False))
                start = np.concatenate([[0], total[begins[1:] - 1]])
                if names.dictionary[int(codes[0])].as_py() == last:
                    start[0] = -carried[i]
                columns.append(pa.array(total - np.repeat(start, lengths) - batch[value].to_numpy(zero_copy_only=False), pa.int64()))
                carried[i] = int(total[-1] - start[-1])
            last = names.dictionary[int(codes[-1])].as_py()
            yield pa.record_batch([*batch.columns, *columns, pa.array(np.full(len(codes), part), pa.int32())],
                                  names=[*batch.schema.names, *(f"within_{v}" for v in values), "part"])

    added = ", ".join(f"within_{v} long" for v in values)
    schema = T.StructType([*ranged.schema.fields, *rows.fields(f"{added}, part int")])
    summed = rows.stored(ranged.mapInArrow(within, schema), "running-totals")
    # One row for each partition that a group reaches into: few enough for one task a group.
    parts = summed.groupBy(group, "part").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(group, "part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"parts_{v}") for v in values])
    # Its stored size is known when the join is planned, so the rows themselves stay in place.
    earlier = rows.stored(earlier, "earlier-parts")
    return summed.join(earlier, [group, "part"]).select(
        *df.columns, *[(F.col(f"within_{v}") + F.col(f"parts_{v}")).alias(f"before_{v}") for v in values])


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``target``.

    The sources share the words of the whole corpus by weight.  No target exceeds
    ``MAX_EPOCHS`` times its source's size; what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns({"all": F.lit("0"), "one": F.lit(1).cast("long")})
    ranked = running_totals(sources, ["all", "source_key"], "all", ["one"])
    weight = F.element_at(F.array(*[F.lit(w).cast("long") for w in WEIGHTS]), (F.col("before_one") % len(WEIGHTS) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_EPOCHS)
    ranked = ranked.withColumn("full_at", F.col("most") / F.col("weight"))
    # Sources fill up in the order of ``full_at``, the words per unit of weight that fill
    # them.  The first that does not fill up fixes that level for all later ones.
    filled = running_totals(ranked.drop("one", "before_one"), ["all", "full_at", "source_key"], "all", ["most", "weight"])
    total = ranked.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    filled = filled.crossJoin(F.broadcast(total)).withColumn(
        "level", (F.col("words") - F.col("before_most")) / (F.col("weights") - F.col("before_weight")))
    level = filled.where("level < full_at").agg(F.min_by("level", F.struct("full_at", "source_key")).alias("final"))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("most")))
    return filled.crossJoin(F.broadcast(level)).select("source_key", "source_size", target.alias("target"))


def place_in_mix(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Add to the carried rows ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``carried`` names the columns to carry (all, if not given).

    The places depend on id and text alone, so reruns agree.  A null or empty text has no
    words and none are taken; rows without source form a source of their own, the last;
    repeated rows count each.
    """
    sized = rows.carry(docs, carried, source_key=source_key(F.col("source")),
                       size=F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                       place=F.xxhash64(F.col("doc_id"), F.col("text")), tie=F.col("doc_id"))
    placed = running_totals(sized, ["source_key", "place", "tie", "size"], "source_key", ["size"])
    targets = rows.stored(source_targets(placed), "source-targets")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("before_size")))
    return placed.join(targets, "source_key").withColumn("taken", (epochs * F.col("size") + rest).cast("long"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document, how many of its words the mix takes."""
    return place_in_mix(docs, ["doc_id"]).select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus, in the columns of ``docs``.

    A document stands as often as its source is read; the one at which a budget ends
    stands once more with just the words that are left.  ``n_chars`` follows the text.
    """
    mixed = place_in_mix(docs).where("taken > 0")
    rest = F.col("taken") % F.col("size")
    whole = F.array_repeat(F.lit(-1).cast("long"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    mixed = mixed.withColumn("words", F.explode(F.concat(whole, F.when(rest > 0, F.array(rest)).otherwise(F.expr("cast(array() as array<long>)")))))
    text = F.col(f"{rows.ROW}.text")
    begins = F.regexp_extract_all(text, F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("words").cast("string"), F.lit("}+")), F.lit(0))
    cut = F.when(F.col("words") < 0, text).otherwise(begins[0])
    replaced = {"text": cut}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.when(F.col("words") < 0, F.col(f"{rows.ROW}.n_chars")).otherwise(
            F.length(cut).cast(docs.schema["n_chars"].dataType))
    return rows.restore(mixed, **replaced)
