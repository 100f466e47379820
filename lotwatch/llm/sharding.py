"""Cut a corpus into shards of bounded size by extendible hashing.

A shard is a bucket of all rows whose hash begins with certain bits.  Only a bucket that
is too large splits on its next bit, so the directory of buckets is no deeper than the
data ask for, and a row's shard follows from its hash and the directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows

SHARD_BYTES = 64 * 1024 * 1024
# Rows that repeat a key share its first bits; these last ones tell them apart.
ROW_BITS = 24
# Bits by which one pass over the rows can deepen the directory.
STEP_BITS = 16


def _prefix(hashed: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits (at most 63) of a 63-bit hash."""
    return F.call_function("shiftright", hashed, (F.lit(63) - bits).cast("int"))


def _hash(key: str) -> Column:
    spread = F.call_function("shiftrightunsigned", F.xxhash64(F.col(key)), F.lit(1))
    low = (1 << ROW_BITS) - 1
    return spread.bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))


def build_directory(hashed: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Buckets for rows of ``hash`` and ``bytes``, as (bits, table) per pass.

    A table maps the first ``bits`` bits of a hash (``cell``) to the depth of its bucket;
    cells that need more bits are in the next table.  A bucket splits while it holds more
    than ``max_bytes`` and more than one hash.
    """
    total = hashed.agg(F.sum("bytes")).first()[0] or 0
    # Cells are finer than buckets: about 32 to a full one.
    bits, step = 0, min(STEP_BITS, 5 + max(0, math.ceil(math.log2(max(total, 1) / max_bytes))))
    tables = []
    while True:
        done, bits = bits, min(63, bits + step)
        cells = rows.stored(hashed.groupBy(_prefix(F.col("hash"), bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")), "shard-cells")
        depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(done), F.lit(bits))))
        depths = depths.withColumn("bucket", F.call_function("shiftright", "cell", F.lit(bits) - F.col("depth")))
        buckets = depths.groupBy("depth", "bucket").agg(
            F.sum("bytes").alias("bucket_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        fitting = buckets.where((F.col("bucket_bytes") <= max_bytes) | (F.col("low") == F.col("high")) | (F.lit(bits) == 63) & (F.col("depth") == 63))
        found = depths.select("cell", "depth", "bucket").join(fitting, ["depth", "bucket"]).groupBy("cell").agg(
            F.min_by(F.struct("depth", "bucket_bytes"), "depth").alias("bucket"))
        found = rows.stored(found.select("cell", "bucket.depth", F.col("bucket.bucket_bytes").alias("shard_bytes")), "shard-directory")
        tables.append((bits, found))
        open_cells = cells.join(found, "cell", "left_anti")
        count, largest = open_cells.agg(F.count("*"), F.max("bytes")).first()
        if bits == 63 or not count:
            return tables
        hashed = hashed.withColumn("cell", _prefix(F.col("hash"), bits)).join(open_cells, "cell", "left_semi").drop("cell")
        # A few open cells may take many bits; many take only what the largest needs.
        step = min(STEP_BITS, max(5 + math.ceil(math.log2(largest / max_bytes)), STEP_BITS - count.bit_length()))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id", text: str = "text",
                  carried: list[str] | None = None) -> DataFrame:
    """Add to the carried rows ``shard`` (the bits of its bucket), ``shard_bytes`` and the row's ``bytes``.

    Sizes are UTF-8 bytes of the text; a null text has none.  No shard exceeds
    ``max_bytes``, but for a single row that is larger.  Rows with the same key stay
    together unless their bucket is too large.  If all rows fit into one shard, its name
    is ``all``.
    """
    placed = rows.stored(rows.carry(docs, carried, hash=_hash(key),
                                    bytes=F.coalesce(F.octet_length(text), F.lit(0)).cast("long")), "shard-rows")
    found = placed
    depth, size = F.lit(None).cast("int"), F.lit(None).cast("long")
    for number, (bits, table) in enumerate(build_directory(placed.select("hash", "bytes"), max_bytes)):
        cell = f"cell_{number}"
        table = table.select(F.col("cell").alias(cell), F.col("depth").alias(f"depth_{number}"), F.col("shard_bytes").alias(f"size_{number}"))
        found = found.withColumn(cell, _prefix(F.col("hash"), bits)).join(table, cell, "left")
        depth, size = F.coalesce(depth, f"depth_{number}"), F.coalesce(size, f"size_{number}")
    bits = F.lpad(F.bin(_prefix(F.col("hash"), depth)), depth, F.lit("0"))
    return found.select(rows.ROW, F.when(depth == 0, "all").otherwise(bits).alias("shard"), size.alias("shard_bytes"), "bytes")


def shard_report(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per document, its size and shard, and the shard's size."""
    return assign_shards(docs, max_bytes, carried=["doc_id"]).select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), "shard", "bytes", "shard_bytes")


def add_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents with their ``shard`` (which replaces an earlier column of that name)."""
    kept = [f"`{c}`" for c in docs.columns if c != "shard"]
    return rows.restore(assign_shards(docs.select(*kept), max_bytes), "shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
