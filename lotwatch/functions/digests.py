"""Short stand-ins for wide rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> list[Column]:
    """Two numbers (128 bits) that are equal for rows with equal values in ``columns``, NULLs included.

    Grouping by them instead of by the values keeps wide texts out of shuffles and hash tables.
    """
    # The hash skips NULLs, so each value comes with a mark that tells whether it is there.
    marked = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*marked).alias("_digest_a"), F.xxhash64(*reversed(marked)).alias("_digest_b")]
