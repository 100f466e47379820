"""Hard negatives for contrastive training: unlike vectors that score almost as high as a like one.

Vectors and anchors meet in blocks.  A block keeps, for each anchor, only what can be among
the first: like vectors at first, and once the anchors' positives are known, the unlike ones
that score in a positive's window.  These pairs are packed into keys of (anchor, descending
score, id) and sorted while they are shuffled.  One pass over the sorted keys opens a window
at each positive and emits the negatives that follow in it; it never holds an anchor's pairs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm import rows

# Like vectors that count as an anchor's positives, and negatives for each of them.
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive's score.
WINDOW = (50, 95)
# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
LARGEST = 1 << 20
# Vectors and anchors that meet in one task, and anchors scored at a time.
VECTOR_ROWS = 20_000
ANCHOR_ROWS = 2_000
SCORED = 100

_NONE = np.iinfo(np.int64).min
_KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63

PAIR = "anchor_id long, score long, vec_id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _usable(df: DataFrame) -> DataFrame:
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    kept = df.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(fine)
    kept = kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", whole).alias("vector")).alias("row"))
    return kept.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _first(key: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the highest keys of each row, without the empty ones."""
    count = min(count, key.shape[1])
    column = np.argpartition(key, key.shape[1] - count, axis=1)[:, key.shape[1] - count:]
    row = np.repeat(np.arange(len(key)), count)
    column = column.ravel()
    some = key[row, column] > _NONE
    return row[some], column[some]


def _scores(left: pa.Table, right: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For some anchors at a time: which, their scores, keys that order these, and whether labels agree.

    ``left`` is sorted by id, so that equal scores have their smaller ids first.
    """
    matrix = lambda table: table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(float)
    vectors, anchors = matrix(left).T, matrix(right)
    label, wanted = left["label"].to_numpy(), right["label"].to_numpy()
    place = np.arange(left.num_rows)[::-1]
    for begin in range(0, len(anchors), SCORED):
        some = slice(begin, begin + SCORED)
        score = (anchors[some] @ vectors).astype(np.int64)
        yield some, score, score * left.num_rows + place, wanted[some, None] == label


def _pairs(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    empty = np.zeros(0, np.int64)
    return pa.table({name: np.concatenate([empty, *column]) for name, column in zip(("anchor_id", "score", "vec_id"), list(zip(*found)) or ([], [], []))})


def _like(left: pa.Table, right: pa.Table, count: int) -> pa.Table:
    """The first like vectors of each anchor in this block."""
    left, found = left.sort_by("vec_id"), []
    if left.num_rows and right.num_rows:
        ids, anchors = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        for some, score, key, like in _scores(left, right):
            row, column = _first(np.where(like & (ids != anchors[some, None]), key, _NONE), count)
            found.append((anchors[some][row], score[row, column], ids[column]))
    return _pairs(found)


def _unlike(left: pa.Table, right: pa.Table, count: int, window: tuple[int, int]) -> pa.Table:
    """The first unlike vectors in each window of each anchor in this block."""
    left, found = left.sort_by("vec_id"), []
    if left.num_rows and right.num_rows:
        ids, anchors, windows = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), right["positives"].to_pylist()
        most = max(map(len, windows))
        # An anchor with fewer positives repeats its last.
        positive = np.array([w + w[-1:] * (most - len(w)) for w in windows], np.int64)
        for some, score, key, like in _scores(left, right):
            kept = []
            for k in range(most):
                limit = positive[some, k, None]
                inside = ~like & (window[0] * limit <= 100 * score) & (100 * score <= window[1] * limit)
                row, column = _first(np.where(inside, key, _NONE), count)
                kept.append(row * left.num_rows + column)
            row, column = np.divmod(np.unique(np.concatenate(kept)), left.num_rows)
            found.append((anchors[some][row], score[row, column], ids[column]))
    return _pairs(found)


def _pack(anchor: int, score: int, vec_id: int, negative: bool) -> bytes:
    """A key whose bytes sort by anchor, then from high to low score, positives first, then by id."""
    return _KEY.pack(anchor + _SIGN, _SIGN - 1 - score, negative, vec_id + _SIGN)


def _emit(keys: Iterator[tuple[bytes, None]], count: int, window: tuple[int, int]) -> Iterator[tuple]:
    """Read sorted keys once: each positive opens a window, and negatives go to all open ones."""
    current, windows = None, []
    for key, _ in keys:
        anchor, below, negative, vec_id = _KEY.unpack(key)
        score, vec_id = _SIGN - 1 - below, vec_id - _SIGN
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        for opened in windows:
            if window[0] * opened[1] <= 100 * score <= window[1] * opened[1]:
                opened[2] += 1
                yield anchor - _SIGN, opened[0], opened[2], vec_id, opened[1], score
        windows = [w for w in windows if w[2] < count and window[0] * w[1] <= 100 * score]


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its positives, the first unlike vectors in the positive's window.

    Both tables have ``vec_id``, ``embedding`` and ``label``.  A score is the inner product of
    vectors whose components x became floor(256 * x), at most 2**20 in size; higher scores come
    first, equal ones by ``vec_id``.  An anchor's positives are the first other vectors of its
    label.  A negative has another label and scores within ``window`` percent of the positive.

    Rows with a null id, label or vector, or a null or non-finite component, take no part, nor
    do vectors of another length than most.  Of rows that repeat an id, the least by label and
    vector counts.  An anchor without positives, or without negatives in a window, has no rows.
    """
    spark = vectors.sparkSession
    vectors, anchors = rows.stored(_usable(vectors), "vectors"), rows.stored(_usable(anchors), "anchors")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, count = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    vectors, anchors = vectors.where(F.size("vector") == length), anchors.where(F.size("vector") == length)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(count // VECTOR_ROWS, min(tasks, count // 1000)) + 1
    blocks = anchors.count() // ANCHOR_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("*", dealt(parts).alias("part"), every(blocks).alias("block")).groupBy("part", "block")

    def meet(asked: DataFrame, compare) -> DataFrame:
        right = asked.select("*", every(parts).alias("part"), dealt(blocks).alias("block")).groupBy("part", "block")
        return left.cogroup(right).applyInArrow(compare, PAIR)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    like = meet(anchors, lambda a, b: _like(a, b, positives)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    like = rows.stored(like.drop("rank"), "positives")
    known = like.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    unlike = meet(anchors.join(known, "vec_id"), lambda a, b: _unlike(a, b, negatives, window))
    pairs = like.withColumn("negative", F.lit(False)).union(unlike.withColumn("negative", F.lit(True)))
    packed = pairs.rdd.map(lambda r: (_pack(r.anchor_id, r.score, r.vec_id, r.negative), None))
    ordered = packed.repartitionAndSortWithinPartitions(tasks, lambda key: int.from_bytes(key[:8], "big"))
    return spark.createDataFrame(ordered.mapPartitions(lambda keys: _emit(keys, negatives, window)), RESULT)
