"""Nearest vectors by multiprobe p-stable hashing.

Random projections cut the space into cells.  For a query, the cells around its own are
visited in the order in which they are likely to hold near vectors; what several such
tables turn up is ranked by the exact cosine.  A query whose cells hold too few vectors is
compared with all of them, and an exact search compares every query with all of them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows

NEIGHBOURS = 5
# Hash tables, projections in each, width of a cell in standard deviations of a projection.
TABLES = 16
PROJECTIONS = 6
CELL_WIDTH = 1.2
# Cells visited in each table.
PROBES = 150
# Vectors indexed, and queries answered, in one task.
INDEX_ROWS = 20_000
QUERY_ROWS = 2_000

_MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


def _cells(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each unit vector along each projection, and its place inside the cell."""
    random = np.random.default_rng(seed)
    projected = vectors @ random.standard_normal((vectors.shape[1], PROJECTIONS)) * np.sqrt(1 / CELL_WIDTH**2)
    projected += random.random(PROJECTIONS)
    cell = np.floor(projected)
    return cell.astype(np.int64), projected - cell


def _code(cells: np.ndarray) -> np.ndarray:
    """One number for each combination of cells."""
    return ((np.clip(cells, -500, 500) + 512) << (10 * np.arange(PROJECTIONS))).sum(axis=-1)


class ProbeIndex:
    """Hash tables over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.tables = []
        for seed in range(TABLES):
            codes, bucket = np.unique(_code(_cells(vectors, seed)[0]), return_inverse=True)
            self.tables.append((codes, bucket))

    def candidates(self, queries: np.ndarray, probes: int = PROBES) -> np.ndarray:
        """For each query, which vectors lie in the cells that it visits."""
        found = np.zeros((len(queries), len(self.tables[0][1])), bool)
        for seed, (codes, bucket) in enumerate(self.tables):
            cell, place = _cells(queries, seed)
            # Squared distance from the query to the near side of each cell around it.
            gap = np.stack([place, np.zeros_like(place), 1 - place]) ** 2
            far = sum(gap[_MOVES[:, k] + 1, :, k] for k in range(PROJECTIONS)).T
            order = np.argpartition(far, min(probes, len(_MOVES)) - 1, axis=1)[:, :probes]
            visited = _code(cell[:, None, :] + _MOVES[order])
            at = np.minimum(np.searchsorted(codes, visited), len(codes) - 1)
            hit = np.zeros((len(queries), len(codes)), bool)
            row, column = np.nonzero(codes[at] == visited)
            hit[row, at[row, column]] = True
            found |= hit[:, bucket]
        return found


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int,
            exact: bool = False) -> list[np.ndarray]:
    """Nearest found vectors of each query: arrays of query id, vector id and cosine."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    unit, query_length = vectors / length[:, None], np.sqrt((queries ** 2).sum(axis=1))
    index = None if exact else ProbeIndex(unit)
    # So many rows hold ``count`` different ids, however the ids repeat.
    enough = count * int(np.unique(ids, return_counts=True)[1].max())
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for begin in range(0, len(queries), 100):
        some = slice(begin, begin + 100)
        wanted = queries[some] / query_length[some, None]
        others = ids != query_ids[some, None]
        found = index.candidates(wanted) & others if index else others
        # Where the visited cells hold too few vectors, all of them are candidates.
        found = found | others & (found.sum(axis=1, keepdims=True) < enough)
        rough = np.where(found, wanted @ unit.T, -np.inf)
        for k, near in enumerate(rough):
            chosen = np.flatnonzero(found[k])
            if len(chosen) > enough:
                least = np.partition(near[chosen], -enough)[-enough]
                chosen = chosen[near[chosen] >= least - 1e-9]
            # Summed row by row, equal vectors get equal scores wherever they stand.
            cosine = (vectors[chosen] * queries[begin + k]).sum(axis=1) / (length[chosen] * query_length[begin + k])
            ranked = np.lexsort((ids[chosen], -cosine))
            best = ranked[np.sort(np.unique(ids[chosen][ranked], return_index=True)[1])[:count]]
            parts.append((np.full(len(best), query_ids[begin + k]), ids[chosen][best], cosine[best]))
    return [np.concatenate(column) for column in zip(*parts)]


def _matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def search(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, exact: bool = False) -> DataFrame:
    """The ``count`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    An ``exact`` search ranks all vectors for every query; otherwise a near one that shares
    no visited cell with the query can be missed (fewer than one in ten on hard data).
    A query has fewer rows only if there are fewer other vectors.  Rows that repeat an id
    count as one vector, as near as the nearest of them, among vectors and queries alike.
    Both tables have ``vec_id`` and ``embedding``; a query does not find its own id.
    Nearness is the cosine in double precision; equal ones rank by ``vec_id``.  Vectors
    that are null or zero, or hold null or non-finite components, take no part, nor do
    those of another length than most.  The cells of a hard case hold about half of all
    vectors, so the work grows with queries times vectors; both are cut into blocks of
    bounded size that are searched in parallel.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL").where(fine)

    vectors, queries = rows.stored(usable(vectors), "vectors"), rows.stored(usable(queries), "queries")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions, rows_in = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    vectors, queries = vectors.where(F.size("vector") == dimensions), queries.where(F.size("vector") == dimensions)
    parts = -(-rows_in // INDEX_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", every(parts).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            found = nearest(left["vec_id"].to_numpy(), _matrix(left, dimensions), right["vec_id"].to_numpy(), _matrix(right, dimensions), count, exact)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = indexed.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(within, "query_id long, vec_id long, score double")
    # Each part of the index gives a query, and each repetition of its row, at most ``count`` rows.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, count)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.below")).alias("score"))
