"""Link documents whose sets of three-word shingles overlap by 90% or more.

The join treats small and large sets in two ways.  Sets that overlap by 90% differ in few
shingles, and that bounds where their common ones can be:

- A small set lists all subsets of six among its first shingles (by hash).  Two linked sets
  have their first six common shingles there, so they share a subset.
- A large set deals its shingles into a few more cells than two linked sets can differ in.
  Some cells are then equal in both, so one scan of the inverted lists of cells meets every
  partner.  A cell holds several shingles, which texts that only share a passage rarely agree in.

Many small subsets cost more than a few lists, and lists of small cells bring chance
partners; the size at which one way becomes cheaper is found from the sizes in the corpus.
Documents that meet in a subset or list are compared shingle by shingle.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import near_duplicates, rows, words
from lotwatch.llm.components import connected_components

SHINGLE_WORDS = 3
SIMILARITY = 0.9
SUBSET = 6
# Cells beyond those that linked sets can differ in.
SPARE_CELLS = 3
# What a list of a single shingle costs in chance partners, next to an entry of a list.
CHANCE_COST = 20
# Sizes at which small sets may end.
BOUNDARIES = (9, 19, 29, 39, 49, 59)


def shingle_sets(run: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text, shingle, times it occurs), sorted."""
    data, offsets = words.text_bytes(run)
    split = words.split_words(words.lower_ascii(data), offsets, words.VISIBLE)
    return words.distinct_shingles(*words.shingles(split, words.hash_words(split), SHINGLE_WORDS))


@functools.lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Least size of each size class.  Linked sets are in the same class or in neighbouring ones."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(math.ceil(least[-1] / SIMILARITY) + 1)
    return np.array(least)


def _cells(size_class: np.ndarray) -> np.ndarray:
    """Number of cells of a size class: more than the shingles that linked sets differ in."""
    largest = _classes()[size_class + 1] - 1
    return (largest * (1 - SIMILARITY) / SIMILARITY + 1e-9).astype(np.int64) + 1 + SPARE_CELLS


def _subsets(size: int) -> int:
    return math.comb(size // 10 + SUBSET, SUBSET)


def choose_boundary(sizes: dict[int, int]) -> int:
    """Largest size of a small set, so that the listed subsets, cells and chance partners cost least."""
    def listed(size: int) -> float:
        own = np.searchsorted(_classes(), size, "right") - 1
        cells = _cells(np.array([own, own + 1]))
        return float((cells * (1 + CHANCE_COST * size / cells * np.exp(-size / cells))).sum())

    def cost(boundary: int) -> float:
        return sum(n * (_subsets(size) if size <= boundary else listed(size)) for size, n in sizes.items() if size > 8)

    return min(BOUNDARIES, key=cost)


def _subset_keys(shingle: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of small sets: (text, key)."""
    for spare in np.unique(size // 10):
        some = np.flatnonzero(size // 10 == spare)
        begin = shingle[first[some][:, None] + np.arange(spare + SUBSET)]
        key = np.zeros((len(some), math.comb(int(spare) + SUBSET, SUBSET)), np.uint64)
        chosen = np.array(list(itertools.combinations(range(int(spare) + SUBSET), SUBSET)))
        for place in chosen.T:
            key = words.mix(key + begin[:, place])
        yield np.repeat(some, key.shape[1]), key.ravel()


def _cell_keys(text_of: np.ndarray, shingle: np.ndarray, size_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of large sets: (text, content of each cell that is not empty)."""
    cells = _cells(size_class)
    first = np.cumsum(cells) - cells
    seed = words.mix(size_class.astype(np.uint64) + np.uint64(1))
    place = words.mix(shingle ^ seed[text_of]) >> np.uint64(32)
    slot = first[text_of] + (place * cells[text_of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content = np.zeros(int(cells.sum()), np.uint64)
    np.add.at(content, slot, words.mix(shingle))
    owner = np.repeat(np.arange(len(cells)), cells)
    cell = np.arange(len(content)) - first[owner]
    filled = np.flatnonzero(np.bincount(slot, minlength=len(content)))
    return owner[filled], words.mix(content + words.mix(seed[owner] + cell.astype(np.uint64)))[filled]


def list_keys(text_of: np.ndarray, shingle: np.ndarray, texts: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The subsets and cells that each text is listed under: (text, key), sorted by text."""
    size = np.bincount(text_of, minlength=texts)
    first = np.cumsum(size) - size
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    small = np.flatnonzero((size >= 9) & (size <= boundary))
    found += [(small[text], key) for text, key in _subset_keys(shingle, first[small], size[small])]
    # Small sets near the boundary may have a large partner.
    large = np.flatnonzero((size > 8) & (size >= SIMILARITY * (boundary + 1) - 1e-9))
    own = np.searchsorted(_classes(), size[large], "right") - 1
    place = np.full(texts, -1)
    place[large] = np.arange(len(large))
    among = place[text_of] >= 0
    for size_class in (own, own + 1) if len(large) else ():
        text, key = _cell_keys(place[text_of[among]], shingle[among], size_class)
        found.append((large[text], key))
    text, key = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], key[order]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set."""
    for batch in batches:
        for at, run in words.text_runs(batch["text"]):
            text_of, shingle, _ = shingle_sets(run)
            begins = np.flatnonzero(np.diff(text_of, prepend=-1))
            digests = []
            for salt in (1 << 50, 1 << 51):
                digest = np.zeros(len(run), np.uint64)
                digest[text_of[begins]] = np.add.reduceat(words.mix(shingle + np.uint64(salt)), begins) if len(begins) else 0
                digests.append(pa.array(digest.view(np.int64)))
            yield pa.record_batch([batch["doc_id"].slice(at, len(run)), pa.array(np.bincount(text_of, minlength=len(run)).astype(np.int64)), *digests],
                                  names=["doc_id", "n_shingles", "digest", "digest_2"])


def _listed(batches: Iterator[pa.RecordBatch], boundary: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, run in words.text_runs(batch["text"]):
            text_of, shingle, _ = shingle_sets(run)
            text, key = list_keys(text_of, shingle, len(run), boundary)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(run)))]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(key.view(np.int64)))
            yield pa.record_batch([batch["doc_id"].slice(at, len(run)), keys], names=["doc_id", "keys"])


def link_documents(docs: DataFrame) -> DataFrame:
    """Groups of linked documents: ``doc_id``, ``n_shingles`` and ``component_id``, the least id of the group.

    Words are runs of anything but white space, with A-Z in lower case.  A text of one or two
    words is one shingle; one without words (null and empty texts too) has none and stays alone.
    Rows that repeat an id count as one document with the links of all of them and the largest
    ``n_shingles``; rows without id are left out.  A link between different sets at exactly
    90% is missed with a chance below one in a hundred million.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sets = rows.stored(docs.mapInArrow(_sets, "doc_id long, n_shingles long, digest long, digest_2 long"), "shingle-sets")
    sizes = {r["size"]: r["n"] for r in sets.groupBy(F.least("n_shingles", F.lit(BOUNDARIES[-1] + 1)).cast("int").alias("size")).agg(F.count("*").alias("n")).collect()}
    boundary = choose_boundary(sizes)
    # One document stands for all that have the same set.
    same = sets.where("n_shingles > 0").groupBy("digest", "digest_2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = rows.stored(sets.join(same.where("n > 1"), ["digest", "digest_2"]).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "equal-sets")
    heads = same.select(F.col("first").alias("doc_id"))
    listed = docs.mapInArrow(lambda batches: _listed(batches, boundary), "doc_id long, keys array<long>").where(F.size("keys") > 0)
    listed = rows.stored(listed.join(heads, "doc_id", "left_semi"), "listed-sets").select("doc_id", F.explode("keys").alias("key"))
    lists = listed.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last")
    met = listed.join(lists, "key").where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    areas = rows.stored(connected_components(met), "met-documents")
    similar = functools.partial(near_duplicates.similar_sets, sets=shingle_sets, similarity=SIMILARITY)
    links = near_duplicates.similar_pairs(docs, areas, similar).union(copies)
    groups = connected_components(links)
    return sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
