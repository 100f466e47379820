"""Group documents that share at least 80% of their five-word shingles.

ProbMinHash signatures propose candidates: the shingles of a document arrive at random
times, more frequent ones earlier, and each of the signature's registers keeps the first
that reaches it.  Two documents agree in a register with the chance of their probability
Jaccard similarity.  A second signature takes all shingles as equally frequent, so it agrees
with the chance of the sets' similarity however often passages repeat.  Bands of registers that agree join documents into neighbourhoods;
within those, the shingles themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows, words
from lotwatch.llm.components import connected_components
from lotwatch.sources import storage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Of pairs at 80% similarity, one in 800 agrees in no band; at 85%, one in 100,000.
BANDS = 36
BAND_REGISTERS = 8
# Texts that are compared at once, by number and bytes.
BLOCK_TEXTS = 800
BLOCK_BYTES = 8_000_000
# Largest table of candidate ids that is broadcast.
BROADCAST_ROWS = 1_000_000

LINK = "a long, b long"


def _split(run: pa.Array) -> words.Words:
    data, offsets = words.text_bytes(run)
    return words.split_words(words.lower_latin(data), offsets, words.ALPHANUMERIC)


def shingle_sets(run: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text, 48-bit shingle, times it occurs), sorted."""
    split = _split(run)
    return words.distinct_shingles(*words.shingles(split, words.hash_words(split), SHINGLE_WORDS))


def _signatures(text_of: np.ndarray, shingle: np.ndarray, times: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash: for each text and register, the shingle that reaches it first.

    Each shingle is a Poisson process of arrivals at random registers, with a rate that
    grows with the logarithm of its frequency.  A process ends as soon as it is later
    than all registers of its text.
    """
    registers = BANDS * BAND_REGISTERS
    earliest = np.full(n_texts * registers, np.inf)
    first = np.zeros(n_texts * registers, np.uint64)
    pace = 1 / (1 + np.log(times))
    clock = np.zeros(len(shingle))
    active = np.arange(len(shingle))
    arrival, burst = 0, 1
    while len(active):
        number = np.arange(arrival + 1, arrival + burst + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = words.mix(shingle[active][:, None] ^ number)
        wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) * pace[active][:, None]
        when = clock[active][:, None] + np.cumsum(wait, axis=1)
        register = (words.mix(draw) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)
        slot = text_of[active][:, None] * registers + register.astype(np.int64)
        sooner = when < earliest[slot]
        slot, moment = slot[sooner], when[sooner]
        np.minimum.at(earliest, slot, moment)
        won = moment == earliest[slot]
        first[slot[won]] = np.broadcast_to(shingle[active][:, None], when.shape)[sooner][won]
        clock[active] = when[:, -1]
        last = earliest.reshape(n_texts, registers).max(axis=1)
        active = active[when[:, -1] < last[text_of[active]]]
        arrival += burst
        # Few shingles are left in the end, and those take many arrivals each.
        burst = int(np.clip(20_000 // max(len(active), 1), 1, 256))
    return first.reshape(n_texts, registers)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One number for the registers of each band."""
    bands = np.zeros((len(signature), BANDS), np.uint64)
    for k in range(BAND_REGISTERS):
        bands = words.mix(bands + signature[:, k::BAND_REGISTERS] + np.uint64(1))
    return words.mix(bands + np.arange(BANDS, dtype=np.uint64))


def _all_bands(text_of: np.ndarray, shingle: np.ndarray, times: np.ndarray, n_texts: int) -> pa.ListArray:
    """Bands of each text with equally frequent shingles, and those that differ by frequency."""
    equal = _bands(_signatures(text_of, shingle, np.ones_like(times), n_texts))
    # Without repeated shingles both signatures are the same.
    repeats = np.unique(text_of[times > 1])
    some = np.isin(text_of, repeats)
    weighted = _bands(_signatures(np.searchsorted(repeats, text_of[some]), shingle[some], times[some], len(repeats)))
    differs = weighted != equal[repeats]
    owner = np.concatenate([np.repeat(np.arange(n_texts), BANDS), repeats[np.nonzero(differs)[0]]])
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([equal.ravel(), weighted[differs]])[order].view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, run in words.text_runs(batch["text"]):
            text_of, shingle, times = shingle_sets(run)
            begins = np.flatnonzero(np.diff(text_of, prepend=-1))
            present = text_of[begins]
            place = np.zeros(len(run), np.int64)
            place[present] = np.arange(len(present))
            digest = [np.add.reduceat(words.mix(shingle + np.uint64(salt)), begins).view(np.int64) if len(begins)
                      else np.zeros(0, np.int64) for salt in (1 << 50, 1 << 51)]
            yield pa.record_batch([
                batch["doc_id"].slice(at, len(run)).take(pa.array(present)), pa.array(digest[0]), pa.array(digest[1]),
                _all_bands(place[text_of], shingle, times, len(present))],
                names=["doc_id", "digest", "digest2", "bands"])


def similar_sets(run: pa.Array, sets=shingle_sets, similarity: float = SIMILARITY) -> np.ndarray:
    """For each text, the first text of its group: texts joined by similar pairs."""
    text_of, shingle, _ = sets(run)
    size = np.bincount(text_of, minlength=len(run)).astype(np.float32)
    _, column, spread = np.unique(shingle, return_inverse=True, return_counts=True)
    common = np.cumsum(spread > 1) - 1
    kept = spread[column] > 1
    text_of, column = text_of[kept], common[column[kept]]
    order = np.argsort(column, kind="stable")
    text_of, column = text_of[order], column[order]
    shared = np.zeros((len(run), len(run)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        some = slice(*np.searchsorted(column, [begin, begin + 4096]))
        has = np.zeros((len(run), 4096), np.float32)
        has[text_of[some], column[some] - begin] = 1
        shared += has @ has.T
    pairs = np.nonzero(shared >= similarity * (size[:, None] + size - shared).astype(float) - 1e-3)
    group = np.arange(len(run))
    while True:
        lower = group.copy()
        np.minimum.at(lower, pairs[0], group[pairs[1]])
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _compare(table: pa.Table, similar) -> pa.Table:
    """Links between similar texts of each neighbourhood: each text to the first of its group."""
    table = table.sort_by([("area", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    area = table["area"].to_numpy()
    bounds = np.append(np.flatnonzero(np.append(True, area[1:] != area[:-1])[:len(area)]), len(area))
    ids = table["doc_id"].to_numpy()
    texts = table["text"].combine_chunks().cast(pa.large_string())
    a, b = [], []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        group = similar(texts.slice(begin, end - begin))
        linked = group != np.arange(len(group))
        a.append(ids[begin:end][linked])
        b.append(ids[begin:end][group[linked]])
    empty = np.zeros(0, np.int64)
    return pa.table({"a": np.concatenate([empty, *a]), "b": np.concatenate([empty, *b])})


def _blocks(texts: Column, size: Column) -> Column:
    """How many blocks so many texts and bytes are cut into."""
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES)).cast("int")


def similar_pairs(docs: DataFrame, areas: DataFrame, similar=similar_sets) -> DataFrame:
    """Links (a, b) that join all similar documents of each neighbourhood.

    ``areas`` maps a ``node`` (document id) to its neighbourhood (``component``); ``similar``
    groups the texts of one.

    Small neighbourhoods are compared many at a time; one that is too large for a task is
    left to :func:`_links_in_large_areas`.
    """
    near = storage.bounded_broadcast(areas, BROADCAST_ROWS)
    texts = rows.stored(docs.join(near, F.col("doc_id") == F.col("node")).select("doc_id", "text", F.col("component").alias("area")), "near-texts")
    sized = texts.groupBy("area").agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"))
    sized = rows.stored(sized.withColumn("blocks", _blocks(F.col("n"), F.col("bytes"))), "near-sizes")
    n, size = sized.where("blocks = 1").agg(F.sum("n"), F.sum("bytes")).first()
    packs = max((n or 0) // BLOCK_TEXTS, (size or 0) // BLOCK_BYTES) + 1
    small = texts.join(sized.where("blocks = 1").select("area"), "area")
    found = small.groupBy(F.pmod(F.xxhash64("area"), F.lit(packs)).alias("pack")).applyInArrow(lambda table: _compare(table, similar), LINK)
    large = sized.where("blocks > 1").select("area")
    return found if large.isEmpty() else found.union(_links_in_large_areas(texts.join(large, "area").select("area", "doc_id", "text"), similar))


def _links_in_large_areas(texts: DataFrame, similar) -> DataFrame:
    """Links of neighbourhoods that are cut into blocks, each compared in a task of its own.

    Texts that are similar within a block form a group, and from then on one of them stands
    for it: comparing these in turn soon joins the copies of a text, however many.  What is
    left are pairs of different groups.  Mostly that is one large group and a few others, so
    only the others meet every block.
    """
    links, heads, count, turn = None, texts, texts.count(), 0
    while True:
        sized = rows.stored(heads.groupBy("area").agg(_blocks(F.count("*"), F.sum(F.octet_length("text"))).alias("blocks")), "area-sizes")
        block = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.col("blocks")).alias("block")
        found = heads.join(sized, "area").select("area", "doc_id", "text", block).groupBy("area", "block").applyInArrow(lambda table: _compare(table, similar), LINK)
        links = rows.stored(found if links is None else links.union(found), "area-links")
        groups = connected_components(links)
        grouped = texts.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "area", "doc_id", "text", F.coalesce("component", "doc_id").alias("group"))
        heads = rows.stored(grouped.where("doc_id = group").select("area", "doc_id", "text"), "area-heads")
        before, count, turn = count, heads.count(), turn + 1
        if 2 * count > before:
            break
    sizes = grouped.groupBy("area", "group").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    areas = sizes.groupBy("area").agg(F.max(F.struct("n", "bytes", "group")).alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    areas = rows.stored(areas.where("n > main.n").select(
        "area", F.col("main.group").alias("main"), _blocks(F.col("main.n"), F.col("main.bytes")).alias("main_blocks"),
        _blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("other_blocks")), "open-areas")
    # Blocks of the other groups come first and meet all blocks; those of the main group meet only them.
    is_main, spread = F.col("group") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(is_main, F.col("other_blocks") + F.pmod(spread, F.col("main_blocks"))).otherwise(F.pmod(spread, F.col("other_blocks")))
    meets = F.sequence(F.lit(0), F.col("other_blocks") - 1 + F.when(is_main, 0).otherwise(F.col("main_blocks")))
    pairs = grouped.join(areas, "area").select("area", "doc_id", "text", block.alias("block"), F.explode(meets).alias("other"))
    return links.union(pairs.groupBy("area", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                       .applyInArrow(lambda table: _compare(table, similar), LINK))


def find_classes(docs: DataFrame) -> DataFrame:
    """The class of each document: ``doc_id``, ``class_id`` (the least id of the class).

    Classes are the connected groups of documents whose sets of five-word shingles have a
    Jaccard similarity of at least 0.8.  Case and punctuation do not count.  A text of
    fewer than five words is one shingle; a text without words (null and empty ones
    included) is alone in its class.  Rows that repeat an id count as one document; rows
    without id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = rows.stored(docs.mapInArrow(_sign, "doc_id long, digest long, digest2 long, bands array<long>"), "signatures")
    # Copies have equal digests; only the first of them goes on.
    copies = signed.groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copied = rows.stored(signed.join(copies.where("n > 1"), ["digest", "digest2"]).where("doc_id != first").select("doc_id", "digest", "digest2", "first").distinct(), "copies")
    # Other texts under a copy's id go on.
    single = signed.join(copied, ["doc_id", "digest", "digest2"], "left_anti")
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("band", "hub")
    near = banded.join(shared, "band").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    areas = rows.stored(connected_components(near), "neighbourhoods")
    links = similar_pairs(docs, areas).union(copied.select("doc_id", "first"))
    classes = connected_components(links)
    return docs.select("doc_id").distinct().join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the least id.

    Of rows that repeat this id, one stays: the first by its values.  Rows without id stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    classes = rows.stored(find_classes(docs), "classes")
    others = storage.bounded_broadcast(classes.where("doc_id != class_id").select("doc_id"), BROADCAST_ROWS)
    single = docs.join(others, "doc_id", "left_anti").select(*columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = rows.stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return single
    again = single.join(repeated, "doc_id", "left_semi").select("doc_id", F.struct(*columns).alias("row"))
    return single.join(repeated, "doc_id", "left_anti").select(*columns).union(
        again.groupBy("doc_id").agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*"))
