"""Find credentials: by their usual forms, and by what surrounds them.

Assignments to telling names, access keys and long hexadecimal numbers are found as they
are written.  These teach a linear-chain conditional random field how a secret begins and
goes on: by the shapes of its words, the words beside them and the kind of file.  It then
tags secrets that are written in other ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import chain, rows, spans, words

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = "(?<![0-9a-f])[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 6

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURE_BITS = 18
# Features from this column on are the words themselves; in every other text that the field
# learns from they are hidden, so that it also knows secrets by shape and place alone.
WORD_COLUMN, HIDDEN = 4, 0
# Documents that the field learns from, and pieces of text of each sort.
SAMPLE_DOCUMENTS = 20_000
PLAIN_SHARE = 20
PIECE_WORDS = 64
PIECES = 1500
QUOTES = "\"'`,;()[]{}<>|"


def add_known_forms(df: DataFrame) -> DataFrame:
    """Add an array column of spans for each of ``KINDS``, from the column ``text``."""
    for name, pattern in zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEXADECIMAL)):
        df = spans.add_spans(df, name, pattern)
    return df.withColumn("assign", F.filter("assign", lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= SHORTEST_VALUE))


def _count_before(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])


def _features(split: words.Words, data: np.ndarray) -> np.ndarray:
    """Feature numbers of each word: its shape, itself, those beside it, the file's kind."""
    size = split.end - split.start
    count = lambda low, high: (lambda n: n[split.end] - n[split.start])(_count_before((data >= low) & (data <= high)))
    digits, capitals, small = count(0x30, 0x39), count(0x41, 0x5A), count(0x61, 0x7A)
    marks = size - digits - capitals - small
    length = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 7)
    shape = (((length * 5 + np.ceil(4 * digits / size).astype(np.int64)) * 2 + (capitals > 0)) * 2 + (small > 0)) * 3 + np.minimum(marks, 2)
    word = (words.hash_words(split) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    # The kind of file shows in how many of its words are marks and numbers.
    odd = _count_before(digits + marks > size // 2)[split.first]
    share = np.minimum(8 * np.diff(odd) // np.maximum(split.counts, 1), 7)[split.text_of]
    around = np.zeros((len(size) + 4, 2), np.int64)
    around[2:-2, 0], around[2:-2, 1] = shape, word
    begins, ends = split.first[:-1][split.counts > 0], split.first[1:][split.counts > 0] - 1
    before, before2, after = around[1:-3].copy(), around[:-4].copy(), around[3:-1].copy()
    before[begins], before2[begins], after[ends] = 0, 0, 0
    before2[np.minimum(begins + 1, ends)] = 0
    columns = [shape, before[:, 0], after[:, 0], share * 4096 + shape, word, before[:, 1], before2[:, 1]]
    mask = (1 << FEATURE_BITS) - 1
    return np.stack([(c * 2654435761 + 97 * k + (c >> 7)) & mask for k, c in enumerate(columns)], axis=1).astype(np.int32)


def _split(run: pa.Array) -> tuple[words.Words, np.ndarray]:
    data, offsets = words.text_bytes(run)
    return words.split_words(words.lower_latin(data), offsets, words.VISIBLE), data


def fit(docs: DataFrame) -> chain.Chain:
    """Learn from the known forms in a sample of at most about ``SAMPLE_DOCUMENTS`` texts.

    Of those without a secret, one in ``PLAIN_SHARE`` takes part.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    some = add_known_forms(docs.select("text").where("text IS NOT NULL").where(draw < int(share * (1 << 20))))
    # Of an assignment, only the value is the secret.
    values = F.transform("assign", lambda s: s.withField("start", s["end"] - F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2))))
    some = some.select("text", F.concat(values, "access", "hex").alias("known"))
    table = some.where((F.size("known") > 0) | (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(PLAIN_SHARE)) == 0)).toArrow().sort_by("text")
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    known = table["known"].to_pylist()
    sample = chain.PieceSample(PIECE_WORDS, PIECES, kinds=3)
    for at, run in words.text_runs(texts):
        split, data = _split(run)
        if not len(split.start):
            continue
        tag = np.zeros(len(split.start), np.int64)
        characters = words.characters_before(split.data)
        for text in range(len(run)):
            base, first, last = characters[split.offsets[text]], split.first[text], split.first[text + 1]
            starts, ends = characters[split.start[first:last]] - base, characters[split.end[first:last]] - base
            for span in sorted(known[at + text], key=lambda s: s["start"]):
                low, high = np.searchsorted(ends, span["start"], "right"), np.searchsorted(starts, span["end"], "left")
                inner = tag[first + low:first + high]
                if not inner.any():
                    inner[:1], inner[1:] = BEGIN, INSIDE
        digits = _count_before((data >= 0x30) & (data <= 0x39))
        features = _features(split, data)
        features[(at + split.text_of) % 2 == 1, WORD_COLUMN:] = HIDDEN
        sample.offer(features, tag, split.first, np.where(tag > 0, 2, digits[split.end] - digits[split.start] > 3))
    return chain.fit(*sample.drawn(7), 1 << FEATURE_BITS, 3, rounds=40, unseen=HIDDEN)


def _tagged(column: pa.Array, field: chain.Chain) -> Iterator[list[dict]]:
    """Spans that the field tags as secrets, without outer quotes."""
    for _, run in words.text_runs(column):
        split, data = _split(run)
        found: list[list[dict]] = [[] for _ in range(len(run))]
        if len(split.start):
            tag = field.decode(_features(split, data), split.first)
            secret = np.flatnonzero(tag)
            begins = secret[(tag[secret] == BEGIN) | (np.diff(secret, prepend=-2) > 1) | np.isin(secret, split.first)]
            ends = secret[np.searchsorted(secret, np.append(begins[1:], len(tag))[:len(begins)]) - 1]
            characters = words.characters_before(split.data)
            for text, begin, end in zip((np.searchsorted(split.first, begins, "right") - 1).tolist(), split.start[begins].tolist(), split.end[ends].tolist()):
                value = data[begin:end].tobytes().decode()
                if value.strip(QUOTES):
                    start = int(characters[begin] - characters[split.offsets[text]]) + len(value) - len(value.lstrip(QUOTES))
                    found[text].append({"start": start, "end": start + len(value.strip(QUOTES))})
        yield from found


def find_secrets(docs: DataFrame, field: chain.Chain, carried: list[str] | None = None) -> DataFrame:
    """Add to the carried rows a column of spans for each of ``KINDS`` and ``tagged``.

    ``tagged`` holds what only the field finds; it does not overlap the others.  A null or
    empty text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    work = add_known_forms(rows.carry(docs, carried, text=F.col("text")))
    place = "array<struct<start:long,end:long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged = pa.array(list(_tagged(batch["text"], shared.value)), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([batch[rows.ROW], *(batch[k] for k in KINDS), tagged], names=[rows.ROW, *KINDS, "tagged"])

    added = ", ".join([*(f"{k} array<{spans.SPAN}>" for k in KINDS), f"tagged {place}"])
    found = work.mapInArrow(scan, rows.with_fields(work, added))
    return found.withColumn("tagged", F.filter("tagged", lambda s: ~F.exists(
        F.concat(*KINDS), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))


def _ordered(kind: str, order: int) -> Column:
    """Spans of a kind, written so that they sort by start and then by ``order``."""
    return F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of spans of each known form, a digest of them, and all spans."""
    found = find_secrets(docs, fit(docs), ["doc_id"])
    # By start, then by kind in this order.
    base, tagged = F.concat(*[_ordered(kind, k) for k, kind in enumerate(KINDS)]), _ordered("tagged", len(KINDS))
    return found.select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans.joined(F.array_sort(base)), 256).alias("base_sha256"), spans.joined(F.array_sort(F.concat(base, tagged))).alias("spans"))
