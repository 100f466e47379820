"""Score documents for toxicity and mark the words that offend.

A linear-chain conditional random field tags every word as offensive or not.  Labels
come per document, so words are labelled first: a word, or a word beginning, that
labelled documents show almost only when they are toxic is offensive in those
documents.  The chain then learns words, their beginnings and their neighbours.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import chain, rows, words

# Most labelled documents of each class that the model learns from.
SAMPLE = {1: 2000, 0: 6000}
# The chain is fitted to pieces of so many words: at most so many each with offensive
# words, with words that begin like them, and with neither.
PIECE_WORDS = 64
PIECES = 1500
# Texts are scored in windows of so many words, and read in runs of so many bytes to learn from them.
WINDOW = 1 << 15
RUN_BYTES = 500_000
# Hashed features, and bytes of the word beginnings among them.
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
BEGINNINGS = (4, 5, 6, 7)
# Share of its documents that are toxic, and chance of that by luck, for an offensive word.
OFFENSIVE_SHARE = 0.95
LUCK = 1e-6

OUTPUT = "score double, offensive array<struct<start:long,end:long,score:double>>"


@dataclasses.dataclass
class ToxicityModel:
    field: chain.Chain
    slope: float
    shift: float

    def document_score(self, expected: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic, by its expected number of offensive words."""
        return 1 / (1 + np.exp(-(self.slope * _strength(expected) + self.shift)))


def _strength(expected: np.ndarray) -> np.ndarray:
    return np.log(expected + 0.01)


def _word_keys(split: words.Words) -> np.ndarray:
    """Hash of each word, and of its beginnings (the whole word where it is shorter)."""
    keys = [words.hash_words(split)]
    keys += [words.hash_words(split._replace(end=np.minimum(split.end, split.start + size))) for size in BEGINNINGS]
    return np.stack(keys, axis=1)


def _features(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature numbers of each word: itself, its beginnings, and the words beside it."""
    slots = (keys >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    count = len(slots)
    found = np.empty((count, slots.shape[1] + 3), np.int32)
    found[:, :slots.shape[1]] = slots
    # Slots 1 and 2 stand for the edges of a text; slot 0 is common to all words.
    found[1:, -3], found[:-1, -2] = slots[:-1, 0] ^ 0x155, slots[1:, 0] ^ 0x2AA
    starts, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    found[starts, -3], found[ends, -2], found[:, -1] = 1, 2, 0
    return found


def _split(run: pa.Array) -> words.Words:
    data, offsets = words.text_bytes(run)
    return words.split_words(words.lower_latin(data), offsets, words.LETTERS)


def _unlike(texts: pa.Array) -> np.ndarray:
    """Whether each text is unlike all before it, by four min-hashes of five-word shingles.

    Copies of one toxic document would make each of its words look offensive.
    """
    seen: set[tuple[int, int]] = set()
    fresh = np.zeros(len(texts), bool)
    for at, run in words.text_runs(texts, RUN_BYTES):
        split = _split(run)
        value, text_of = words.shingles(split, words.hash_words(split), 5)
        begins = np.flatnonzero(np.diff(text_of, prepend=-1))
        if not len(begins):
            continue
        mins = [np.minimum.reduceat(words.mix(value + np.uint64(k)), begins) for k in range(4)]
        for text, signature in zip(text_of[begins].tolist(), zip(*(m.tolist() for m in mins))):
            marks = set(enumerate(signature))
            fresh[at + text] = not marks & seen
            seen |= marks
    return fresh


def _document_counts(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words and beginnings (of those in ``among``), and how many texts have each."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, run in words.text_runs(texts, RUN_BYTES):
        split = _split(run)
        found = _word_keys(split)
        key, text_of = found.ravel(), np.repeat(split.text_of, found.shape[1])
        if among is not None:
            wanted = np.isin(key, among)
            key, text_of = key[wanted], text_of[wanted]
        order = np.argsort(key, kind="stable")
        key, text_of = key[order], text_of[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (text_of[1:] != text_of[:-1]))[:len(key)]
        key, count = np.unique(key[fresh], return_counts=True)
        keys.append(key)
        counts.append(count)
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts), len(merged))


def _offensive_keys(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Keys of words and beginnings that only toxic documents show."""
    base = toxic.mean() if len(toxic) else 0.0
    if not 0 < base < 1:
        return np.zeros(0, np.uint64)
    keys, hits = _document_counts(texts.filter(pa.array(toxic)))
    enough = hits >= math.log(LUCK) / math.log(base)
    keys, hits = keys[enough], hits[enough]
    clean_keys, counts = _document_counts(texts.filter(pa.array(~toxic)), among=keys)
    clean = np.zeros(len(keys))
    clean[np.searchsorted(keys, clean_keys)] = counts
    return keys[hits >= OFFENSIVE_SHARE * (hits + clean)]


def _training_pieces(texts: pa.Array, toxic: np.ndarray, offensive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, tags and bounds of the pieces of text that the chain is fitted to."""
    alike = [np.zeros(0, np.uint64)]
    for _, run in words.text_runs(texts.filter(pa.array(toxic)), RUN_BYTES):
        keys = _word_keys(_split(run))
        alike.append(np.unique(keys[np.isin(keys, offensive).any(axis=1)]))
    begins_alike = np.unique(np.concatenate(alike))
    sample = chain.PieceSample(PIECE_WORDS, PIECES, kinds=3)
    for at, run in words.text_runs(texts, RUN_BYTES):
        split = _split(run)
        if not len(split.start):
            continue
        keys, text_of = _word_keys(split), split.text_of
        bad = np.isin(keys, offensive).any(axis=1) & toxic[at + text_of]
        kind = np.where(bad, 2, np.isin(keys, begins_alike).any(axis=1))
        sample.offer(_features(keys, split.first), bad.astype(np.int64), split.first, kind)
    return sample.drawn(len(BEGINNINGS) + 4)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    A hash of the id picks at most about ``SAMPLE`` documents of each class.  Without
    both toxic and clean examples nothing tells them apart, and every document scores 0.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    keep = F.lit(False)
    for label, most in SAMPLE.items():
        share = min(1.0, most / max(counts.get(label, 0), 1))
        keep = keep | ((F.col("toxic") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    picked = docs.select("doc_id", "text").join(F.broadcast(labels.where(keep)), "doc_id").select("doc_id", "text", "toxic")
    table = picked.toArrow().sort_by("doc_id")
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    fresh = _unlike(texts)
    texts = texts.filter(pa.array(fresh))
    toxic = table["toxic"].to_numpy()[fresh] == 1
    offensive = _offensive_keys(texts, toxic)

    field = chain.fit(*_training_pieces(texts, toxic, offensive), FEATURES, 2, rounds=40)
    if toxic.all() or not toxic.any():
        return ToxicityModel(field, 0.0, -math.inf)
    expected = np.zeros(len(texts))
    for at, run in words.text_runs(texts, RUN_BYTES):
        expected[at:at + len(run)] = _expected(field, _split(run))[0]
    weight = np.where(toxic, counts.get(1, 0) / max(toxic.sum(), 1), counts.get(0, 0) / max((~toxic).sum(), 1))
    return ToxicityModel(field, *_calibrate(_strength(expected), toxic, weight))


def _calibrate(strength: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a slight pull to zero."""
    given = np.stack([strength, np.ones_like(strength)], axis=1)
    value = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-given @ value))
        slope = given.T @ (weight * (chance - toxic)) + 0.1 * value
        bend = (given * (weight * chance * (1 - chance))[:, None]).T @ given + 0.1 * np.eye(2)
        value = value - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(value[0]), float(value[1])


def _expected(field: chain.Chain, split: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Expected number of offensive words of each text, and the chance of each word."""
    if not len(split.start):
        return np.zeros(len(split.first) - 1), np.zeros(0)
    scores = np.empty((len(split.start), 2), np.float32)
    for here, inside, window in words.word_windows(split, WINDOW):
        scores[here] = field.scores(_features(_word_keys(window), window.first)[inside])
    chance = field.marginals_of(scores, split.first)[:, 1].astype(float)
    total = np.concatenate([[0.0], np.cumsum(chance)])
    return np.maximum(np.diff(total[split.first]), 0), chance


def _scan(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, list[dict]]]:
    for _, run in words.text_runs(column):
        split = _split(run)
        expected, chance = _expected(model.field, split)
        scores = model.document_score(expected)
        spans: dict[int, list[dict]] = {}
        bad = np.flatnonzero(chance >= 0.5)
        if len(bad):
            characters = words.characters_before(split.data)
            text_of = np.searchsorted(split.first, bad, "right") - 1
            base = characters[split.offsets[text_of]]
            begins, ends = characters[split.start[bad]] - base, characters[split.end[bad]] - base
            for text, begin, end, score in zip(text_of.tolist(), begins.tolist(), ends.tolist(), chance[bad].tolist()):
                spans.setdefault(text, []).append({"start": begin, "end": end, "score": score})
        for text, score in enumerate(scores.tolist()):
            yield score, spans.get(text, [])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add to the carried rows ``score`` (0 to 1) and the ``offensive`` words.

    A null or empty text has no offensive word and gets the score that this deserves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    work = rows.carry(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch[rows.ROW].field(text), shared.value))
            spans = pa.array([f[1] for f in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))
            yield pa.record_batch([batch[rows.ROW], pa.array([f[0] for f in found], pa.float64()), spans],
                                  names=[rows.ROW, "score", "offensive"])

    return work.mapInArrow(scan, rows.with_fields(work, OUTPUT))


def keep_civil(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The documents whose toxicity score stays under ``most``, unchanged."""
    return rows.restore(score(docs, model).where(F.col("score") < most))
