"""Name the language of every document, and of each stretch of a mixed one.

Three-byte sequences vote for languages; a word's script first narrows them down to those
that are written in it.  Viterbi then labels the words of a text so that a change of
language has to pay for itself.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import chain, rows, words

SEQUENCE_BITS = 16
# Log-probability that a change of language costs, and the least that a word can score.
SWITCH_PENALTY = 10.0
LEAST_SCORE = -7.0
# Share of a language's words in a script from which on it counts as written in it.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"

# Code points of each script, first and last.  Latin is 0, as are digits and punctuation.  A
# word counts for the last of its scripts, so Han with kana is kana.
SCRIPTS = {
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)], "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFE)],
    "syriac": [(0x700, 0x74F)], "thaana": [(0x780, 0x7BF)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)], "gujarati": [(0xA80, 0xAFF)], "oriya": [(0xB00, 0xB7F)], "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)], "kannada": [(0xC80, 0xCFF)], "malayalam": [(0xD00, 0xD7F)], "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)], "lao": [(0xE80, 0xEFF)], "tibetan": [(0xF00, 0xFFF)], "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)], "ethiopic": [(0x1200, 0x139F)], "khmer": [(0x1780, 0x17FF)], "mongolian": [(0x1800, 0x18AF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)], "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}
_RANGES = np.array(sorted((low, high, number) for number, ranges in enumerate(SCRIPTS.values(), 1) for low, high in ranges))
_EMPTY, _BLANKS = pa.scalar("", pa.large_string()), pa.scalar("  ", pa.large_string())


@dataclasses.dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  # languages x hashed sequences: log-probabilities
    scripts: np.ndarray  # scripts x languages: whether the language uses the script


def _sequences(run: pa.Array) -> tuple[words.Words, np.ndarray]:
    """Words of the texts, and the hashed three-byte sequence that ends at every byte.

    Each text gets two blanks at its end, so no sequence reaches into another text.  What
    stands before a blank does not count, so equal words have equal sequences.
    """
    data, offsets = words.text_bytes(pc.binary_join_element_wise(run, _EMPTY, _BLANKS))
    split = words.split_words(words.lower_latin(data), offsets, words.LETTERS)
    letters = np.full(len(data) + 2, 0x20, np.uint32)
    letters[2:] = np.where(words.LETTERS[split.data], split.data, 0x20)
    earlier = np.where(letters[1:-1] == 0x20, 0x20, letters[:-2]).astype(np.uint32)
    code = (letters[2:] << 16 | letters[1:-1] << 8 | earlier) * np.uint32(2654435761)
    return split, (code >> np.uint32(32 - SEQUENCE_BITS)).astype(np.int32)


def _word_scripts(split: words.Words) -> np.ndarray:
    """Number of each word's script."""
    lead = np.flatnonzero(split.data >= 0xC0)
    first = split.data[lead].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    point = first & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        point[more] = point[more] << 6 | split.data[lead[more] + k] & 0x3F
    at = np.maximum(np.searchsorted(_RANGES[:, 0], point, "right") - 1, 0)
    script = np.zeros(len(split.data), np.uint8)
    script[lead] = np.where((point >= _RANGES[at, 0]) & (point <= _RANGES[at, 1]), _RANGES[at, 2], 0)
    return np.maximum.reduceat(script, np.stack([split.start, split.end], axis=1).ravel())[::2]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and scripts (numbered after the sequences) of each language's words."""
    for batch in batches:
        for name in pc.unique(batch["lang"]).to_pylist():
            counts = np.zeros((1 << SEQUENCE_BITS) + len(SCRIPTS) + 1, np.int64)
            for _, run in words.text_runs(batch["text"].filter(pc.equal(batch["lang"], name))):
                split, code = _sequences(run)
                if len(split.start):
                    inside = words.LETTERS[split.data]
                    inside[split.end] = True  # the blank after a word closes its last sequence
                    counts[:1 << SEQUENCE_BITS] += np.bincount(code[inside], minlength=1 << SEQUENCE_BITS)
                    counts[1 << SEQUENCE_BITS:] += np.bincount(_word_scripts(split), minlength=len(SCRIPTS) + 1)
            found = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(counts[found])],
                                  names=["lang", "slot", "n"])


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn languages from all rows of ``text`` and ``lang`` (nulls are left out).

    Only counts reach the driver: at most 65,565 numbers per language.
    """
    given = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = given.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(pc.unique(counts["lang"]).to_pylist())
    total = np.zeros((len(names), (1 << SEQUENCE_BITS) + len(SCRIPTS) + 1))
    if names:
        place = pc.index_in(counts["lang"], pa.array(names)).to_numpy()
        total[place, counts["slot"].to_numpy()] = counts["n"].to_numpy()
    sequences, scripts = np.split(total, [1 << SEQUENCE_BITS], axis=1)
    smooth = sequences + 0.1
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(names, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32), (share >= SCRIPT_SHARE).T)


def _word_scores(split: words.Words, code: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-probability of each language for each word, given that it is one of them.

    A word that occurs often is scored once, and only for the languages of its script.
    """
    _, sample, place = np.unique(words.hash_words(split), return_index=True, return_inverse=True)
    script = _word_scripts(split)[sample]
    scores = np.full((len(sample), len(model.names)), LEAST_SCORE, np.float32)
    for number in np.unique(script):
        some = np.flatnonzero(script == number)
        allowed = np.flatnonzero(model.scripts[number])
        if not len(allowed):
            allowed = np.arange(len(model.names))
        # The blank after a word closes its last sequence.
        begin, size = split.start[sample[some]], split.end[sample[some]] + 1 - split.start[sample[some]]
        first = np.cumsum(size) - size
        inside = code[np.arange(size.sum()) + np.repeat(begin - first, size)]
        found = np.stack([np.add.reduceat(model.scores[language][inside], first) for language in allowed], axis=1)
        found -= found.max(axis=1, keepdims=True)
        found -= np.log(np.exp(found).sum(axis=1, keepdims=True))
        scores[some[:, None], allowed] = np.maximum(found, LEAST_SCORE)
    return scores[place]


def _scan(column: pa.Array, model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    count = len(model.names)
    for _, run in words.text_runs(column):
        split, code = _sequences(run)
        if not count or not len(split.start):
            yield from ((UNKNOWN, 0.0, []) for _ in range(len(run)))
            continue
        label = chain.viterbi_with_penalty(_word_scores(split, code, model), SWITCH_PENALTY, split.first)
        text_of, characters = split.text_of, words.characters_before(split.data)
        size = characters[split.end] - characters[split.start]
        letters = np.bincount(text_of * count + label, size, len(run) * count).reshape(-1, count)
        best, total = letters.argmax(axis=1), letters.sum(axis=1)
        ascii_letters = np.concatenate([[0], np.cumsum(words.LETTERS[split.data] & (split.data < 0x80))])
        plain = np.diff(ascii_letters[split.offsets]) > 0
        begins = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
        ends = np.append(begins[1:], len(label)) - 1
        base = characters[split.offsets[text_of[begins]]]
        spans: list[list[dict]] = [[] for _ in range(len(run))]
        for text, tag, start, end in zip(text_of[begins].tolist(), label[begins].tolist(),
                                         (characters[split.start[begins]] - base).tolist(), (characters[split.end[ends]] - base).tolist()):
            spans[text].append({"lang": model.names[tag], "start": start, "end": end})
        for text in range(len(run)):
            if total[text] and (plain[text] or any(c.isalpha() for c in run[text].as_py())):
                yield model.names[best[text]], float(letters[text, best[text]] / total[text]), spans[text]
            else:
                yield UNKNOWN, 0.0, []


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add to the carried rows ``lang_pred``, ``score`` and the ``stretches`` of one language.

    ``lang_pred`` is the language of most letters and ``score`` its share of them.  A null
    text and one without any letter is ``und`` with score 0, as is every text if the model
    knows no language; of languages with equal shares, the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    work = rows.carry(docs, text=F.col(f"`{text}`"))
    added = "lang_pred string, score double, stretches array<struct<lang:string,start:long,end:long>>"
    stretch = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, spans = zip(*_scan(batch["text"], shared.value)) if batch.num_rows else ((), (), ())
            yield pa.record_batch([batch[rows.ROW], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, stretch)],
                                  names=[rows.ROW, "lang_pred", "score", "stretches"])

    return work.mapInArrow(scan, rows.with_fields(work, added))
