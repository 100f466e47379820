"""Find and remove passages of benchmark items in training documents.

The items' words go into one suffix automaton, which knows every run of words of any
item.  Each document streams through it word by word; the automaton tells how long the
match is that ends at the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows, words

# Consecutive words of an item that make a match.
WINDOW = 10
# Words of benchmark items that one automaton may hold (about 300 bytes each).
AUTOMATON_WORDS = 400_000

HITS = "array<struct<start:long,end:long,words:long>>"


class ItemAutomaton:
    """Suffix automaton of many items' word sequences, with the windows of each item."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        texts = [(None if i is None else str(i), text) for i, text in items]
        hashed = _hash_texts([text for _, text in texts])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
        sequences = [np.searchsorted(self.vocabulary, h).tolist() for h in hashed]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(s) for s in sequences if s)])
        # Items shorter than a window end in exactly one state; a match also ends every
        # item on the path of its suffix links.
        short: dict[int, list[tuple[int, str | None]]] = {}
        for (item, _), sequence in zip(texts, sequences):
            if 0 < len(sequence) < window:
                short.setdefault(self._walk(sequence)[-1][0], []).append((len(sequence), item))
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        if short:
            for state in sorted(range(len(self.link)), key=self.length.__getitem__):
                ending = short.get(state, []) + self.short.get(self.link[state], [])
                if ending:
                    self.short[state] = ending
        self.items_of: dict[int, set[str | None]] = {}
        for (item, _), sequence in zip(texts, sequences):
            for state, length in self._walk(sequence):
                if length >= window:
                    self.items_of.setdefault(self._window_state(state), set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the state ``last``; return the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of the state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = copy
        while at != -1 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _walk(self, sequence: Iterable[int]) -> list[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        found = []
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            found.append((state, length))
        return found

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the items' vocabulary, -1 if no item has it."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def matches(self, sequence: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word ranges of a word sequence that items' windows cover, and those items."""
        ranges: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for at, (state, length) in enumerate(self._walk(sequence), 1):
            covered = 0
            if length >= self.window:
                covered = length
                items |= self.items_of[self._window_state(state)]
            for size, item in self.short.get(state, ()):
                if size <= length:
                    covered = max(covered, size)
                    items.add(item)
            if covered:
                begin = at - covered
                while ranges and ranges[-1][1] >= begin:
                    begin = min(begin, ranges.pop()[0])
                ranges.append((begin, at))
        return ranges, items


def _hash_texts(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for _, run in words.text_runs(pa.array(texts, pa.string())):
        split = words.split_words(*_lowered(run), words.ALPHANUMERIC)
        found += np.split(words.hash_words(split), split.first[1:-1])
    return found


def _lowered(run: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(run)
    return words.lower_ascii(data), offsets


def _scan(column: pa.Array, automaton: ItemAutomaton) -> Iterator[tuple[int, list[dict], list[str]]]:
    """For each text: its number of words, the hit passages and the items found."""
    for _, run in words.text_runs(column):
        split = words.split_words(*_lowered(run), words.ALPHANUMERIC)
        number = automaton.known(words.hash_words(split))
        # A match needs this many known words in a row, so only such stretches are walked.
        edge = np.zeros(len(number) + 1, bool)
        edge[split.first] = True
        inside = np.concatenate([[False], number >= 0, [False]])
        begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        long = ends - begins >= automaton.shortest
        begins, ends = begins[long], ends[long]
        text_of = np.searchsorted(split.first, begins, "right") - 1
        characters = words.characters_before(split.data)
        found: dict[int, tuple[list[dict], set]] = {}
        for text, begin, end in zip(text_of.tolist(), begins.tolist(), ends.tolist()):
            ranges, items = automaton.matches(number[begin:end].tolist())
            if not ranges:
                continue
            hits, seen = found.setdefault(text, ([], set()))
            base = characters[split.offsets[text]]
            hits += [{"start": int(characters[split.start[begin + a]] - base),
                      "end": int(characters[split.end[begin + b - 1]] - base), "words": b - a} for a, b in ranges]
            seen |= items
        for text, count in enumerate(split.counts.tolist()):
            hits, seen = found.get(text, ((), ()))
            yield count, list(hits), sorted(i for i in seen if i is not None)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Mark what each document shares with benchmark items.

    Words are runs of ASCII letters and digits and of any non-ASCII characters; A-Z count
    as a-z.  A passage is hit where ``window`` consecutive words of an item occur, or all
    words of a shorter item.  Adds to the carried row (see :mod:`lotwatch.llm.rows`):
    ``n_words``, ``hits`` (characters and number of words of each passage, apart and in
    order) and ``items`` (ids found, sorted as strings).

    A null or empty text has no words; items without words match nothing; an item without
    id marks passages but is not listed.  Equal ids count as one item.  Items are taken in
    blocks of at most ``AUTOMATON_WORDS`` words, each with one scan of the documents, so
    memory does not grow with the benchmark.
    """
    spark = docs.sparkSession
    work = rows.carry(docs, n_words=F.lit(0).cast("long"),
                      hits=F.expr(f"cast(array() as {HITS})"), items=F.expr("cast(array() as array<string>)"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    blocks = -(-size // AUTOMATON_WORDS) or 1
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        automaton = spark.sparkContext.broadcast(ItemAutomaton([tuple(r) for r in some.toLocalIterator()], window))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_scan(batch[rows.ROW].field(text), automaton.value))
                earlier = zip(batch["hits"].to_pylist(), batch["items"].to_pylist()) if blocks > 1 else None
                if earlier:
                    found = [(n, _joined(old + hits), sorted({*ids, *seen}))
                             for (n, hits, seen), (old, ids) in zip(found, earlier)]
                columns = {"n_words": [f[0] for f in found], "hits": [f[1] for f in found],
                           "items": [f[2] for f in found]}
                yield pa.record_batch([pa.array(columns[n], batch.schema.field(n).type) if n in columns else batch[n]
                                       for n in batch.schema.names], schema=batch.schema)

        work = work.mapInArrow(scan, work.schema)
        if block + 1 < blocks:
            work = rows.stored(work, "benchmark-passages")
    return work


def _joined(hits: list[dict]) -> list[dict]:
    """Unite passages that overlap because different blocks of items found them."""
    united: list[dict] = []
    for hit in sorted(hits, key=lambda h: (h["start"], -h["end"])):
        if united and hit["start"] < united[-1]["end"]:
            last = united[-1]
            if hit["end"] > last["end"]:
                # Both passages are whole words; words are counted anew from the text later on.
                united[-1] = {"start": last["start"], "end": hit["end"], "words": None}
        else:
            united.append(hit)
    return united


def hit_words(text: Column, hits: Column) -> Column:
    """Number of words that the passages hold."""
    counted = F.regexp_count(F.substring(text, hits["start"] + 1, hits["end"] - hits["start"]),
                             F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return F.coalesce(hits["words"], counted.cast("long"))


# The text of a carried document.
TEXT = f"{rows.ROW}.text"


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items found."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate(F.transform("hits", lambda h: hit_words(F.col(TEXT), h)), F.lit(0).cast("long"),
                        lambda total, n: total + n)
    return found.select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.col("hits").alias("passages"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, in the columns of ``docs``.

    Passages are cut out of the text and ``n_chars`` follows; a document of which they
    cover more than ``max_share`` of the words is left out.  Other documents stay as they
    are.
    """
    found = find_benchmark_passages(docs, benchmark)
    n_hit = F.aggregate(F.transform("hits", lambda h: hit_words(F.col(TEXT), h)), F.lit(0).cast("long"),
                        lambda total, n: total + n)
    kept = F.aggregate(
        "hits", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, h: F.struct(
            F.concat(done["text"], F.substring(F.col(TEXT), done["at"] + 1, h["start"] - done["at"])).alias("text"),
            h["end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(F.col(TEXT), done["at"] + 1, F.length(TEXT))))
    clean = F.when(F.size("hits") == 0, F.col(TEXT)).otherwise(kept)
    found = found.where((F.size("hits") == 0) | (n_hit <= F.lit(max_share) * F.col("n_words")))
    replaced = {"text": clean}
    if "n_chars" in docs.columns:
        cut = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])
        replaced["n_chars"] = F.when(F.size("hits") == 0, F.col(f"{rows.ROW}.n_chars")).otherwise(
            (F.length(TEXT) - cut).cast(docs.schema["n_chars"].dataType))
    return rows.restore(found, **replaced)
