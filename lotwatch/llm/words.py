"""Word splitting and hashing of whole Arrow text columns with numpy.

The functions here look at the UTF-8 bytes of many texts at once, so the cost of a
word is a few array operations and no Python object is made for it.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 2_000_000
# A run has at most so many texts, which 16 bits can number.
RUN_TEXTS = 1 << 16


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Letters and digits; every byte of a non-ASCII character counts as part of a word.
ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# The same without digits.
LETTERS = _byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but space and the control characters tab to carriage return.
VISIBLE = ~_byte_class((0x20, 0x20), (0x09, 0x0D))


class Words(NamedTuple):
    """Words of a run of texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # the bytes of all texts, one after the other
    offsets: np.ndarray  # byte at which each text begins, and the end of the last
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of the first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_windows(split: Words, size: int) -> Iterator[tuple[slice, slice, Words]]:
    """Windows of ``size`` words, each with the words beside it: (the words, their place in
    the window, the window).  Work on a window needs little memory, however long a text is."""
    total = len(split.start)
    for low in range(0, total, size):
        high = min(low + size, total)
        a, b = max(low - 1, 0), min(high + 1, total)
        base = split.start[a]
        data = split.data[base:split.end[b - 1]]
        offsets = np.clip(split.offsets - base, 0, len(data))
        window = Words(data, offsets, split.start[a:b] - base, split.end[a:b] - base, np.clip(split.first - a, 0, b - a))
        yield slice(low, high), slice(low - a, high - a), window


def free_memory() -> None:
    """Give unused memory back to the system.

    Spark keeps its Python workers between tasks, and what they have freed would otherwise
    still count towards the executor's memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of bounded size: (index of the first row, texts).

    A null becomes an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + run_bytes, "right")))
        to = min(to, at + RUN_TEXTS)
        yield at, column.slice(at, to - at)
        at = to
    free_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts as one array, and the offsets that separate them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1, keeping every byte's place."""
    capital = (data >= 0x41) & (data <= 0x5A)
    accented = (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    accented[1:] &= data[:-1] == 0xC3
    accented[:1] = False
    return data + ((capital | accented).astype(np.uint8) << 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return data + (((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) << 5)


def split_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    """Find the longest runs of ``members`` bytes; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


@functools.lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20230301).integers(1, 2**63, 256, np.uint64)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    size = 1 << max(21, int(len(words.data)).bit_length())
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_byte_codes()[words.data] * _powers(int(_BASE), size)[:len(words.data)], out=total[1:])
    return mix((total[words.end] - total[words.start]) * _powers(int(_INVERSE), size)[words.start]
               + (words.end - words.start).astype(np.uint64))


def characters_before(data: np.ndarray) -> np.ndarray:
    """For every byte position, the number of characters before it, over all texts.

    The place of a byte in its own text is the difference to the text's first byte.
    """
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and the text each belongs to.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    counts, text_of = words.counts, words.text_of
    place = np.arange(len(hashes)) - words.first[text_of]
    length = np.minimum(counts, width)[text_of]
    begins = np.flatnonzero(place + length <= counts[text_of])
    value = np.zeros(len(begins), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        value = np.where(k < length[begins], mix(value * _BASE + padded[begins + k]), value)
    return value, text_of[begins]


def distinct_shingles(value: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The set of shingles of each text in a run: (text, 48-bit shingle, times it occurs), sorted."""
    both = np.sort((text_of.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    begins = np.flatnonzero(np.append(True, both[1:] != both[:-1])[:len(both)])
    times = np.diff(np.append(begins, len(both)))
    both = both[begins]
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1), times
