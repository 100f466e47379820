"""Links between shingle sets against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pytest

from lotwatch.llm import jaccard_join, words

DOCS = "doc_id long, text string, keys string, digest string"


def _plain(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {i: set() for i, *_ in docs if i is not None}
    for i, text, *_ in docs:
        found = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(lower))
        if i is not None and found:
            sets[i] |= {tuple(found[k:k + 3]) for k in range(max(len(found) - 2, 1))}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


@pytest.fixture(scope="module")
def docs():
    """Edited copies of texts of every size, chains of them, and odd rows."""
    rng, rows = random.Random(11), []
    for size in [1, 2, 3, 8, 11, 12, 13, 21, 22, 25, 31, 33, 41, 52, 61, 64, 80, 120, 400]:
        text = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(7):
            rows.append((len(rows), " ".join(text), "k", None))
            # Endings grow or change, so neighbours in the chain link and far ones may not.
            text = text[rng.choice([0, 0, 1]):] + [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 1, 1 + size // 60]))]
    return rows + [(900, None, None, None), (901, "", "", ""), (902, " \t\n", "", ""), (903, rows[40][1].upper(), "", ""), (904, "é É", "", ""),
                   (905, "É É", "", ""), (906, "word " * 40_000, "", ""), rows[3], (None, rows[3][1], "", "")]


@pytest.mark.parametrize("boundary", [None, 9, 59])
def test_links_equal_all_pairs(spark, monkeypatch, docs, boundary):
    """With the boundary that costs least, and with nearly all sets small or large."""
    if boundary:
        monkeypatch.setattr(jaccard_join, "BOUNDARIES", (boundary,))
    table = spark.createDataFrame(docs, DOCS)
    assert sorted(tuple(r) for r in jaccard_join.link_documents(table).collect()) == _plain(docs)


def test_no_documents(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_linked_sets_share_a_key():
    """Sets of every size that overlap by just 90%."""
    rng = np.random.default_rng(9)
    for size in [*range(9, 130), 500, 3000]:
        for boundary in jaccard_join.BOUNDARIES:
            union = rng.integers(0, 1 << 48, size, np.uint64)
            apart = size // 10
            left = rng.integers(0, apart + 1)
            a, b = np.sort(union[left:]), np.sort(np.concatenate([union[:left], union[apart:]]))
            text, key = jaccard_join.list_keys(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2, boundary)
            assert len(a) < 9 or len(b) < 9 or set(key[text == 0].tolist()) & set(key[text == 1].tolist())


def test_many_short_texts_in_one_run():
    import pyarrow as pa

    texts = pa.array([f"text {i}" for i in range(70_000)])
    assert [len(run) for _, run in words.text_runs(texts)] == [65_536, 4_464]
    assert sum(len(set(jaccard_join.shingle_sets(run)[0].tolist())) for _, run in words.text_runs(texts)) == 70_000
