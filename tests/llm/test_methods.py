"""The numpy methods against plain versions of themselves."""

import itertools
import random

import numpy as np
import pyarrow as pa

from lotwatch.llm import chain, language, licenses, near_duplicates, neighbours, words
from lotwatch.llm.decontamination import ItemAutomaton


def test_words_do_not_cross_texts():
    column = pa.array(["Été the", None, "", "end"])
    (_, run), = words.text_runs(column)
    data, offsets = words.text_bytes(run)
    split = words.split_words(words.lower_latin(data), offsets, words.ALPHANUMERIC)
    assert [split.data[a:b].tobytes().decode() for a, b in zip(split.start, split.end)] == ["été", "the", "end"]
    assert split.counts.tolist() == [2, 0, 0, 1]


def test_equal_words_hash_alike_in_any_run():
    texts = pa.array(["a b c", "c", "x a"])
    found = [h for size in (1, 100) for _, run in words.text_runs(texts, size)
             for h in words.hash_words(words.split_words(*words.text_bytes(run), words.ALPHANUMERIC)).tolist()]
    assert found[:6] == found[6:] and found[2] == found[3] and len(set(found)) == 4


def test_viterbi_and_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    field = chain.Chain(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    first = np.array([0, 4, 4, 5, 7])
    features = rng.integers(0, 9, (7, 2))
    scores, tags, marginals = field.scores(features), field.decode(features, first), field.marginals(features, first)
    for a, b in zip(first[:-1], first[1:]):
        paths = list(itertools.product(range(3), repeat=b - a))
        value = [sum(scores[a + i, t] + (field.move[p[i - 1], t] if i else field.begin[t]) for i, t in enumerate(p)) for p in paths]
        assert tuple(tags[a:b]) == paths[int(np.argmax(value))]
        weight = np.exp(value) / np.exp(value).sum()
        for i in range(b - a):
            assert np.allclose(marginals[a + i], [sum(w for w, p in zip(weight, paths) if p[i] == t) for t in range(3)])


def test_viterbi_with_many_tags():
    scores = np.random.default_rng(2).normal(size=(400, 300))
    found = chain.viterbi(scores, np.zeros((300, 300)), np.zeros(300), np.array([0, 150, 400]))
    assert found.tolist() == scores.argmax(axis=1).tolist()


def test_switching_penalty_equals_a_matrix_of_changes():
    rng = np.random.default_rng(3)
    scores, first = rng.normal(size=(300, 6)), np.array([0, 0, 1, 120, 300])
    for penalty in (0.3, 2.0, 50.0):
        found = chain.viterbi_with_penalty(scores, penalty, first)
        assert found.tolist() == chain.viterbi(scores, np.where(np.eye(6), 0, -penalty), np.zeros(6), first).tolist()


def test_pieces_are_drawn_from_all_texts():
    """A long first text does not fill the sample, and few pieces all stay."""
    sample = chain.PieceSample(10, 50, kinds=3)
    for text, size in enumerate([4000, *[95] * 40]):
        sample.offer(np.full((size, 2), text), np.full(size, text), np.array([0, 0, size]), np.arange(size) == 15)
    features, tags, bounds = sample.drawn(2)
    assert len(bounds) == 50 + 41 + 1 and bounds[-1] == len(tags) == len(features)
    assert 10 < len({*tags[bounds[:50]].tolist()}) and set(tags[bounds[50:-1]].tolist()) == set(range(41))
    assert [len(part) for part in chain.PieceSample(10, 50, kinds=3).drawn(4)] == [0, 0, 1]


def test_scripts_follow_code_points():
    texts = ["Việt", "naïve", "слово", "हिन्दी", "বাংলা", "ไทย", "ქართული", "漢字", "漢字かな", "한국어", "𠀀𠀁"]
    (_, run), = words.text_runs(pa.array(texts))
    split, _ = language._sequences(run)
    names = ["latin", *language.SCRIPTS]
    assert [names[i] for i in language._word_scripts(split)] == [
        "latin", "latin", "cyrillic", "devanagari", "bengali", "thai", "georgian", "han", "kana", "hangul", "han"]


def test_automaton_equals_window_search():
    random.seed(3)
    text = lambda n: " ".join(random.choices("abc", k=n))
    items = [(str(i), text(random.choice([0, 1, 2, 4, 7, 9]))) for i in range(12)]
    automaton = ItemAutomaton(items, window=4)
    for _ in range(200):
        document = text(random.randrange(12)).split()
        number = automaton.known(np.concatenate([np.zeros(0, np.uint64), words.hash_words(words.split_words(
            *words.text_bytes(pa.array([" ".join(document)], pa.large_string())), words.ALPHANUMERIC))]))
        hit, found = set(), set()
        for name, item in items:
            item = item.split()
            size = min(4, len(item))
            for i, j in itertools.product(range(len(item) - size + 1), range(len(document) - size + 1)):
                if size and item[i:i + size] == document[j:j + size]:
                    hit |= set(range(j, j + size))
                    found.add(name)
        got, seen = set(), set()
        for known, run in itertools.groupby(range(len(document)), key=lambda i: number[i] >= 0):
            run = list(run)
            if known:
                ranges, names = automaton.matches(number[run].tolist())
                got |= {run[0] + k for a, b in ranges for k in range(a, b)}
                seen |= names
        assert (got, seen) == (hit, found)


def test_patience_alignment():
    assert licenses.longest_increasing([5, 1, 4, 2, 3]) == [1, 3, 4]
    assert licenses.align([], [1]) == []
    assert licenses.align([1, 2, 3, 4, 5], [1, 9, 2, 3, 8, 5]) == [(0, 0), (1, 2), (2, 3), (4, 5)]


def test_signatures_estimate_similarity():
    texts = [" ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(40, 440)), "one two"]
    text_of, shingle, times = near_duplicates.shingle_sets(pa.array(texts, pa.large_string()))
    signed = near_duplicates._signatures(text_of, shingle, times, 3)
    a, b = set(shingle[text_of == 0].tolist()), set(shingle[text_of == 1].tolist())
    assert abs((signed[0] == signed[1]).mean() - len(a & b) / len(a | b)) < 0.1
    assert len(set(signed[2].tolist())) == 1


def test_neighbour_recall():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 32)) + 2 * rng.normal(size=(20, 32))[rng.integers(0, 20, 4000)]
    ids = np.arange(4000)
    query, found, score = neighbours.nearest(ids, vectors, ids[::50], vectors[::50], 5)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for i in ids[::50]:
        exact = unit @ unit[i]
        assert np.allclose(exact[found[query == i]], score[query == i])
        exact[i] = -2
        hits += len(set(np.argsort(-exact)[:5].tolist()) & set(found[query == i].tolist()))
    assert hits / (5 * 80) >= 0.9


def test_similar_licenses_are_told_apart():
    """Notices as projects write them, and sentences that name a license."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU %s as published by the "
           "Free Software Foundation, either version %s of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution.")
    texts = {
        gnu % ("General Public License", "2"): "GPL-2.0", gnu % ("General Public License", "3"): "GPL-3.0",
        gnu % ("Affero General Public License", "3"): "AGPL-3.0", gnu % ("Lesser General Public License", "2.1"): "LGPL-2.1",
        bsd: "BSD-2-Clause", bsd[:140]: "LicenseRef-BSD",
        bsd + " 3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission.": "BSD-3-Clause",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Text: CC BY 3.0. Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "CC-BY-NC-SA-3.0",
        "released under the Eclipse Public License 2.0": "EPL-2.0", "SPDX-License-Identifier: Unlicense": "Unlicense", "distributed under CC0": "CC0-1.0",
        "Released under the License": None, "available under the LGPLv2.1": "LGPL-2.1",
    }
    found = licenses._scan(pa.array(list(texts)), licenses.NoticeIndex(licenses.NOTICES), licenses.COVERAGE)
    assert [[f["license"] for f in some] for some in found] == [[name] if name else [] for name in texts.values()]


def test_marginals_of_pieces_equal_those_of_whole_sequences():
    rng = np.random.default_rng(4)
    field = chain.Chain(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    first = np.array([0, 0, 1, 21, 21, 28, 61, 61])
    scores = rng.normal(size=(61, 3))
    whole = field.marginals_of(scores, first, 100)
    for piece in (1, 2, 7, 20):
        assert np.allclose(field.marginals_of(scores, first, piece), whole)


def test_windows_hold_every_word_and_its_neighbours():
    (_, run), = words.text_runs(pa.array(["a bb c", None, "dd", "", "e ff g h"]))
    split = words.split_words(*words.text_bytes(run), words.ALPHANUMERIC)
    hashes = words.hash_words(split)
    for size in (1, 2, 3, 50):
        seen = []
        for here, inside, window in words.word_windows(split, size):
            assert np.array_equal(words.hash_words(window)[inside], hashes[here])
            begins = np.isin(np.arange(len(split.start)), split.first[:-1][split.counts > 0])[here]
            assert np.array_equal(np.isin(np.arange(len(window.start)), window.first[:-1][window.counts > 0])[inside], begins)
            seen += range(here.start, here.stop)
        assert seen == list(range(8))
