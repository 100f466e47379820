"""Hard negatives against a plain ranking of all vectors."""

import math
import random

import numpy as np
import pytest

from lotwatch.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string, vector string"


def _plain(rows, anchors):
    rows = sorted({r[0]: r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1]) and len(r[1]) == 6}.values())
    ids, label = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.array([[math.floor(256 * np.float32(x).item()) for x in r[1]] for r in rows])
    found = []
    for k in np.flatnonzero(np.isin(ids, anchors)):
        score = whole @ whole[k]
        order = [j for j in np.lexsort((ids, -score)) if j != k]
        for p in [j for j in order if label[j] == label[k]][:5]:
            near = [j for j in order if label[j] != label[k] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            found += [(ids[k], ids[p], i + 1, ids[j], score[p], score[j]) for i, j in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("vector_rows, anchor_rows", [(20_000, 2_000), (40, 7)])
def test_negatives_equal_the_plain_ranking(spark, monkeypatch, vector_rows, anchor_rows):
    """Vectors with ties, copies, unusable rows and a repeated row, in one block and in many."""
    monkeypatch.setattr(hard_negatives, "VECTOR_ROWS", vector_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    rng = random.Random(3)
    rows = [(i - 50, [round(rng.gauss(0.3, 0.3), 1) for _ in range(6)], rng.randrange(3), "s", None) for i in range(300)]
    rows += [(400 + i, [0.5] * 6, i % 2, None, None) for i in range(60)] + rows[:3]
    rows += [(900, None, 1, "", ""), (901, [0.1] * 6, None, "", ""), (902, [None] + [0.5] * 5, 1, "", ""), (903, [float("nan")] + [0.5] * 5, 1, "", ""),
             (904, [float("inf")] * 6, 1, "", ""), (905, [0.5], 1, "", ""), (None, [0.5] * 6, 1, "", ""), (906, [0.2] * 6, 77, "", "")]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = sorted(tuple(r) for r in hard_negatives.mine(table, table.where("vec_id % 10 = 0 OR vec_id > 900")).collect())
    assert found == _plain(rows, [i for i in range(-50, 1000) if i % 10 == 0 or i > 900]) and len(found) > 300


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(none, none).count() == 0


def test_keys_sort_by_anchor_then_score():
    pairs = [(a, s, i, n) for a in (-3, 0, 7) for s in (-9, 0, 5) for i in (-1, 2) for n in (False, True)]
    assert sorted(pairs, key=lambda p: hard_negatives._pack(*p)) == sorted(pairs, key=lambda p: (p[0], -p[1], p[3], p[2]))
