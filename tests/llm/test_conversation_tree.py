"""The tree of turns against one that is built conversation by conversation."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from lotwatch.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, node string, part string"


def _plain_tree(turns, everyone=()):
    conversations = collections.defaultdict(list, {c: [] for c in everyone if c is not None})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [t[2:] for t in sorted(found)] for c, found in conversations.items()}
    members = collections.defaultdict(list)
    for conv, found in conversations.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, some in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(some) - 1) * words
            leaves[node[:depth]] += not children[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, some in members.items())


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: a shared start, a long conversation, copies, nulls, ties and repeated rows."""
    rng = random.Random(4)
    rows = [(c, t, "user" if t % 2 else None, rng.choice(["yes", "no it is", "a  b\tc"]) if t else "hello there", "n", None) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(70, t, "user", f"turn {t}", "n", "p") for t in range(150)] + [(71, t, "user", f"turn {t}", "n", "p") for t in range(120)]
    rows += [(-5, None, None, None, None, None), (-5, None, "user", "x", None, None), (-5, 3, "a", "z", "", ""), (-5, 3, "a", "y", "", ""), (-5, 3, "a", "y", "", "")]
    return rows + [(None, 1, "user", "left out", "n", "p"), (72, 0, "user", "", "n", "p"), (73, 0, "user", None, "n", "p")]


@pytest.mark.parametrize("piece, segment", [(50_000, 50_000), (12, 2)])
def test_tree_equals_the_plain_one(spark, monkeypatch, turns, piece, segment):
    """In tasks of many parts, and with a forest that must be split over many tasks."""
    monkeypatch.setattr(conversation_tree, "PIECE_TURNS", piece)
    monkeypatch.setattr(conversation_tree, "SEGMENT_IDS", segment)
    everyone = [*range(60), 70, 71, 72, 73, -5, -9, 99, 99, None]
    found = conversation_tree.tree_report(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in everyone], "conv_id long"))
    key = lambda r: r[:2]
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(_plain_tree(turns, everyone), key=key)


def test_tree_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_tree.tree_report(none).count() == 0
    (root,) = conversation_tree.tree_report(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())


def test_centroids_sum_any_branch():
    """A random forest, a long chain and a wide star."""
    rng = np.random.default_rng(2)
    parent = np.concatenate([[-1], [rng.integers(max(0, i - 6), i) for i in range(1, 300)], [-1], np.arange(300, 699), [-1], np.full(300, 700)])
    depth, below, values = np.zeros(1001, np.int64), np.ones(1001, np.int64), rng.integers(0, 9, (1001, 2))
    want = values.copy()
    for i in range(1001):
        depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 1
    for i in range(1000, -1, -1):
        if parent[i] >= 0:
            below[parent[i]] += below[i]
            want[parent[i]] += want[i]
    part = np.repeat([1, 2, 3], [300, 400, 301])
    shuffled = rng.permutation(1001)
    found = conversation_tree.roll_up(*(x[shuffled] for x in (np.arange(1001), parent, part, depth, below, values)))
    assert np.array_equal(found, want[shuffled])
