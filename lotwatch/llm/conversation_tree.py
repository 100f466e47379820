"""Conversations that share their beginnings, as a tree of turns with totals for every branch.

Each distinct sequence of first turns is a node.  Totals of a branch are found by centroid
decomposition: every part of the forest is split at its centroid, the node below which more
than half of the part lies but none of whose children has as much.  What lies below it is
added to all nodes on the way from the centroid up to the part's top, and the pieces are
split in turn.  So the work is balanced, however long a conversation or wide a branch is.

Parts that are too large for a task are split by joins, all others in tasks of many parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows
from lotwatch.llm.mixing import WORD, running_totals

# A part of the forest with more turns than this is split over many tasks.
PIECE_TURNS = 50_000
# Turns with the same number are ordered by role, then by so many first characters.
HEAD = 40
# Ids that are joined into one text on the way to a digest.
SEGMENT_IDS = 50_000

_SUMS = ["sum_1", "sum_2", "sum_3", "sum_4"]


def place_turns(turns: DataFrame) -> DataFrame:
    """Where each turn stands: ``conv_id``, ``depth`` (from 1), ``length`` of its conversation, its
    node (``node``, ``node_2``), the node before (``parent``, ``parent_2``) and its number of ``words``.

    Equal sequences of first turns have equal node numbers: 128 bits that sum up a hash of
    every turn and its depth.  Sums run over sorted partitions, so a conversation may spread
    over many of them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("string").alias("conv"), F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.left(text, F.lit(HEAD)).alias("head"), F.xxhash64(role, text).alias("print"), F.xxhash64(F.lit(1), text, role).alias("print_2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("turns"))
    placed = running_totals(slim, ["conv", "turn", "role", "head", "print"], "conv", ["turns"]).withColumn("depth", F.col("before_turns") + 1)
    hashes = [F.xxhash64("depth", "print"), F.xxhash64("depth", "print_2")]
    low, high = (lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))), (lambda h: F.shiftrightunsigned(h, 32))
    hashed = placed.select("conv", "conv_id", "depth", "words", *[
        part(h).cast("long").alias(name) for (h, part), name in zip([(h, p) for h in hashes for p in (low, high)], _SUMS)])
    summed = running_totals(hashed, ["conv", "depth"], "conv", _SUMS)
    before = [F.col(f"before_{name}") for name in _SUMS]
    upto = [F.col(f"before_{name}") + F.col(name) for name in _SUMS]
    number = lambda depth, sums: F.xxhash64(depth, *sums)
    lengths = summed.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return rows.stored(summed.join(lengths, "conv_id").select(
        "conv_id", "depth", "length", "words", number(F.col("depth"), upto[:2]).alias("node"), number(F.col("depth"), upto[2:]).alias("node_2"),
        number(F.col("depth") - 1, before[:2]).alias("parent"), number(F.col("depth") - 1, before[2:]).alias("parent_2")), "placed-turns")


def _tops(up: np.ndarray) -> np.ndarray:
    """The end of the way up from every node, in steps that double."""
    while True:
        further = up[up]
        if (further == up).all():
            return up
        up = further


def roll_up(node: np.ndarray, parent: np.ndarray, part: np.ndarray, depth: np.ndarray, below: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over every node's branch within its part, by centroid decomposition.

    ``below`` is the weight of each branch within the part: more than that of any branch in it.
    """
    order = np.argsort(node)
    at = order[np.minimum(np.searchsorted(node, parent, sorter=order), len(node) - 1)]
    here = np.arange(len(node))
    up = np.where((node[at] == parent) & (part[at] == part), at, here)
    below, total, active, top = below.copy(), np.zeros_like(values), np.ones(len(node), bool), _tops(up)
    while active.any():
        path = active & (2 * below > below[top])
        deepest = np.zeros(len(node), np.int64)
        np.maximum.at(deepest, top[path], depth[path])
        centroid = path & (depth == deepest[top])
        # Cut above the centroid and above each of its children.
        cut = centroid | centroid[up]
        split = _tops(np.where(cut, here, up))
        inside = active & cut[split]
        sums = np.zeros_like(values)
        np.add.at(sums, top[inside], values[inside])
        total[path] += sums[top[path]]
        weight = np.zeros_like(below)
        weight[top[centroid]] = below[centroid]
        rest = path & ~centroid
        below[rest] -= weight[top[rest]]
        up = np.where(cut, here, up)
        active &= ~centroid
        top = split
    return total


_FOREST = "node long, leaves long, saved long"


def _roll_up_parts(table: pa.Table) -> pa.Table:
    column = lambda name: table[name].to_numpy()
    values = np.stack([column("own_leaves"), column("own_saved")], axis=1)
    total = roll_up(*(column(name) for name in ("node", "parent", "part", "depth", "below")), values)
    return pa.table({"node": table["node"], "leaves": total[:, 0] + column("leaves"), "saved": total[:, 1] + column("saved")})


def _split_large_parts(forest: DataFrame, places: DataFrame) -> DataFrame:
    """Split parts at their centroids until each fits a task; sums so far are in ``leaves`` and ``saved``."""
    while True:
        large = rows.stored(forest.groupBy("part").agg(F.max("below").alias("whole")).where(F.col("whole") > PIECE_TURNS), "large-parts")
        if large.isEmpty():
            return forest
        # Nodes with over half of a part below them are the way from its top to its centroid.
        path = F.coalesce(2 * F.col("below") > F.col("whole"), F.lit(False))
        sized = forest.join(large, "part")
        centroids = rows.stored(sized.where(path).groupBy("part").agg(F.max(F.struct("depth", "node", "below")).alias("centroid")), "centroids")
        # Conversations that go on after a centroid tell which of its children a node is below.
        under = places.join(centroids, F.col("parent") == F.col("centroid.node")).select("part", "conv_id", F.col("node").alias("child"))
        marked = forest.join(large, "part", "left").join(centroids, "part", "left").join(under, ["part", "conv_id"], "left")
        child = F.when(F.col("depth") > F.col("centroid.depth"), F.col("child"))
        is_centroid = F.coalesce(F.col("node") == F.col("centroid.node"), F.lit(False))
        marked = rows.stored(marked.select(*forest.columns, "whole", "centroid", F.when(is_centroid, F.col("node")).otherwise(child).alias("piece"),
                                           is_centroid.alias("is_centroid"), path.alias("on_path")), "split-parts")
        sums = rows.stored(marked.where("piece IS NOT NULL").groupBy("part").agg(
            F.sum("own_leaves").alias("more_leaves"), F.sum("own_saved").alias("more_saved")), "centroid-sums")
        more = lambda name: F.when(F.col("on_path"), F.col(f"more_{name}")).otherwise(0)
        own = lambda name: F.when(F.col("is_centroid"), 0).otherwise(F.col(name)).cast("long").alias(name)
        forest = rows.stored(marked.join(sums, "part", "left").select(
            "node", "parent", "conv_id", "depth", F.coalesce("piece", "part").alias("part"),
            F.when(F.col("is_centroid"), 1).when(F.col("on_path"), F.col("below") - F.col("centroid.below")).otherwise(F.col("below")).cast("long").alias("below"),
            own("own_leaves"), own("own_saved"), (F.col("leaves") + more("leaves")).alias("leaves"), (F.col("saved") + more("saved")).alias("saved")), "forest")


def _branch_totals(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of every node, summed over its branch."""
    zero = F.lit(0).cast("long")
    forest = nodes.select("node", "parent", "conv_id", "depth", F.col("first").alias("part"), "below",
                          (F.col("n_children") == 0).cast("long").alias("own_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"),
                          zero.alias("leaves"), zero.alias("saved"))
    forest = _split_large_parts(forest, places)
    packs = max(forest.count() // PIECE_TURNS, int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return forest.groupBy(F.pmod(F.xxhash64("part"), F.lit(packs)).alias("pack")).applyInArrow(_roll_up_parts, _FOREST)


def build_tree(places: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree over placed turns (see :func:`place_turns`), one row for each node.

    ``conv_id``: smallest conversation that begins so; with ``depth`` it names the node.
    ``parent_conv_id``: that of the node before.  ``n_convs``: conversations that begin so.
    ``n_children``; ``n_leaves``: childless nodes of the branch.  ``saved_tokens``: words of the
    branch that need not be stored or computed again because conversations share them.

    The root (depth 0) has all conversations; ``conversations`` (``conv_id``) may name some that
    have no turn.  Null roles and texts count as empty, rows without ``conv_id`` are left out,
    rows that repeat are turns of their own, and turns with the same number (null first) are
    ordered by role and text.  Without any conversation there is no node.
    """
    firsts = places.where("depth = 1").select("conv_id", F.col("node").alias("first"))
    counted = places.join(firsts, "conv_id").groupBy("node", "node_2").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("parent").alias("parent"), F.max("parent_2").alias("parent_2"), F.max("first").alias("first"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    counted = rows.stored(counted, "turn-nodes")
    children = counted.groupBy(F.col("parent").alias("node"), F.col("parent_2").alias("node_2")).agg(F.count("*").alias("n_children"))
    nodes = counted.join(children, ["node", "node_2"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = rows.stored(nodes, "turn-nodes")
    above = counted.select(F.col("node").alias("parent"), F.col("node_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    totals = rows.stored(_branch_totals(nodes, places), "branch-totals")
    members = places.where("depth = 1").select("conv_id")
    members = (members if conversations is None else members.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))).distinct()
    everyone = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    of_root = nodes.where("depth = 1").join(totals, "node").agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    null, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    root = everyone.join(of_root).where("n_convs > 0").select("conv_id", zero.alias("depth"), null.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    smallest = everyone.select("conv_id").scalar()
    return nodes.join(totals, "node").join(above, ["parent", "parent_2"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") == 1, smallest).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")).union(root)


def endings(places: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Which conversations end at which node: ``conv_id``, ``depth`` (naming the node) and ``member``."""
    last = places.where("depth = length").select("node", "node_2", "depth", F.col("conv_id").alias("member"))
    smallest = places.groupBy("node", "node_2").agg(F.min("conv_id").alias("conv_id"))
    found = last.join(smallest, ["node", "node_2"]).select("conv_id", "depth", "member")
    if conversations is None:
        return found
    everyone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    turned = places.where("depth = 1").select("conv_id")
    silent = everyone.join(turned, "conv_id", "left_anti").select(F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    return found.union(silent.select(everyone.union(turned).select(F.min("conv_id")).scalar().alias("conv_id"), "depth", "member"))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node into texts of bounded size."""
    names = ["conv_id", "depth", "least", "ids"]
    for batch in batches:
        conv, depth, member = (batch[name].to_numpy() for name in ("conv_id", "depth", "member"))
        turns = np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1]))[:len(conv)]
        begins = np.unique(np.concatenate([np.flatnonzero(turns), np.arange(0, len(conv), SEGMENT_IDS)]))
        ids = [",".join(map(str, part.tolist())) for part in np.split(member, begins[1:])] if len(conv) else []
        yield pa.record_batch([pa.array(conv[begins] if len(conv) else conv), pa.array(depth[begins] if len(conv) else depth),
                               pa.array(member[begins] if len(conv) else member), pa.array(ids, pa.string())], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the sorted segments of each node, one after the other."""
    current, digest, done = None, None, []

    def flush() -> pa.RecordBatch:
        conv, depth, text = zip(*done) if done else ((), (), ())
        done.clear()
        return pa.record_batch([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(text, pa.string())], names=["conv_id", "depth", "digest"])

    for batch in batches:
        for conv, depth, ids in zip(*(batch[name].to_pylist() for name in ("conv_id", "depth", "ids"))):
            if (conv, depth) == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((*current, digest.hexdigest()))
            current, digest = (conv, depth), hashlib.sha256(ids.encode())
        yield flush()
    if current is not None:
        done.append((*current, digest.hexdigest()))
    yield flush()


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``member`` ids, ascending and comma-joined: ``conv_id``, ``depth``, ``digest``.

    The ids of one node are sorted and joined in many tasks; only the digest itself, which has
    to read them in order, is the work of one, and it holds a segment of them at a time.
    """
    order = ["conv_id", "depth", "member"]
    joined = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_segments, "conv_id long, depth long, least long, ids string")
    return joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "least").mapInArrow(
        _digests, "conv_id long, depth long, digest string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of :func:`build_tree` with ``ends_sha256``, the digest of the conversations that end at each node."""
    places = place_turns(turns)
    digests = ending_digests(endings(places, conversations))
    return build_tree(places, conversations).join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
