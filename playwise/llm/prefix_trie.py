"""The prefix trie of a set of conversations: what a cache of shared beginnings would save.

Every distinct beginning of a conversation (its first d turns) is a node. Nodes are named
by a digest chained over the turns, so equal beginnings meet wherever they are read.

* Tasks read conversations from their last turn to their first. For the rows at hand a task
  numbers the distinct digests with a minimal perfect hash, scatters its counts into flat
  arrays by slot, and adds every node to its parent's slot, deepest nodes first. What leaves
  the task is one row per node, so a beginning that a third of all conversations share
  costs one row per batch.
* A node occurs in many tasks but must count once in its ancestors. The conversation with
  the smallest id among its members owns it, and only the owner's row counts it. All
  columns are then plain sums over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD, saved

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
PATHS = "conv_id long, depth long, node binary, parent binary, words long, last boolean"


class NodeTable:
    """A minimal perfect hash: the n distinct ``digests`` get the slots 0 to n - 1.

    Level by level, a digest that has a cell for itself takes the cell's rank as its slot;
    digests that collide go on to the next level. The digest kept at a slot tells whether
    one that is looked up belongs there.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.digests = [], np.empty_like(digests)
        placed = 0
        while len(digests):
            cells = self._cells(digests, len(self.levels), 2 * len(digests))
            single = np.bincount(cells, minlength=2 * len(digests)) == 1
            ranks = placed + np.cumsum(single) - 1
            self.levels.append((single, ranks))
            alone = single[cells]
            self.digests[ranks[cells[alone]]] = digests[alone]
            placed += int(alone.sum())
            digests = digests[~alone]

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        # Digests are uniform; an odd factor per level mixes their halves anew.
        mixed = (digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that is not in the table."""
        found, open_rows = np.full(len(digests), -1), np.arange(len(digests))
        for level, (single, ranks) in enumerate(self.levels):
            cells = self._cells(digests[open_rows], level, len(single))
            hit = single[cells]
            found[open_rows[hit]] = ranks[cells[hit]]
            open_rows = open_rows[~hit]
        held = found >= 0
        held[held] = (self.digests[found[held]] == digests[held]).all(axis=1)
        return np.where(held, found, -1)


def as_numbers(digests: pa.Array) -> np.ndarray:
    """Binary digests as rows of two 64-bit numbers; null becomes the root's parent, all ones."""
    joined = b"".join(d if d is not None else b"\xff" * DIGEST_BYTES for d in digests.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from the root (depth 0) to its last turn: the
    node there, its parent, the words of the turn, and whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    begins = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    rows = said.withColumn("begins", F.lit(False)).unionByName(begins.withColumn("begins", F.lit(True)), allowMissingColumns=True)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                            ("words", pa.int64()), ("last", pa.bool_())])
        before = None
        for batch in batches:
            out = []
            for conv, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words"))):
                if content is None:
                    row = [conv, 0, ROOT, None, 0, True]
                else:
                    before[-1] = False
                    row = [conv, before[1] + 1, hashlib.sha256(before[2] + content).digest()[:DIGEST_BYTES], before[2], words, True]
                # A row leaves when the next one has told whether its conversation goes on.
                if before:
                    out.append(before)
                before = row
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema) if out else \
                pa.RecordBatch.from_pylist([], schema)
        if before:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(before, schema)], schema=schema)

    order = ["conv_id", F.col("begins").desc(), F.col("turn").asc_nulls_first(), "content"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "content", "words").mapInArrow(chained, PATHS)


def node_sums(rows: DataFrame) -> DataFrame:
    """One row per node: node, parent, depth, conv_id, n_convs, n_children, n_leaves and
    saved_tokens, from the ``rows`` of ``paths`` with ``owned`` and ``leaf`` (the row's
    conversation owns the node; it does and the node has no children)."""
    names = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of a conversation that goes on in the next batch: children, leaves and words below.
        below = np.zeros(3, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, depth, words = (batch.column(c).to_numpy() for c in ("conv_id", "depth", "words"))
            owned, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("owned", "leaf"))
            digests = as_numbers(batch.column("node"))
            _, first = np.unique(digests.view("V16").ravel(), return_index=True)
            table = NodeTable(digests[first])
            slot = table.slots(digests)
            row_of = np.empty(len(first), np.int64)
            row_of[slot[first]] = first
            parent = table.slots(as_numbers(batch.column("parent").take(pa.array(row_of))))
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(least, slot, conv)
            children, leaves, repeated, new = (np.zeros(len(first), np.int64) for _ in range(4))
            np.add.at(leaves, slot, leaf)
            np.add.at(repeated, slot, np.where(owned, 0, words))
            np.add.at(new, slot, owned)
            children[slot[0]], leaves[slot[0]], repeated[slot[0]] = np.array(
                [children[slot[0]], leaves[slot[0]], repeated[slot[0]]]) + below
            below = np.zeros(3, np.int64)
            depths = depth[row_of]
            deepest_first = np.argsort(-depths, kind="stable")
            for level in np.split(deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1):
                has = level[parent[level] >= 0]
                np.add.at(children, parent[has], new[has])
                np.add.at(leaves, parent[has], leaves[has])
                np.add.at(repeated, parent[has], repeated[has])
            # Only the last conversation's shallowest row can have its parent in the next batch.
            top = slot[-1]
            if depth[-1] > 0 and parent[top] < 0:
                below = np.array([new[top], leaves[top], repeated[top]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(row_of)), batch.column("parent").take(pa.array(row_of)), pa.array(depths), pa.array(least),
                 pa.array(np.bincount(slot, minlength=len(first))), pa.array(children), pa.array(leaves), pa.array(repeated)], names)

    parts = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("depth").desc())
             .select("conv_id", "depth", "node", "parent", "words", "owned", "leaf")
             .mapInArrow(summed, "node binary, parent binary, " + ", ".join(f"{n} long" for n in names[2:])))
    return parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                     *[F.sum(n).alias(n) for n in names[4:]])


def ends(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ascending, comma-joined ids of the conversations
    that end at a node. Ids are first joined in many tasks, then the pieces of a node are
    hashed one after another, so no task holds a node's conversations at once."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, convs = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            runs = [[c for _, c in run] for _, run in groupby(zip(nodes, convs), key=lambda r: r[0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in groupby(nodes)], pa.binary()), pa.array([r[0] for r in runs], pa.int64()),
                 pa.array([",".join(map(str, r)) for r in runs], pa.string())], ["node", "first_id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for here, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = here, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                             ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    ended = rows.filter("last").select("node", "conv_id")
    pieces = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        joined, "node binary, first_id long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids").mapInArrow(
        hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text; other columns
    are ignored), one row per distinct beginning: conv_id (its smallest member), depth,
    parent_conv_id (that of the beginning one turn shorter, null for the root), n_convs
    (members), n_children, n_leaves (beginnings in its subtree that nothing continues),
    saved_tokens (words of the subtree's turns that a cache would not read again) and
    ends_sha256 (digest of the ids of the conversations that end there).

    Turns are ordered by ``turn``, null first, those of equal ``turn`` by their content; a
    repeated row is a turn of its own. A null role or text is empty; rows without a conv_id
    belong to no conversation. ``conversations`` (conv_id) names all conversations if some
    have no turns. Without any conversation the result is empty.
    """
    rows = saved(paths(turns, turns if conversations is None else conversations), "trie-paths")
    nodes = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.every("last").alias("leaf"))
    # What a conversation owns is the rest of its path from some depth on.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owns_from"), F.some("leaf").alias("ends_in_leaf"))
    owned = F.coalesce(F.col("depth") >= F.col("owns_from"), F.lit(False))
    shared = rows.join(owners, "conv_id", "left").withColumn("owned", owned).withColumn(
        "leaf", F.col("owned") & F.col("last") & F.coalesce("ends_in_leaf", F.lit(False)))
    trie = saved(node_sums(shared), "trie-nodes")
    above = trie.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(above, "parent", "left").join(ends(rows), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
