"""Hard negatives for contrastive training: rows of other labels that score close to, but not
above, a share of what an anchor's true neighbours score.

The search runs on a multiway tree over all rows. Its split points come from a bounded
sample; every row goes to the subtree of its nearest split point, twice, and ends in a leaf.

* One more coordinate gives all vectors the same length, so that scores (inner products)
  become distances: a window of scores is an annulus around the anchor.
* Each split point knows the range of its distances to the rows of every sibling subtree.
  A subtree is skipped if for any split point this range misses what the triangle
  inequality leaves of the annulus. The best rows of the sample narrow the annulus first.
* Leaves that remain are searched exactly, so the result is exact. They are cut into blocks
  of rows that meet blocks of anchors, which spreads a leaf however full it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.topn import top_n
from .common import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Scores of negatives in percent of the positive's score.
LEAST, MOST = 30, 90
FANOUT = 16
SAMPLE = 4096
BLOCK_ROWS, BLOCK_ANCHORS = 512, 64
POINT = "id long, label int, x array<int>"


def points(vectors: DataFrame, vector_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, x): the rows that take part, with integer components of equal number."""
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(label).cast("int").alias("label"),
                          F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    x = F.transform("v", lambda c: F.floor(c * SCALE).cast("int"))
    one = whole.groupBy("id").agg(F.min(F.struct("label", x.alias("x"))).alias("row")).select("id", "row.*")
    one = saved(one, "negatives-points")
    width = one.agg(F.max(F.size("x"))).first()[0] or 0
    return one.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(width) - F.size("x"))))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def spread_out(rows: np.ndarray) -> np.ndarray:
    """FANOUT of the rows, each the farthest from those before it."""
    chosen, away = [0], distances(rows, rows[:1])[:, 0]
    while len(chosen) < FANOUT:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


class Tree:
    """Split points of both levels, and the distance ranges to sibling subtrees.

    ``ranges[k, i, j]`` is the range of distances from split point i to the rows of subtree
    j; k = 0 is the top, k = 1 + n the inside of its subtree n."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, labels: np.ndarray, longest: float):
        self.sample, self.ids, self.labels, self.longest = sample, ids, labels, longest
        lifted = self.lifted(sample)
        top = spread_out(lifted)
        nearest = distances(lifted, top).argmin(axis=1)
        self.splits = np.stack([top] + [spread_out(lifted[nearest == i] if (nearest == i).any() else top[i:i + 1]) for i in range(FANOUT)])
        self.ranges = None

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))])

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and the distance ranges of these rows."""
        far = distances(self.lifted(x), self.splits.reshape(-1, self.splits.shape[2])).reshape(len(x), FANOUT + 1, FANOUT)
        rows = np.arange(len(x))
        outer = far[:, 0].argmin(axis=1)
        inner = far[rows, outer + 1].argmin(axis=1)
        low, high = np.full((FANOUT + 1, FANOUT, FANOUT), np.inf), np.full((FANOUT + 1, FANOUT, FANOUT), -np.inf)
        for level, child, seen in ((np.zeros_like(outer), outer, far[:, 0]), (outer + 1, inner, far[rows, outer + 1])):
            np.minimum.at(low, (level, slice(None), child), seen)
            np.maximum.at(high, (level, slice(None), child), seen)
        return outer * FANOUT + inner, np.stack([low, high])

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves can hold rows that score from ``least`` to ``most`` with an anchor."""
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        length = (anchors * anchors).sum(1) + self.longest
        near, far = (np.sqrt(np.maximum(length - 2 * np.clip(s, -self.longest, self.longest), 0)) for s in (most, least))
        to = distances(flat, self.splits.reshape(-1, flat.shape[1])).reshape(len(anchors), FANOUT + 1, FANOUT, 1)
        near, far = near[:, None, None, None], far[:, None, None, None]
        slack = 1e-6 * np.sqrt(self.longest) + 1e-6
        low, high = self.ranges
        fits = ((high >= np.maximum(to - far, near - to) - slack) & (low <= to + far + slack)).all(axis=2)
        return (fits[:, 0, :, None] & fits[:, 1:]).reshape(len(anchors), -1) & (least <= most)[:, None]


def grown_tree(rows: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree over ``rows`` and its blocks: leaf, block, ids, labels, xs (flat)."""
    longest = rows.agg(F.max(F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c))).first()[0]
    # At most SAMPLE rows.
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    tree = Tree(np.array([r.x for r in sample], np.float64).reshape(len(sample), -1), np.array([r.id for r in sample]),
                np.array([r.label for r in sample]), longest or 0.0)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaves(matrix(batch.column("x")))[0]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = high = None
        for batch in batches:
            if batch.num_rows:
                _, (a, b) = tree.leaves(matrix(batch.column("x")))
                low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
        if low is not None:
            at = np.flatnonzero(low.ravel() <= high.ravel())
            yield pa.RecordBatch.from_pydict({"at": at, "low": low.ravel()[at], "high": high.ravel()[at]})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            changes = np.flatnonzero(np.diff(leaf)) + 1
            cuts = np.unique(np.concatenate([np.arange(0, len(leaf), BLOCK_ROWS), changes, [len(leaf)]])).astype(np.int32)
            width = len(batch.column("x").flatten()) // max(len(leaf), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf[cuts[:-1]]), pa.ListArray.from_arrays(cuts, batch.column("id")), pa.ListArray.from_arrays(cuts, batch.column("label")),
                 pa.ListArray.from_arrays(cuts * width, batch.column("x").flatten())], ["leaf", "ids", "labels", "xs"])

    ranges = np.stack([np.full((FANOUT + 1) * FANOUT ** 2, np.inf), np.full((FANOUT + 1) * FANOUT ** 2, -np.inf)])
    # One row per pair of siblings at most.
    for r in rows.mapInArrow(measured, "at long, low double, high double").groupBy("at").agg(F.min("low"), F.max("high")).collect():
        ranges[:, r[0]] = r[1:]
    tree.ranges = ranges.reshape(2, FANOUT + 1, FANOUT, FANOUT)
    in_leaves = rows.mapInArrow(placed, POINT + ", leaf long").repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id")
    blocks = in_leaves.mapInArrow(packed, "leaf long, ids array<long>, labels array<int>, xs array<int>")
    return tree, saved(blocks.withColumn("block", F.monotonically_increasing_id()), "negatives-blocks")


def best(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest fitting scores per row; of equal scores the first columns."""
    order = np.argsort(-scores, axis=1, kind="stable")
    fits = np.take_along_axis(fits, order, axis=1)
    row, place = np.nonzero(fits & (np.cumsum(fits, axis=1) <= k))
    return row, order[row, place]


def fitting(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, label: np.ndarray, positive: np.ndarray | None) -> np.ndarray:
    """Which rows can be positives of the anchors, or negatives beside a positive's score."""
    if positive is None:
        return (labels == label[:, None]) & (ids != anchor[:, None])
    return (labels != label[:, None]) & (LEAST * positive[:, None] <= 100 * scores) & (100 * scores <= MOST * positive[:, None])


def search(tree: Tree, blocks: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """For each of the ``anchors`` (id, label, x, positive) the ``k`` best rows: id, positive,
    found, score, rank. Without a ``positive`` (a score) rows of the anchor's own label are
    sought, else rows of other labels in the window below that score."""
    def given(batch: pa.RecordBatch) -> tuple:
        positive = batch.column("positive")
        return (batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("x")),
                None if positive.null_count else positive.to_numpy().astype(np.float64))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = np.argsort(tree.ids)
        ids, labels, sample = tree.ids[by_id], tree.labels[by_id], tree.sample[by_id]
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            anchor, label, x, positive = given(batch)
            scores = x @ sample.T
            fits = fitting(scores, ids, labels, anchor, label, positive)
            # The k-th best of the sample is a lower bound for what is sought.
            known = -np.sort(np.where(fits, -scores, np.inf), axis=1)[:, min(k, len(ids)) - 1] if len(ids) >= k else np.full(len(x), -np.inf)
            least = known if positive is None else np.maximum(known, LEAST * positive / 100)
            most = np.full(len(x), np.inf) if positive is None else MOST * positive / 100
            row, leaf = np.nonzero(tree.reached(x, least, most))
            yield batch.take(pa.array(row)).append_column("leaf", pa.array(leaf))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels, xs, asking = (batch.column(c)[at].values for c in ("ids", "labels", "xs", "anchors"))
                anchor, label, x, positive = given(pa.RecordBatch.from_struct_array(asking))
                ids = ids.to_numpy()
                scores = x @ xs.to_numpy().astype(np.float64).reshape(len(ids), -1).T
                row, column = best(scores, fitting(scores, ids, labels.to_numpy(), anchor, label, positive), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[row]), asking.field("positive").take(pa.array(row)), pa.array(ids[column]),
                     pa.array(scores[row, column].astype(np.int64))], ["id", "positive", "found", "score"])

    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    to_leaves = anchors.select("id", "label", "x", "positive").mapInArrow(routed, POINT + ", positive long, leaf long")
    asking = to_leaves.groupBy("leaf", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("id", "label", "x", "positive")).alias("anchors"))
    met = asking.join(blocks.select("leaf", "block"), "leaf").join(blocks.drop("leaf"), "block")
    hits = met.select("ids", "labels", "xs", "anchors").mapInArrow(compared, "id long, positive long, found long, score long")
    return top_n(hits, ["id", "positive"], [F.col("score").desc(), F.col("found")], k, "rank")


def hard_negatives(vectors: DataFrame, is_anchor: Column, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are scaled by SCALE and rounded down, so scores are exact integers. The
    positives of an anchor (a row for which ``is_anchor`` holds) are the POSITIVES best other
    rows of its label; their negatives the NEGATIVES best rows of other labels that score
    LEAST to MOST percent of the positive. Equal scores are ordered by id.

    Rows without an id, label or vector, or with a component that is null or not finite, take
    no part. A shorter vector counts as filled up with zeros. Of rows that share an id only
    the one with the smallest label, then vector, counts. An anchor without positives, or a
    positive without negatives, has no rows; an empty table gives an empty result.
    """
    rows = saved(points(vectors, vector_id, vector, label), "negatives-points")
    tree, blocks = (grown_tree(rows) if not rows.isEmpty() else (None, None))
    if tree is None:
        return rows.selectExpr("id as anchor_id", "id as positive_id", "label as rank", "id as negative_id", "id as positive_score", "id as negative_score")
    anchors = rows.withColumnRenamed("id", vector_id).filter(is_anchor).withColumnRenamed(vector_id, "id")
    positives = saved(search(tree, blocks, anchors.withColumn("positive", F.lit(None).cast("long")), POSITIVES), "negatives-positives")
    # Positives of equal score have the same negatives.
    windows = positives.select("id", F.col("score").alias("positive")).distinct()
    found = search(tree, blocks, anchors.join(windows, "id"), NEGATIVES)
    named = positives.select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive"))
    return found.join(named, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        F.col("positive").alias("positive_score"), F.col("score").alias("negative_score"))
