"""Item-based prediction: a user's rating of an unrated item from item similarities.

A kept pref votes for every neighbour of its item, so votes far outnumber prefs, and
predictions are almost users x items. Neither is ever held as a whole: users are cut into
blocks, one task each. A task holds the prefs of its users while the target items pass by,
a few at a time, and hands on their scores before it reads the next ones. For lists it
keeps only each user's best targets so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .indexing import dense_index
from .topn import top_n_with_ties

FIXED_BITS = 50
HALF_BITS = 25
HALF_MASK = (1 << HALF_BITS) - 1
# Prefs that a task holds, item x target cells and user x target cells that it adds up at
# once; they bound its memory.
BLOCK_PREFS, SIM_CELLS, SUM_CELLS = 500_000, 2_000_000, 100_000
# A target's neighbours come in rows of at most 2^ROW_BITS. Rows reach a task by the ten
# thousand, so their length bounds what the JVM and Python hold of them at once.
ROW_BITS = 7


def passing_by(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, pa.Table]]:
    """Rows in ascending ``_o``, cut into one table per ``width`` successive numbers: (place,
    rows). Rows without a number come first, at place -1."""
    place, parts = -1, []
    for batch in batches:
        places = batch["_o"].fill_null(-1).to_numpy() // width
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1), len(places)] if len(places) else []
        for start, end in zip(cuts, cuts[1:]):
            if parts and places[start] != place:
                yield place, pa.Table.from_batches(parts)
                parts = []
            place = int(places[start])
            parts.append(batch.slice(start, end - start))
    if parts:
        yield place, pa.Table.from_batches(parts)


def entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lists of all rows laid end to end: (row, _i, _v)."""
    items, values = rows["_i"].combine_chunks(), rows["_v"].combine_chunks()
    return np.repeat(np.arange(len(rows)), pc.list_value_length(items).to_numpy()), items.flatten().to_numpy(), values.flatten()


def round_half_even(values: np.ndarray, digits: int) -> np.ndarray:
    """Rounded as decimal numbers: what looks like a half is decided by its decimal text."""
    scaled = values * 10.0 ** digits
    out = np.rint(scaled) / 10.0 ** digits + 0.0
    for k in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        out[k] = float(Decimal(repr(float(values[k]))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN))
    return out


class BestTargets:
    """Each user's ``n`` best targets so far by score, then number, among those with at least
    ``points`` votes."""

    def __init__(self, users: int, n: int, points: int):
        self.n, self.least = n, points
        self.score, self.target, self.points = np.full((users, n), -np.inf), np.zeros((users, n), np.int32), np.zeros((users, n), np.int32)

    def add(self, user: np.ndarray, target: np.ndarray, score: np.ndarray, points: np.ndarray) -> None:
        """Targets must come in ascending order: an equal score does not displace an earlier one."""
        new = np.flatnonzero((score > self.score[user, -1]) & (points >= self.least))
        if not len(new):
            return
        touched = np.unique(user[new])
        row, place = np.nonzero(self.points[touched])
        row = touched[row]
        user, target, score, points = (np.concatenate(pair) for pair in (
            (row, user[new]), (self.target[row, place], target[new]), (self.score[row, place], score[new]), (self.points[row, place], points[new])))
        order = np.lexsort((target, -score, user))
        user = user[order]
        place = np.arange(len(user)) - np.searchsorted(user, user)
        first = place < self.n
        at, order = (user[first], place[first]), order[first]
        self.target[at], self.score[at], self.points[at] = target[order], score[order], points[order]


def scored_targets(items: int, min_points: int, boolean: bool, n: int | None, also: int | None,
                   digits: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For the users of a block, then all targets, in rows (_o, _name, _i, _v): rows (user, target,
    score, points). A user's lists hold items with the pref that votes, or null for a rated
    item; a target's hold neighbours with the similarity in units of 2^-50."""
    width = max(1, min(SIM_CELLS // (items + 1), items + 1))

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = passing_by(batches, width)
        place, people = next(tables, (0, None))
        if place >= 0:
            return
        # Users with most votes come first, so those with a k-th vote are always the first ones.
        row, item, value = entries(people)
        votes = value.is_valid().to_numpy(zero_copy_only=False)
        count = np.bincount(row[votes], minlength=len(people))
        by_count = np.argsort(-count, kind="stable")
        number = np.empty(len(people), np.int64)
        number[by_count] = np.arange(len(people))
        names, count = people["_name"].combine_chunks().take(pa.array(by_count)), count[by_count]
        voter, voted, x = number[row[votes]], item[votes], value.drop_null().to_numpy().astype(np.float64)
        order = np.argsort(voter, kind="stable")
        voted, x, begin = voted[order], x[order], np.cumsum(count) - count
        rated_by, rated = number[row[~votes]], item[~votes]
        order = np.argsort(rated, kind="stable")
        rated_by, rated = rated_by[order], rated[order]
        best = [BestTargets(len(people), n, points) for points in (min_points, also) if points is not None] if n else []
        target_names = np.full(items + 1 + width, None, object)
        # Sums are whole numbers below 2^53, so they are exact in any order.
        sims = np.zeros((items + 1, 5, width))
        step = max(1, SUM_CELLS // width)
        for place, near in tables:
            start = place * width
            row, item, q = entries(near)
            target, q = near["_o"].to_numpy()[row] - start, q.to_numpy()
            target_names[near["_o"].to_numpy()] = near["_name"].to_pylist()
            passing = pa.array(target_names[start:start + width], pa.string())
            sims.fill(0)
            for k, part in enumerate((q >> HALF_BITS, q & HALF_MASK, np.abs(q) >> HALF_BITS, np.abs(q) & HALF_MASK, 1)):
                sims[item, k, target] = part
            own = slice(*np.searchsorted(rated, [start, start + width]))
            own_user, own_target = rated_by[own], rated[own] - start
            order = np.argsort(own_user, kind="stable")
            own_user, own_target = own_user[order], own_target[order]
            for first in range(0, len(people), step):
                some = slice(first, min(first + step, len(people)))
                sums = np.zeros((some.stop - first, 5, width))
                for k in range(count[first]):
                    at = begin[some][:np.searchsorted(-count[some], -k)] + k
                    vote = sims[voted[at]]
                    vote[:, :2] *= x[at, None, None]
                    sums[:len(at)] += vote
                found = sums[:, 4] >= max(min_points, 1)
                if not boolean:
                    found &= (sums[:, 2] > 0) | (sums[:, 3] > 0)
                known = slice(*np.searchsorted(own_user, [first, some.stop]))
                found[own_user[known] - first, own_target[known]] = False
                user, column = np.nonzero(found)
                parts = sums[user, :, column]
                score = (parts[:, 0] * (1 << HALF_BITS) + parts[:, 1]) / (1 << FIXED_BITS)
                if not boolean:
                    score = score / 1000.0 / ((parts[:, 2] * (1 << HALF_BITS) + parts[:, 3]) / (1 << FIXED_BITS))
                if digits is not None:
                    score = round_half_even(score, digits)
                points = parts[:, 4].astype(np.int64)
                for kept in best:
                    kept.add(user + first, column + start, score, points)
                if not best and len(user):
                    yield pa.record_batch([names.take(pa.array(user + first)), passing.take(pa.array(column)), pa.array(score), pa.array(points)],
                                          names=["_u", "_t", "score", "points"])
        all_names = pa.array(target_names, pa.string())
        for first in range(0, len(people) if best else 0, step):
            found = []
            for kept in best:
                user, at = np.nonzero(kept.points[first:first + step])
                user += first
                found.append((user, kept.target[user, at], kept.score[user, at], kept.points[user, at]))
            user, target, score, points = map(np.concatenate, zip(*found))
            once = np.unique(user * (items + 1) + target, return_index=True)[1]
            yield pa.record_batch([names.take(pa.array(user[once])), all_names.take(pa.array(target[once])), pa.array(score[once]),
                                   pa.array(points[once].astype(np.int64))], names=["_u", "_t", "score", "points"])
    return score_block


def prune_prefs(prefs: DataFrame, k: int, user="uid", item="gid", x="x") -> DataFrame:
    """A user's strongest prefs: those with fewer than ``k`` strictly larger values,
    so ties at the cut are all kept; ``rank`` = 1 + number of larger prefs."""
    return top_n_with_ties(prefs, user, [F.col(x).desc()], k, "rank")


def predict(kept: DataFrame, sims: DataFrame, rated: DataFrame, candidates: DataFrame | None,
            min_points: int, boolean: bool = False, user="uid", item="gid", x="x",
            n: int | None = None, also: int | None = None, digits: int | None = None) -> DataFrame:
    """(user, item, score, points) for items the user never rated.

    ``kept``: (user, item, x) prefs that vote; ``sims``: (item, other, sim) in both
    directions; ``rated``: every (user, item) pref, never recommended back;
    ``candidates``: allowed target items (one column ``item``) or None for all.

    score = sum(s * r) / sum(|s|) with r = x / 1000, or sum(s) for boolean data, rounded half
    to even to ``digits`` if given; points = number of voting prefs; keep points >=
    min_points (and sum|s| > 0).

    With ``n``, only each user's ``n`` best items by score, then item, are returned; with
    ``also``, the ``n`` best of those with at least ``also`` points besides.
    """
    # Dense integer ids, in item order, keep the rows small. The dictionary has one row per item.
    spark = kept.sparkSession
    checkpoint_root(spark)
    s = sims.select("item", "other", "sim")
    if candidates is not None:
        s = s.join(candidates.select(F.col(item).alias("other")), "other", "left_semi")
    s = s.checkpoint()
    ids = dense_index(s.select("item").union(s.select("other")).distinct(), "item", "_i").select("item", F.col("_i").cast("int").alias("_i"))
    to_other = ids.select(F.col("item").alias("other"), F.col("_i").alias("_o"))

    def listed(rows: DataFrame, *keys) -> DataFrame:
        grouped = rows.groupBy(*keys).agg(F.collect_list(F.struct("_i", "_v")).alias("_l"))
        return grouped.select("*", F.col("_l._i").alias("_i"), F.col("_l._v").alias("_v")).drop("_l")
    # Each similarity becomes an integer multiple of 2^-50, summed as two 25-bit halves:
    # exact, so equal vote sets tie exactly whatever their order.
    q = F.round(F.col("sim") * F.lit(float(1 << FIXED_BITS))).cast("bigint").alias("_v")
    near = listed(s.join(ids, "item").join(to_other, "other").select("_o", F.col("other").alias("_name"), "_i", q),
                  "_o", "_name", F.shiftright("_i", ROW_BITS).alias("_part"))
    votes = kept.select(F.col(user).alias("_name"), F.col(item).alias("item"), (F.lit(1) if boolean else F.col(x)).cast("bigint").alias("_v"))
    seen = rated.select(F.col(user).alias("_name"), F.col(item).alias("item"), F.lit(None).cast("bigint").alias("_v"))
    people = (listed(votes.union(seen).join(ids, "item"), "_name")
              .filter(F.size(F.filter("_v", lambda v: v.isNotNull())) >= max(min_points, 1)).checkpoint())
    held = people.agg(F.sum(F.size("_i"))).first()[0] or 0
    blocks = max(1, -(-held // BLOCK_PREFS), spark.sparkContext.defaultParallelism)
    rows = (people.select(F.pmod(F.xxhash64("_name"), F.lit(blocks)).cast("int").alias("_block"), F.lit(None).cast("int").alias("_o"), "_name", "_i", "_v")
            .union(near.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), "_o", "_name", "_i", "_v")))
    out = (rows.repartitionById(blocks, "_block").sortWithinPartitions("_o").select("_o", "_name", "_i", "_v")
           .mapInArrow(scored_targets(ids.count(), min_points, boolean, n, also, digits), "_u string, _t string, score double, points bigint"))
    return out.select(F.col("_u").alias(user), F.col("_t").alias(item), "score", "points")
