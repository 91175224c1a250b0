"""Packing documents into training sequences of a fixed length.

Documents are tokenized and only those longer than a sequence are cut. Which pieces
share a sequence depends on their lengths alone, and there are at most CAPACITY
lengths, so the search runs on counts per length: a small table however large the
corpus is. Its result is a list of fillings (lengths that share a sequence, and how
often that filling is used); every piece finds its place from its number among the
pieces of its length.

The search is bin completion: sequences are completed around the largest piece left,
with fillings that leave little room, and branches whose waste cannot beat the best
solution so far are cut. A best-fit solution is the first incumbent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, saved, slices, tokenizer_file, whole
from .tokenize import text_encoder

CAPACITY = 2048
END = 0
# Fillings the search tries before it keeps the best solution it has.
MAX_FILLINGS = 30_000


class LengthStock:
    """Pieces left, per length."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.nearest = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))

    def best_fit(self, room: int, used: Counter) -> Counter:
        """Fill ``room`` with the largest pieces that fit, beside those in ``used``."""
        filling = Counter(used)
        length = int(self.nearest[room])
        while length:
            fits = min(int(self.counts[length]) - filling[length], room // length)
            if fits > 0:
                filling[length] += fits
                room -= fits * length
            length = int(self.nearest[min(room, length - 1)])
        return filling

    def best_pair(self, room: int, used: Counter) -> Counter:
        """The two pieces that fill ``room`` best, then the largest that still fit."""
        first = np.flatnonzero(self.counts[:room + 1] > 0)
        second = np.minimum(self.nearest[room - first], first)
        for k in np.argsort(room - first - second, kind="stable")[:8].tolist():
            pair = Counter([int(first[k])]) + Counter([int(second[k])] if second[k] else [])
            if all(self.counts[x] >= n + used[x] for x, n in pair.items()):
                return self.best_fit(room - sum(x * n for x, n in pair.items()), used + pair)
        return Counter(used)

    def guesses(self, capacity: int) -> Iterator[tuple[Counter, int]]:
        """A few good fillings around the largest piece left and how often each can be
        used, the least waste first, among equal waste the one with fewer pieces."""
        largest = Counter([int(self.nearest[-1])])
        room = capacity - int(self.nearest[-1])
        greedy = self.best_fit(room, largest)
        found = [greedy, self.best_pair(room, largest)]
        rest = greedy - largest
        if rest:
            last = min(rest)
            kept = greedy - Counter([last])
            found.append(self.best_pair(capacity - size(kept), kept))
        unlike = {tuple(sorted(f.items())): f for f in found}
        for filling in sorted(unlike.values(), key=lambda f: (capacity - size(f), f.total())):
            yield filling, times(self.counts, filling)

    def completions(self, capacity: int) -> Iterator[tuple[Counter, int]]:
        """All undominated fillings around the largest piece left, one after another, and
        how often to use each: as often as it can be, then half as often, down to once.

        The least waste comes first. Among equal waste, larger pieces come first, since
        small pieces can replace large ones later but not the reverse. A filling that
        leaves room for another piece is dominated, so all pieces that fit into the waste
        are in the filling."""
        largest = int(self.nearest[-1])
        room = capacity - largest
        counts = self.counts[:max(room, largest) + 1].copy()
        counts[largest] -= 1
        lengths = np.flatnonzero(counts[:room + 1] > 0)[::-1].tolist()
        within, reach = Counter([largest]), None
        for waste in range(room + 1):
            if lengths and lengths[-1] == waste:
                within[waste] += int(counts[lengths.pop()])
                reach = None
            rest = capacity - waste - size(within)
            if rest < 0:
                return
            reach = reach or reachable(lengths, counts, room)
            # (place in lengths, room still to fill, pieces chosen so far as a linked list)
            branches = [(0, rest, None)] if reach[0] >> rest & 1 else []
            while branches:
                i, rest, chosen = branches.pop()
                if rest:
                    for n in range(min(int(counts[lengths[i]]), rest // lengths[i]) + 1):
                        if reach[i + 1] >> rest - n * lengths[i] & 1:
                            branches.append((i + 1, rest - n * lengths[i], (lengths[i], n, chosen) if n else chosen))
                    continue
                filling = Counter(within)
                while chosen:
                    length, n, chosen = chosen
                    filling[length] += n
                k = times(self.counts, filling)
                while k:
                    yield filling, k
                    k //= 2


def reachable(lengths: list[int], counts: np.ndarray, room: int) -> list[int]:
    """Bit r of the i-th number says whether pieces of ``lengths[i:]`` can fill exactly r."""
    reach = [1]
    for length in reversed(lengths):
        sums, left, step = reach[-1], min(int(counts[length]), room // length), 1
        while left:
            k = min(step, left)
            sums |= sums << k * length
            left, step = left - k, 2 * step
        reach.append(sums & (1 << room + 1) - 1)
    return reach[::-1]


def size(filling: Counter) -> int:
    return sum(length * n for length, n in filling.items())


def times(counts: np.ndarray, filling: Counter) -> int:
    return min(int(counts[length]) // n for length, n in filling.items())


def without(counts: np.ndarray, filling: Counter, k: int) -> np.ndarray:
    left = counts.copy()
    for length, n in filling.items():
        left[length] -= n * k
    return left


def best_fit_solution(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    solution = []
    while counts.any():
        stock = LengthStock(counts)
        largest = int(stock.nearest[-1])
        filling = stock.best_fit(capacity - largest, Counter([largest]))
        k = times(counts, filling)
        solution.append((filling, k))
        counts = without(counts, filling, k)
    return solution


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Fillings and how often to use each, covering ``counts`` (pieces per length) with
    as few sequences as the search finds. A quick search over a few fillings for each piece
    comes first, then one over all of them. Each stops when it meets the lower bound
    ceil(total / capacity) or has tried MAX_FILLINGS fillings."""
    stock = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        stock[length] = n
    best = best_fit_solution(stock, capacity)
    for fillings in (LengthStock.guesses, LengthStock.completions):
        best = improved(best, stock, capacity, fillings)
    return best


def improved(best: list[tuple[Counter, int]], stock: np.ndarray, capacity: int,
             completions: Callable[[LengthStock, int], Iterator[tuple[Counter, int]]]) -> list[tuple[Counter, int]]:
    """The best solution for ``stock`` among ``best`` and those found depth first."""
    total = int((stock * np.arange(capacity + 1)).sum())
    bins = sum(k for _, k in best)
    lower = -(-total // capacity)
    # A node: pieces left, waste so far, fillings chosen so far (a linked list), fillings to try.
    open_nodes = [(stock, 0, None, completions(LengthStock(stock), capacity))]
    tried = 0
    while open_nodes and bins > lower and tried < MAX_FILLINGS:
        left, waste, chosen, fillings = open_nodes[-1]
        filling, k = next(fillings, (None, 0))
        # One sequence fewer than the incumbent leaves only this much waste in all.
        most = (bins - 1) * capacity - total
        if not k or waste + capacity - size(filling) > most:
            open_nodes.pop()
            continue
        tried += 1
        wasted = waste + k * (capacity - size(filling))
        if wasted > most:
            continue
        left, chosen = without(left, filling, k), (filling, k, chosen)
        if left.any():
            open_nodes.append((left, wasted, chosen, completions(LengthStock(left), capacity)))
            continue
        best = []
        while chosen:
            best.append(chosen[:2])
            chosen = chosen[2]
        bins = sum(k for _, k in best)
    return best


class Places:
    """Where the n-th piece of a length goes: (sequence, offset)."""

    def __init__(self, solution: list[tuple[Counter, int]]):
        rows, given, sequence = [], Counter(), 0
        for filling, k in solution:
            offset = 0
            for length, n in sorted(filling.items(), reverse=True):
                rows.append((length << 40 | given[length], sequence, n, offset))
                given[length] += n * k
                offset += length * n
            sequence += k
        self.key, self.sequence, self.each, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length << 40 | number
        row = np.searchsorted(self.key, key, side="right") - 1
        nth, within = np.divmod(key - self.key[row], self.each[row])
        return self.sequence[row] + nth, self.offset[row] + within * length


def token_pieces(docs: DataFrame, tokenizer: str, end: int = END, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document of ``docs`` (doc_id, text) and ``end``, in pieces of at
    most ``capacity``: task and place (how many pieces of this length the task gave before),
    doc_id, piece, start, length, ids (little-endian unsigned 32-bit integers). A null text
    is empty and still has its end id."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, given = text_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for some in slices(batches):
            out = []
            for doc_id, ids in zip(some.column(0).to_pylist(), encoder.ids(some.column(1).to_pylist(), end)):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    out.append((task, given[length], doc_id, piece, at // 4, length, part))
                    given[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.int32()] + [pa.int64()] * 2 + [pa.binary()])],
                ["task", "place", "doc_id", "piece", "start", "length", "ids"])
    return docs.select("doc_id", whole().alias("text")).mapInArrow(
        pieces, "task long, place long, doc_id long, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (task, place, length and any other columns) with sequence_id and offset: no
    sequence exceeds ``capacity`` and its pieces lie side by side from offset 0. The
    pieces should be a saved table, since they are read several times.

    A piece's number among all of its length is its place in its task after those of the
    tasks before. The first numbers are a table of one row per task and length, which Spark
    broadcasts while it is small, so that the pieces themselves are not shuffled."""
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "first", F.coalesce(before, F.lit(0))), "packing-lengths")
    # At most ``capacity`` rows reach the driver.
    lengths = first.groupBy("length").agg(F.sum("count").alias("count")).collect()
    places = Places(complete_bins({r["length"]: r["count"] for r in lengths}, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    found = pieces.join(first.drop("count"), ["length", "task"]).withColumn("_at", place("length", F.col("first") + F.col("place")))
    return found.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The training sequences themselves: sequence_id, ids (concatenated pieces) and
    pieces (offset, length, doc_id, piece) in order."""
    placed = packed(saved(token_pieces(docs, tokenizer), "packing-pieces"))
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    joined = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["offset"].alias("offset"), p["length"].alias("length"),
                                                p["doc_id"].alias("doc_id"), p["piece"].alias("piece"))).alias("pieces"))


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = token_pieces(documents(spark, folder), tokenizer or tokenizer_file("word_bpe_49k.json"))
    short = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packing-pieces")
    return packed(short).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
