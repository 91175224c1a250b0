"""Removal of passages that occur more than once anywhere in the corpus.

A byte goes if some string of LENGTH bytes that covers it also starts elsewhere. Sorting a
suffix for every byte of the corpus is out of reach, so the suffix arrays here are sparse:

* The LENGTH-byte strings of a text are cut into segments by the smallest hash of the
  short grams in them, their *head*. Equal strings have equal heads wherever they stand, so
  only suffixes that begin with segments of one head can share a long match. There is about
  one segment in 85 bytes.
* Texts arrive in batches. The array of a new batch lists its heads and what follows them, as
  a hash (*body*). It is merge-scanned against the arrays of earlier batches for heads in
  both. Then arrays of equal size are merged, so that n batches leave at most log n arrays
  and a row is merged log n times.
* A shared head that always has the same body is repeated throughout. Others are settled
  exactly: one text of each body is read again and its strings are compared one by one.

Nothing is ever paired with everything else: all steps are counts and joins by key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, saved, text_key, whole
from .near_dedup import BASE, mixed

LENGTH = 200
GRAM = 32
BATCHES = 4
# Heads with more different bodies than this are settled by counting strings across tasks.
MANY_BODIES = 2000
# Texts are worked on in pieces of this many bytes at most, which bounds memory.
PIECE = 1 << 20


class Bytes:
    """Hashes of any stretch of ``data``, from prefix sums of a polynomial over its bytes."""

    powers = inverse = np.ones(1, np.uint64)
    letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Bytes.powers):
            steps, back = np.full(2 * len(data) + 1, BASE, np.uint64), np.full(2 * len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            Bytes.powers, Bytes.inverse = np.cumprod(steps), np.cumprod(back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, by windows of doubling width."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])


def segments_of(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """The segments of all ``pieces``: piece number, start in the piece, number of strings
    that start in it, head, body, and whether one of its strings may occur in it twice."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    if not len(sizes) or sizes.max() < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5)) + (np.zeros(0, bool),)
    text = Bytes(np.frombuffer(b"".join(pieces), np.uint8))
    at = np.arange(ends[-1] - GRAM + 1)
    grams = text.hashes(at, at + GRAM)
    least = least_in_window(grams, LENGTH - GRAM + 1)
    inside = np.flatnonzero(np.arange(len(least)) + LENGTH <= np.repeat(ends, sizes)[:len(least)])
    head = least[inside]
    begins = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (np.diff(inside) > 1)]))
    stops = np.append(begins[1:], len(inside)) - 1
    first, last = inside[begins], inside[stops]
    # The head's gram leaves the strings of a segment with the last one, unless it recurs.
    leaves = grams[inside] == head
    again = np.add.reduceat(leaves.astype(np.int64), begins) - leaves[stops] > 0
    piece = np.searchsorted(ends, first, side="right")
    return (piece, first - (ends - sizes)[piece], last - first + 1, head[begins].view(np.int64),
            text.hashes(first, last + LENGTH).view(np.int64), again)


def text_segments(texts: DataFrame) -> DataFrame:
    """(key, start, strings, head, body, again) for the segments of ``texts`` (key, text)."""
    names = ["key", "start", "strings", "head", "body", "again"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
        keys, starts, held, size = [], [], [], 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                text = text.as_buffer()
                for start in range(0, max(text.size - LENGTH + 1, 0), PIECE):
                    keys.append(key.as_py())
                    starts.append(start)
                    held.append(text.slice(start, min(PIECE + LENGTH - 1, text.size - start)).to_pybytes())
                    size += len(held[-1])
                    if size >= PIECE:
                        yield keys, starts, held
                        keys, starts, held, size = [], [], [], 0
        yield keys, starts, held

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, starts, held in pieces(batches):
            piece, start, *rest = segments_of(held)
            start = start + np.array(starts, np.int64)[piece]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(piece)), *map(pa.array, (start, *rest))], names)
    return texts.select("key", F.col("text").cast("binary")).mapInArrow(
        cut, "key binary, start long, strings long, head long, body long, again boolean")


class SuffixIndex:
    """Sparse suffix arrays of the batches added so far, in levels of doubling size. An array
    has one row per head: how many segments begin with it, the least and greatest body after
    it, and whether a string may occur in one segment twice."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("head").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("again").alias("again"))

    def add(self, segments: DataFrame) -> None:
        """Add a batch: find the heads that it repeats itself or shares with an earlier level,
        then merge levels of equal size. A merged level is built when it is scanned."""
        rows = segments.select("head", F.lit(1).cast("long").alias("n"), F.col("body").alias("low"), F.col("body").alias("high"), "again")
        new = saved(self._merged(rows), "suffix-array")
        self.matches.append(new.filter("n > 1 or again"))
        for at, (size, level) in enumerate(self.levels):
            if size > 1:
                level = saved(level, "suffix-array")
                self.levels[at] = (size, level)
            old = level.select("head", *[F.col(c).alias(f"old_{c}") for c in ("n", "low", "high", "again")])
            self.matches.append(new.join(old, "head").selectExpr(
                "head", "n + old_n as n", "least(low, old_low) as low", "greatest(high, old_high) as high", "again or old_again as again"))
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, two) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._merged(one.union(two))))

    def shared_heads(self) -> DataFrame:
        """(head, open): the heads of possible matches; open if the texts after them differ."""
        found = self.matches[0]
        for more in self.matches[1:]:
            found = found.union(more)
        return self._merged(found).select("head", F.expr("low <> high or again").alias("open"))


def packed_texts(keyed: DataFrame) -> DataFrame:
    """One row per distinct text of ``keyed`` (key, text): key, packed (compressed bytes)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([zlib.compress(t.as_buffer(), 1) for t in batch.column(1)], pa.binary())], ["key", "packed"])
    rows = keyed.select("key", F.col("text").cast("binary")).mapInArrow(pack, "key binary, packed binary")
    return rows.groupBy("key").agg(F.first("packed").alias("packed"))


def string_hashes(passage: pa.Buffer) -> np.ndarray:
    """Hashes of all strings of LENGTH bytes in a passage."""
    at = np.arange(passage.size - LENGTH + 1)
    return Bytes(np.frombuffer(passage, np.uint8)).hashes(at, at + LENGTH).view(np.int64)


def repeated_strings(texts: DataFrame, bodies: DataFrame) -> DataFrame:
    """(head, body, offsets): where in the given ``bodies`` (head, body, place) strings start
    that occur more than once among them. One text of each body is read. The strings of a
    head are compared in one task, unless it has over MANY_BODIES; then they are counted by
    hash, each string a row."""
    wanted = bodies.groupBy("place.key").agg(F.collect_list(F.struct("place.start", "place.strings", "head", "body")).alias("segments"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, rows in zip(*batch.columns):
                text = zlib.decompress(packed.as_buffer())
                start, count, head, body = (rows.values.field(i) for i in range(4))
                yield pa.RecordBatch.from_arrays([head, body, pa.array([text[a:a + n + LENGTH - 1] for a, n in zip(start.to_pylist(), count.to_pylist())],
                                                                       pa.binary())], ["head", "body", "passage"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(head: int, held: list[tuple]) -> pa.RecordBatch:
            own = [string_hashes(passage) for _, passage in held]
            _, string, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
            often = np.split(times[string] > 1, np.cumsum([len(o) for o in own])[:-1])
            return pa.RecordBatch.from_arrays([pa.array([head] * len(held), pa.int64()), pa.array([b for b, _ in held], pa.int64()),
                                               pa.array([np.flatnonzero(o) for o in often], pa.list_(pa.int32()))], ["head", "body", "offsets"])
        head, held = None, []
        for batch in batches:
            for here, body, passage in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if here != head and held:
                    yield settled(head, held)
                    held = []
                head = here
                held.append((body, passage.as_buffer()))
        if held:
            yield settled(head, held)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([string_hashes(p.as_buffer()) for p in batch.column(2)],
                                                                                         pa.list_(pa.int64()))], ["head", "body", "strings"])
    read = saved(texts.join(wanted, "key").select("packed", "segments").mapInArrow(
        passages, "head long, body long, passage binary"), "suffix-passages")
    sizes = read.groupBy("head").agg(F.count(F.lit(1)).alias("n"))
    few = (read.join(sizes.filter(F.col("n") <= MANY_BODIES).select("head"), "head").repartition("head").sortWithinPartitions("head")
           .mapInArrow(compared, "head long, body long, offsets array<int>"))
    many = read.join(sizes.filter(F.col("n") > MANY_BODIES).select("head"), "head")
    each = many.mapInArrow(strings, "head long, body long, strings array<long>").select("head", "body", F.posexplode("strings").alias("offset", "string"))
    often = each.groupBy("head", "string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("head", "string")
    return few.union(each.join(often, ["head", "string"]).groupBy("head", "body").agg(F.collect_list("offset").alias("offsets")))


def removed_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the stretches from ``starts`` to ``ends`` cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def distinct_texts_without_repeats(docs: DataFrame) -> DataFrame:
    """One row per distinct text: key, n_bytes, n_removed, n_spans (runs removed), kept
    (the remaining bytes)."""
    keyed = docs.select(whole().alias("text")).withColumn("key", text_key(F.col("text")))
    segments = saved(text_segments(keyed), "suffix-segments")
    index = SuffixIndex()
    for batch in range(BATCHES):
        index.add(segments.filter(F.pmod(F.xxhash64("key"), F.lit(BATCHES)) == batch))
    shared = saved(segments.drop("again").join(index.shared_heads(), "head"), "suffix-shared")
    texts = packed_texts(keyed)
    bodies = saved(shared.filter("open").groupBy("head", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "strings")).alias("place")), "suffix-bodies")
    everywhere = F.lit(None).cast("array<int>").alias("offsets")
    verdicts = bodies.filter("n > 1").select("head", "body", everywhere).union(repeated_strings(texts, bodies))
    hits = shared.filter("not open").select("key", "start", "strings", everywhere).union(
        shared.filter("open").join(verdicts.filter("offsets is null or size(offsets) > 0"), ["head", "body"]).select("key", "start", "strings", "offsets"))
    hits = hits.groupBy("key").agg(F.collect_set(F.struct("start", "strings", "offsets")).alias("hits"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, packed, found in zip(*batch.columns):
                text, key = zlib.decompress(packed.as_buffer()), key.as_py()
                if not found.is_valid:
                    rows.append((key, len(text), 0, 0, text))
                    continue
                starts, ends = [], []
                for start, strings, offsets in zip(*(found.values.field(i) for i in range(3))):
                    own = np.array([start.as_py()]) if not offsets.is_valid else start.as_py() + offsets.values.to_numpy().astype(np.int64)
                    starts.append(own)
                    ends.append(own + LENGTH + (0 if offsets.is_valid else strings.as_py() - 1))
                starts, ends = removed_runs(np.concatenate(starts), np.concatenate(ends))
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
                rows.append((key, len(text), len(text) - len(kept), len(starts), kept))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["key", "n_bytes", "n_removed", "n_spans", "kept"])
    return texts.join(hits, "key", "left").select("key", "packed", "hits").mapInArrow(
        cleaned, "key binary, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, n_bytes,
    n_removed, n_spans and kept, the text's UTF-8 bytes without repeated passages.

    All occurrences of a repeated passage go, the first one too; matches never cross
    texts and are judged on the input. A null text is empty; repeated rows are copies, so
    texts of LENGTH bytes or more among them lose everything. An empty table gives an
    empty result.
    """
    cleaned = saved(distinct_texts_without_repeats(docs), "suffix-cleaned")
    return docs.select("doc_id", text_key(whole()).alias("key")).join(cleaned, "key").drop("key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from each document of the ``documents`` table."""
    docs = documents(spark, folder)
    cleaned = saved(distinct_texts_without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"), "suffix-cleaned")
    return docs.select("doc_id", text_key(whole()).alias("key")).join(cleaned, "key").drop("key")
