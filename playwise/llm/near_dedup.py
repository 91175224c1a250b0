"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of five-word shingles. Weights are damped TF-IDF, so passages
that many documents share count less. Improved consistent weighted sampling gives every
text SAMPLES samples that agree between two texts as often as their weighted Jaccard
similarity says. The samples are cut into bands; texts that agree in a band meet in its
bucket and are compared exactly. Linked texts form classes.

* Exact copies are one text throughout; they never meet as pairs.
* LEADER_ROUNDS rounds bring large families together. In them a text is compared with the
  leaders of its buckets only, so n texts give at most BANDS * n pairs, however large a
  bucket is: with one leader in the first round, later with those of its buckets split by
  the value of a second band.
* Texts whose buckets still hold several classes are then settled exactly. Two similar
  texts share one of their rarest shingles, so every two texts of different classes that
  do are compared, unless their sizes rule it out. A passage that many texts share is not
  among the rarest shingles and brings no pairs. Two texts meet at the first shingles
  they have in common, not at each one.
* Document frequencies are counted over the whole corpus in BUCKETS hashed counters,
  a table that stays small however large the corpus is.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.expand import fan_out_join
from .common import documents, saved, slices, text_key, whole

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
SAMPLES = BANDS * ROWS
BUCKETS = 1 << 16
# The weight of the most frequent shingle relative to a unique one. A large family of
# near-copies makes its own shingles frequent and must still reach the threshold.
LEAST_WEIGHT = 0.75
LEADER_ROUNDS = 3
# Shingles before a rare one that travel with it, to tell a pair that has met already.
BEFORE = 6
# Bounds on similarities are this much looser, for rounding.
SLACK = 1 - 1e-6
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of all word windows of a text, by prefix sums of a polynomial over its bytes."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            steps = np.full(2 * n, BASE, np.uint64)
            back = np.full(2 * n, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverse = np.cumprod(steps), np.cumprod(back)

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(distinct shingles, how often each occurs). Words are compared in lower case. A
        text of fewer than SHINGLE words is one shingle; one without words has none."""
        data = np.frombuffer(" ".join(text.lower().split()).encode("utf-8", "replace"), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._grow(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.powers[:len(data)])])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        width = min(SHINGLE, len(starts))
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
        return np.unique(mixed((sums[ends] - sums[starts]) * self.inverse[starts]), return_counts=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of documents per hashed counter, over all of ``texts`` (text)."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, found = Shingler(), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found += np.bincount(np.unique(shingler.shingles(text)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        hit = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": hit, "n": found[hit]})
    summed = texts.select("text").mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = np.zeros(BUCKETS, np.int64)
    # At most BUCKETS rows.
    for row in summed.collect():
        table[row["bucket"]] = row["n"]
    return table


class Weights:
    """Damped TF-IDF weight of a shingle: (1 + ln tf) times a factor between LEAST_WEIGHT
    and 1 that grows with ln(1 + documents / document frequency)."""

    def __init__(self, frequencies: np.ndarray, documents: int):
        rarity = np.log1p(documents / np.maximum(frequencies, 1)) / np.log1p(max(documents, 1))
        self.factor = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.minimum(rarity, 1)

    def of(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self.factor[(shingles % np.uint64(BUCKETS)).astype(np.int64)]


def samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES consistent weighted samples, each a hash of the chosen shingle and its
    quantised weight. Two sets agree in a sample with the probability of their weighted
    Jaccard similarity.

    For shingle and sample, r and c are Gamma(2, 1) and b uniform, all drawn from a hash
    of the two; with t = floor(ln w / r + b) the shingle with the least
    ln c - r (t - b + 1) is chosen.
    """
    out = np.empty(SAMPLES, np.uint64)
    log_weight = np.log(weights).astype(np.float32)
    step = max(1, (1 << 16) // len(shingles))
    for first in range(0, SAMPLES, step):
        salt = np.arange(first + 1, min(first + step, SAMPLES) + 1, dtype=np.uint64) * np.uint64(BASE)
        draw = mixed(shingles ^ salt[:, None])
        again = draw * np.uint64(0xD6E8FEB86659FD93)
        uniform = lambda bits, shift, width: ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.float32) + np.float32(0.5)
        c = -np.log(uniform(draw, 0, 32) * uniform(draw, 32, 32) * np.float32(2.0 ** -64))
        r = -np.log(uniform(again, 22, 21) * uniform(again, 43, 21) * np.float32(2.0 ** -42))
        b = uniform(again, 6, 16) * np.float32(2.0 ** -16)
        t = np.floor(log_weight / r + b)
        chosen = np.argmin(np.log(np.maximum(c, np.float32(1e-30))) - r * (t - b + 1), axis=1)
        rows = np.arange(len(salt))
        out[first:first + len(salt)] = mixed(shingles[chosen] + t[rows, chosen].astype(np.int64).astype(np.uint64) * np.uint64(BASE))
    return out


def banded(texts: DataFrame, weights: Weights) -> DataFrame:
    """(key, bands) for the texts (key, text) that have a word; equal texts of a task once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, places = Shingler(), np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(BASE)
        for batch in slices(batches):
            found = {}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key in found:
                    continue
                shingles, counts = shingler.shingles(text)
                if len(shingles):
                    own = samples(shingles, weights.of(shingles, counts)).reshape(BANDS, ROWS)
                    found[key] = mixed((mixed(own ^ places)).sum(axis=1, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["key", "bands"])
    return texts.select("key", "text").mapInArrow(sketch, "key binary, bands array<bigint>")


def similar(pairs: DataFrame, weights: Weights) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose weighted Jaccard similarity, or share of
    common shingles, is SIMILARITY or more, as (a, b)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, recent = Shingler(), OrderedDict()

        def weighted(key: bytes, text: str) -> tuple[np.ndarray, np.ndarray]:
            if key not in recent:
                shingles, counts = shingler.shingles(text)
                recent[key] = shingles, weights.of(shingles, counts)
                if len(recent) > 64:
                    recent.popitem(last=False)
            recent.move_to_end(key)
            return recent[key]

        for batch in slices(batches):
            keep = []
            for a, b, text_a, text_b in zip(*(column.to_pylist() for column in batch.columns)):
                (one, weight_one), (two, weight_two) = weighted(a, text_a), weighted(b, text_b)
                _, in_one, in_two = np.intersect1d(one, two, assume_unique=True, return_indices=True)
                common = np.minimum(weight_one[in_one], weight_two[in_two]).sum()
                keep.append(common >= SIMILARITY * (weight_one.sum() + weight_two.sum() - common)
                            or len(in_one) >= SIMILARITY * (len(one) + len(two) - len(in_one)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def rare_shingles(texts: DataFrame, weights: Weights) -> DataFrame:
    """The rarest shingles of the ``texts`` (key, text, label): shingle, key, label, the
    number and weight of all shingles of the text (n, weight), and of those that are no
    rarer than this one (n_left, weight_left), and up to BEFORE next rarer ones (before).

    All texts rank shingles alike, by how many of ``texts`` have them. What two texts have
    in common is no rarer than their first common shingle, so that one has at least
    SIMILARITY of either text left, in number or in weight; only such shingles are given.
    """
    frequencies = document_frequencies(texts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches):
            rows, sizes, earlier, n_earlier = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                shingles, counts = shingler.shingles(text)
                order = np.lexsort((shingles, frequencies[(shingles % np.uint64(BUCKETS)).astype(np.int64)]))
                weight = weights.of(shingles, counts)[order]
                n_left, weight_left = np.arange(len(order), 0, -1), np.cumsum(weight[::-1])[::-1]
                first = (n_left >= SLACK * SIMILARITY * len(order)) | (weight_left >= SLACK * SIMILARITY * weight_left[0])
                sizes.append(int(first.sum()))
                rows.append((shingles[order][first].view(np.int64), np.full(sizes[-1], len(order)), n_left[first],
                             np.full(sizes[-1], weight_left[0]), weight_left[first]))
                place = np.arange(sizes[-1])[:, None] - np.arange(1, BEFORE + 1)
                earlier.append(rows[-1][0][place[place >= 0]])
                n_earlier.extend((place >= 0).sum(axis=1))
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            shingle, *numbers = (np.concatenate(column) for column in zip(*rows))
            before = pa.ListArray.from_arrays(pa.array(np.cumsum(n_earlier), pa.int32()), pa.array(np.concatenate(earlier)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle), batch.column("key").take(owner), batch.column("label").take(owner), *map(pa.array, numbers), before],
                ["shingle", "key", "label", "n", "n_left", "weight", "weight_left", "before"])
    return texts.select("key", "text", "label").mapInArrow(
        rarest, "shingle long, key binary, label binary, n long, n_left long, weight double, weight_left double, before array<bigint>")


def unsettled_pairs(texts: DataFrame, weights: Weights) -> DataFrame:
    """(a, b) for every two ``texts`` (key, text, label) of different labels that can be
    similar. Texts of the most frequent label of a shingle are not paired among each other,
    so a large class costs only as much as there are texts beside it."""
    rare = saved(rare_shingles(texts, weights), "near-rare")
    ones = F.count(F.lit(1))
    holders = {"holders": F.xxhash64("key"), "holders_too": F.xxhash64(F.lit(1), "key")}
    labels = rare.groupBy("shingle", "label").agg(
        ones.alias("texts"), F.sum("n_left").alias("left"), *[F.bit_xor(h).alias(name) for name, h in holders.items()])
    shingles = labels.groupBy("shingle").agg(
        F.max(F.struct("texts", "label")).getField("label").alias("most"), ones.alias("labels"), F.sum("texts").alias("texts"),
        F.sum("left").alias("left"), *[F.bit_xor(name).alias(name) for name in holders])
    # A shingle whose texts are all in one class has nothing left to find. Of the shingles
    # that the same texts hold, such as those of one passage, the rarest brings every pair.
    open_shingles = shingles.filter("labels > 1").groupBy("texts", *holders).agg(
        F.max(F.struct("left", "shingle", "most")).alias("rarest")).select("rarest.shingle", "rarest.most")
    # The smaller of two similar texts has at least this share left: early in one text, a
    # shingle meets all others, late in it only those that have it early.
    share = SLACK * SIMILARITY / (1 + SIMILARITY)
    early = F.expr(f"n_left >= {2 * share} * n or weight_left >= {2 * share} * weight")
    held = saved(rare.join(open_shingles, "shingle").withColumn("early", early), "near-rare")
    values = ["key", "label", "n", "n_left", "weight", "weight_left", "before"]
    one = held.filter("label <> most").select(
        F.struct("shingle", "early").alias("meeting"), *[F.col(c).alias(f"{c}_one") for c in values])
    two = held.withColumn("meets", F.explode(F.expr("if(early, array(true, false), array(true))"))).select(
        F.struct("shingle", F.col("meets").alias("early")).alias("meeting"), *values)
    alike = " or ".join(f"least({x}_left_one, {x}_left) >= {share} * ({x}_one + {x})" for x in ("n", "weight"))
    # Two texts with a common shingle just before this one have met there.
    met = fan_out_join(one, two, "meeting", "key_one").filter(
        f"label_one <> label and ({alike}) and not arrays_overlap(before_one, before)")
    return met.select(F.least("key_one", "key").alias("a"), F.greatest("key_one", "key").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of the undirected links (a, b): the smallest node that
    is reachable. Labels spread to neighbours and then follow their own labels, so long
    chains close in few rounds."""
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label"))
    while True:
        labels = saved(labels, "near-labels")
        spread = edges.join(labels.select(F.col("node").alias("a"), "label"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("near"))
        nearer = saved(labels.join(spread, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "near-labels")
        if nearer.filter("old <> label").isEmpty():
            return labels
        follow = nearer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = nearer.join(follow, "label").select("node", F.col("next").alias("label"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    class_id (the smallest doc_id of the class), class_texts (its different texts),
    text_key and class_label (the smallest text key of the class).

    Identical texts always share a class; null counts as empty. Texts without a word
    have no near-duplicates but their copies. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole().alias("text")).withColumn("key", text_key(F.col("text")))
    weights = Weights(document_frequencies(texts), docs.count())
    bands = banded(texts, weights).groupBy("key").agg(F.first("bands").alias("bands"))
    bands = saved(bands, "near-bands")
    places = bands.select("key", F.posexplode("bands").alias("band", "value"))
    shared = places.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", "value")
    places = saved(places.join(shared, ["band", "value"]), "near-places")
    wanted = places.select("key").distinct()
    read = saved(texts.select("key", "text").join(wanted, "key").groupBy("key").agg(F.first("text").alias("text")), "near-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        one = read.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
        two = read.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
        return saved(similar(saved(pairs, "near-pairs").join(two, "b").join(one, "a"), weights), "near-links")

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        classes = (links.join(labels.select(F.col("key").alias("a"), F.col("label").alias("la")), "a")
                   .join(labels.select(F.col("key").alias("b"), F.col("label").alias("lb")), "b")
                   .select(F.col("la").alias("a"), F.col("lb").alias("b")))
        new = components(classes).select(F.col("node").alias("label"), F.col("label").alias("new"))
        return saved(labels.join(new, "label", "left").select("key", F.coalesce("new", "label").alias("label")), "near-classes")

    def still_open(places: DataFrame, labels: DataFrame) -> DataFrame:
        """The places in buckets that hold several classes; the others have nothing left to find."""
        here = places.join(labels, "key")
        buckets = here.groupBy("band", "value").agg(
            F.min("label").alias("least"), F.max("label").alias("most")).filter("least <> most").select("band", "value")
        return saved(here.join(buckets, ["band", "value"]).select("key", "band", "value"), "near-places")

    labels = saved(wanted.select("key", F.col("key").alias("label")), "near-classes")
    for turn in range(LEADER_ROUNDS):
        # In the first round the second band is the first one, which splits nothing.
        second = F.get("bands", (F.col("band") + turn) % BANDS)
        split = places.join(labels, "key").join(bands, "key").select("key", "label", "band", "value", second.alias("second"))
        order = F.struct(F.xxhash64(F.lit(turn), "key").alias("order"), "key", "label")
        leaders = split.groupBy("band", "value", "second").agg(F.min(order).alias("leader"))
        led_by = split.join(leaders, ["band", "value", "second"]).filter("label <> leader.label").groupBy(F.col("key").alias("a"))
        # A text has at most BANDS leaders.
        met = F.collect_set("leader.key") if turn else F.array(F.min("leader").getField("key"))
        labels = joined(labels, compared(led_by.agg(met.alias("b")).select("a", F.explode("b").alias("b"))))
        places = still_open(places, labels)
    unsettled = saved(read.join(places.select("key").distinct(), "key").join(labels, "key"), "near-unsettled")
    labels = joined(labels, compared(unsettled_pairs(unsettled, weights)))

    members = texts.select("doc_id", "key")
    each = saved(members.groupBy("key").agg(F.min("doc_id").alias("first_id")), "near-keys").join(labels, "key", "left").select(
        "key", "first_id", F.coalesce("label", "key").alias("label"))
    classes = each.groupBy("label").agg(F.min("first_id").alias("class_id"), F.count(F.lit(1)).alias("class_texts"))
    named = saved(each.join(classes, "label").select("key", "class_id", "class_texts", "label"), "near-named")
    return members.join(named, "key").select("doc_id", "class_id", "class_texts", F.col("key").alias("text_key"),
                                             F.col("label").alias("class_label"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each class the one whose doc_id names it, with
    all its columns. If several texts share that doc_id, the smallest text key stays."""
    named = near_duplicate_classes(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    stays = saved(named.groupBy("class_label").agg(F.min("text_key").alias("_key")).select("_key"), "near-stays")
    # The row travels as one column, so that its own columns may have any name.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", text_key(whole()).alias("_key"))
    first = F.row_number().over(Window.partitionBy("_key").orderBy(F.col("doc_id").asc_nulls_last())) == 1
    return rows.join(stays, "_key", "left_semi").withColumn("_first", first).filter("_first").select("_row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(documents(spark, folder))
