"""Masked pseudo-likelihood scores from a small bidirectional network.

The network sees the two words on either side of a position and predicts the word in
between; the logarithms of these probabilities, summed over a text, score how much it
reads like the corpus. Words are predicted in two steps, so that thousands of them have an
output of their own at little cost:

* first the word's token: the FREQUENT most frequent words have one each, all others share
  CLASSES tokens by their last two bytes;
* then the word within its class, by weights of that class: its OWN most frequent words have
  an output each, the others share SHARED outputs by a hash.

Words that share an output are told apart by their counts in the whole corpus. Every word
that makes up one in MOST_WORDS of the corpus (and occurs LEAST_COUNT times) is listed with
its count, so the list grows with the corpus but can never exceed MOST_WORDS words.

Training starts on a small sample in one task, then every partition trains a copy on
all its documents, and the copies are averaged by the words they have seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, documents, saved, whole

FREQUENT, CLASSES = 64, 64
TOKENS = FREQUENT + CLASSES
OWN, SHARED = 48, 16
SLOTS = OWN + SHARED
# Outputs: one per frequent word, then SLOTS per class.
OUTPUTS = FREQUENT + CLASSES * SLOTS
# The token of each output.
TOKEN = np.concatenate([np.arange(FREQUENT), np.repeat(np.arange(FREQUENT, TOKENS), SLOTS)]).astype(np.int16)
LEAST_COUNT, MOST_WORDS = 5, 1 << 20
# The token beyond both ends of a text.
EDGE = TOKENS
AROUND = (-2, -1, 1, 2)
HIDDEN = 32
BATCH = 8192
RATE = 0.05
# Documents of the first training sample and how often it is read.
WARM_UP_DOCUMENTS, WARM_UP_PASSES = 400, 3
# Weights of the window, of the tokens, and of the words of each class; the last row of
# the latter two is for a constant input.
SHAPES = ((len(AROUND), TOKENS + 1, HIDDEN), (HIDDEN + 1, TOKENS), (CLASSES, HIDDEN + 1, SLOTS))
# Weights are averaged in pieces of this size.
PIECE = 4096


def shared_place(word: bytes) -> int:
    """Which of the CLASSES * SHARED shared outputs a word has: by its ending, then its hash."""
    return zlib.crc32(word[-2:]) % CLASSES * SHARED + zlib.crc32(word) % SHARED


SHARED_PLACE_SQL = f"crc32(substring(cast(word as binary), -2, 2)) % {CLASSES} * {SHARED} + crc32(cast(word as binary)) % {SHARED}"
# The output of each shared place.
SHARED_OUTPUT = FREQUENT + np.arange(CLASSES * SHARED) // SHARED * SLOTS + OWN + np.arange(CLASSES * SHARED) % SHARED


def lowered() -> Column:
    """The text in lower case as UTF-8, whose words ``bytes.split`` finds as WORD does."""
    return F.lower(whole()).cast("binary").alias("text")


class Vocabulary(dict):
    """Word -> place in ``output`` and ``log_share`` (the logarithm of the word's share of its
    output). The last places are for words not in ``words``, by ``shared_place``; such words
    are added as they are met, up to a limit. ``counts`` has the words per output."""

    def __init__(self, words: list[bytes], output: np.ndarray, log_share: np.ndarray, counts: np.ndarray):
        super().__init__((word, k) for k, word in enumerate(words))
        self.words, self.output, self.log_share, self.counts = words, output, log_share, counts

    def __reduce__(self):
        return type(self), (self.words, self.output, self.log_share, self.counts)

    def __missing__(self, word: bytes) -> int:
        place = len(self.words) + shared_place(word)
        if len(self) < len(self.words) + 500_000:
            self[word] = place
        return place

    def places(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, text.split()), np.int32)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(the tokens around each word, the word's own output) for the outputs of texts one after another."""
    gap = np.full(2, -1, np.int16)
    joined = np.concatenate([part for text in texts for part in (gap, text)] + [gap])
    places = np.flatnonzero(joined >= 0)
    tokens = np.where(joined >= 0, TOKEN[joined], EDGE)
    return np.stack([tokens[places + k] for k in AROUND]), joined[places]


def softmax(hidden: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(odds of every output, their sums) for each row of ``hidden``."""
    odds = hidden @ weights
    np.exp(np.clip(odds, -40, 40, out=odds), out=odds)
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def probability(hidden: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    odds, sums = softmax(hidden, weights)
    return odds[np.arange(len(odds)), wanted].astype(float) / sums


def slopes(hidden: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the summed loss by ``weights`` and by ``hidden``."""
    wrong, sums = softmax(hidden, weights)
    wrong[np.arange(len(wrong)), wanted] -= sums
    share = (1 / sums)[:, None]
    return (hidden * share).T @ wrong, (wrong @ weights.T) * share


def by_class(output: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(class, its rows, their outputs within the class) for the classes met in ``output``."""
    order = np.argsort(TOKEN[output], kind="stable")
    ends = np.searchsorted(TOKEN[output[order]], np.arange(FREQUENT, TOKENS + 1))
    for k in np.flatnonzero(np.diff(ends)):
        rows = order[ends[k]:ends[k + 1]]
        yield k, rows, output[rows] - (FREQUENT + k * SLOTS)


class WindowNetwork:
    """One hidden layer over the window, a softmax over the tokens and one over the words of
    each class, trained by Adagrad. It starts from the ``counts`` of the outputs, if given."""

    def __init__(self, flat: np.ndarray | None = None, counts: np.ndarray | None = None):
        ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES])
        self.flat = np.random.default_rng(3).normal(0, 0.1, ends[-1]).astype(np.float32) if flat is None else flat.astype(np.float32)
        self.tables, self.tokens, self.words = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, ends[:-1]), SHAPES))
        if flat is None and counts is not None:
            in_class = counts[FREQUENT:].reshape(CLASSES, SLOTS) + 0.1
            tokens = np.concatenate([counts[:FREQUENT] + 0.1, in_class.sum(axis=1)])
            self.tokens[-1] = np.log(tokens / tokens.sum())
            self.words[:, -1] = np.log(in_class / in_class.sum(axis=1, keepdims=True))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        out = np.ones((around.shape[1], HIDDEN + 1), np.float32)
        np.tanh(sum(table[tokens] for table, tokens in zip(self.tables, around)), out=out[:, :-1])
        return out

    def log_probability(self, around: np.ndarray, output: np.ndarray) -> np.ndarray:
        out = np.empty(len(output))
        for at in range(0, len(output), BATCH):
            wanted = output[at:at + BATCH]
            hidden = self.hidden(around[:, at:at + BATCH])
            found = probability(hidden, self.tokens, TOKEN[wanted])
            for k, rows, words in by_class(wanted):
                found[rows] *= probability(hidden[rows], self.words[k], words)
            out[at:at + BATCH] = np.log(found)
        return out

    def train(self, around: np.ndarray, output: np.ndarray, squares: list[np.ndarray]) -> None:
        """One pass over the windows."""
        for at in range(0, len(output), BATCH):
            seen, wanted = around[:, at:at + BATCH], output[at:at + BATCH]
            hidden = self.hidden(seen)
            by_tokens, back = slopes(hidden, self.tokens, TOKEN[wanted])
            by_words = np.zeros_like(self.words)
            for k, rows, words in by_class(wanted):
                by_words[k], more = slopes(hidden[rows], self.words[k], words)
                back[rows] += more
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            by_tables = np.stack([summed_by(tokens, back, TOKENS + 1) for tokens in seen])
            for value, slope, square in zip((self.tables, self.tokens, self.words), (by_tables, by_tokens, by_words), squares):
                slope /= len(wanted)
                square += slope * slope
                value -= RATE * slope / np.sqrt(square)


def summed_by(tokens: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sums of the ``rows`` that share a token, in a table of ``size`` rows."""
    order = np.argsort(tokens, kind="stable")
    ranked = tokens[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[ranked[starts]] = np.add.reduceat(rows[order], starts)
    return out


def learned_vocabulary(docs: DataFrame) -> Vocabulary:
    """The vocabulary of ``docs``, counted over every text; ties go by the word. Words that are
    not listed share what they have of an output equally, with one more for words that are not
    in ``docs``."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(whole()), F.lit(WORD), 0)).alias("word"))
    counted = saved(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "model-words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_listed = F.col("n") >= max(LEAST_COUNT, total / MOST_WORDS)
    # At most MOST_WORDS rows, since each is that share of the corpus.
    listed = counted.filter(is_listed).select(F.col("word").cast("binary").alias("word"), "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    names, n = listed["word"].to_pylist(), listed["n"].to_numpy()
    output = SHARED_OUTPUT[np.fromiter(map(shared_place, names), np.int64, len(names))]
    output[:FREQUENT] = np.arange(len(output[:FREQUENT]))
    rank = pd.Series(TOKEN[output]).groupby(TOKEN[output]).cumcount().to_numpy()
    first = (output >= FREQUENT) & (rank < OWN)
    output[first] = FREQUENT + (TOKEN[output[first]] - FREQUENT) * SLOTS + rank[first]

    other_words, other_n = np.ones(CLASSES * SHARED), np.ones(CLASSES * SHARED)
    others = counted.filter(~is_listed).groupBy(F.expr(SHARED_PLACE_SQL).alias("place"))
    # CLASSES * SHARED rows.
    for row in others.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect():
        other_words[row["place"]] += row["words"]
        other_n[row["place"]] += row["n"]
    counts = np.bincount(output, n, OUTPUTS).astype(float)
    counts[SHARED_OUTPUT] += other_n
    share = np.concatenate([n / counts[output], other_n / other_words / counts[SHARED_OUTPUT]])
    return Vocabulary(names, np.concatenate([output, SHARED_OUTPUT]).astype(np.int16), np.log(share).astype(np.float32), counts)


def trained(docs: DataFrame, vocabulary: Vocabulary, start: np.ndarray | None, passes: int = 1) -> DataFrame:
    """(piece, values, words): the network after reading all texts of a partition of ``docs``
    (text), in pieces, and how many words that were."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(start, vocabulary.counts), 0
        squares = [np.full(shape, 1e-6, np.float32) for shape in SHAPES]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = [vocabulary.output[vocabulary.places(text)] for text in batch.slice(at, 200).column(0).to_pylist()]
                around, output = windows(texts)
                # Neighbouring words come from different texts, so that a batch is a fair sample.
                order = np.random.default_rng(seen).permutation(len(output))
                for _ in range(passes):
                    network.train(around[:, order], output[order], squares)
                seen += len(output)
        if seen:
            pieces = np.split(network.flat, range(PIECE, len(network.flat), PIECE))
            yield pa.RecordBatch.from_pydict({
                "piece": range(len(pieces)), "values": pa.array(pieces, pa.list_(pa.float32())), "words": [seen] * len(pieces)})
    return docs.select(lowered()).mapInArrow(train, "piece long, values array<float>, words long")


def averaged(copies: DataFrame) -> np.ndarray | None:
    """The mean of the trained copies, weighted by their words; None if there is none. The
    tasks add up the pieces; the driver gets one row per piece."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, words = {}, {}
        for batch in batches:
            for piece, values, n in zip(batch["piece"].to_pylist(), batch["values"], batch["words"].to_pylist()):
                sums[piece] = sums.get(piece, 0) + values.values.to_numpy().astype(float) * n
                words[piece] = words.get(piece, 0) + n
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(list(sums), pa.int64()),
            "values": pa.array([sums[piece] / words[piece] for piece in sums], pa.list_(pa.float64()))})
    rows = copies.repartition("piece").mapInArrow(add, "piece long, values array<double>").collect()
    return np.concatenate([row["values"] for row in sorted(rows)]) if rows else None


def fit(docs: DataFrame) -> tuple[Vocabulary, WindowNetwork]:
    """The vocabulary and the network for ``docs`` (doc_id, text). A corpus without a word
    gives the untrained network."""
    vocabulary = learned_vocabulary(docs)
    chosen = docs.select("doc_id", F.xxhash64("doc_id").alias("order")).orderBy("order", "doc_id").limit(WARM_UP_DOCUMENTS)
    # ``chosen`` has at most WARM_UP_DOCUMENTS rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(saved(chosen, "model-sample").distinct()), "doc_id")
    first = averaged(trained(sample.coalesce(1), vocabulary, None, WARM_UP_PASSES))
    return vocabulary, WindowNetwork(averaged(trained(docs, vocabulary, first)), vocabulary.counts)


def scored(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """doc_id, n_tokens, log_likelihood (the sum over all words) and mean_log_likelihood
    (null for a text without words; a null text has none). Equal texts score alike."""
    flat = network.flat

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowNetwork(flat)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                places = [vocabulary.places(text) for text in some["text"].to_pylist()]
                sizes = np.array([len(p) for p in places])
                words = model.log_probability(*windows([vocabulary.output[p] for p in places])) + vocabulary.log_share[np.concatenate(places)]
                sums = np.bincount(np.repeat(np.arange(len(places)), sizes), words, len(places)).astype(float)
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sizes), pa.array(sums)], ["doc_id", "n_tokens", "log_likelihood"])
    found = docs.select("doc_id", lowered()).mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return found.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.when(F.col("n_tokens") > 0, F.col("n_tokens")))


def pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all ``documents`` and score each of them."""
    docs = documents(spark, folder)
    return scored(docs, *fit(docs))
