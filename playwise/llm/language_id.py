"""Language identification with a string kernel.

Two texts are compared by the letter n-grams that occur in both (a blended spectrum
kernel on presence, normalised by the number of distinct n-grams). A bounded sample
of labelled documents gives the training rows and, among them, the landmarks of a
Nyström approximation; a kernel ridge regression per language, one against the rest,
is solved on it. Since the kernel is a product of presence vectors, landmarks and
coefficients fold into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, fold, saved

UNKNOWN = "und"
# n-grams are hashed into this many slots.
SLOT_BITS = 15
LENGTHS = (1, 2, 3, 4)
# The training sample: at most so many documents of a language, and in all.
PER_LANGUAGE = 600
MAX_SAMPLE = 3000
LANDMARKS = 400
RIDGE = 1e-2
NOT_LETTERS = regex.compile(r"\P{L}+")
# Odd multipliers of the n-gram hash, one per place.
MIX = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def gram_slots(text: str) -> np.ndarray:
    """Slots of the n-grams of ``text``, its words in lower case between single spaces.
    Empty if the text has no letter."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not letters:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), "<u4")
    found = []
    for n in LENGTHS:
        grams = np.full(len(codes) - n + 1, n, np.uint32) if len(codes) >= n else np.zeros(0, np.uint32)
        for k in range(n if len(grams) else 0):
            grams = (grams ^ (grams >> np.uint32(15))) + codes[k:k + len(grams)] * MIX[k]
        found.append((grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row of 0/1 per text: which slots its n-grams hit."""
    out = np.zeros((len(texts), 1 << SLOT_BITS), np.float32)
    for row, text in zip(out, texts):
        if text:
            row[gram_slots(text)] = 1
    return out


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def training_sample(docs: DataFrame) -> DataFrame:
    """(lang, bits): presence vectors of at most MAX_SAMPLE labelled documents outside the
    held-out fold, spread evenly over the languages and chosen by a hash."""
    open_rows = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(4) != 2))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = open_rows.select("doc_id", "lang", turn.alias("turn")).filter(F.col("turn") <= PER_LANGUAGE)
    chosen = saved(chosen.orderBy("turn", "lang").limit(MAX_SAMPLE), "language-sample")

    @F.pandas_udf("binary")
    def bits(text: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in text])

    # ``chosen`` has at most MAX_SAMPLE rows.
    return open_rows.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang", "turn")), ["doc_id", "lang"]).select(
        "lang", "turn", bits("text").alias("bits"))


class LanguageModel:
    """Weights per slot and language."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, labels: list[str], bits: list[bytes]) -> LanguageModel:
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((1 << SLOT_BITS, 1), np.float32))
        rows = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
        unit = lambda some: (lambda x: x / norms(x))(np.unpackbits(some, axis=1).astype(np.float32))
        landmarks = unit(rows[:LANDMARKS])
        kernel = np.concatenate([unit(rows[at:at + 500]) @ landmarks.T for at in range(0, len(rows), 500)]).astype(float)
        values, vectors = np.linalg.eigh(kernel[:len(landmarks)])
        solid = values > 1e-6 * values.max()
        whitening = vectors[:, solid] / np.sqrt(values[solid])
        features = kernel @ whitening
        wanted = np.array([[label == lang for lang in languages] for label in labels], float)
        solved = np.linalg.solve(features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1]) / 100, features.T @ wanted)
        return cls(languages, (landmarks.T @ (whitening @ solved)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = presence(texts)
        scores = np.clip(rows @ self.weights / norms(rows), 0, 1)
        best = scores.argmax(1)
        known = rows.any(1)
        return ([self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)],
                np.where(known, scores[np.arange(len(best)), best], 0).astype(float))


def train(docs: DataFrame) -> LanguageModel:
    """Fit on the training sample of ``docs`` (doc_id, text, lang). Without a labelled
    document every text is of unknown language."""
    rows = training_sample(docs).orderBy("turn", "lang").collect()
    return LanguageModel.fit([r["lang"] for r in rows], [r["bits"] for r in rows])


def predicted(model: LanguageModel, text: str = "text") -> Column:
    """(lang, score) of a text column: ``und`` and 0 if it is null or has no letter."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(texts[at:at + 64].tolist()) for at in range(0, len(texts), 64)]
        return pd.DataFrame({"lang": [x for langs, _ in parts for x in langs],
                             "score": np.concatenate([s for _, s in parts] or [np.zeros(0)])})
    # Said to be non-deterministic, so that Spark does not predict once for a filter and again for the output.
    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), predicted(train(docs)).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
