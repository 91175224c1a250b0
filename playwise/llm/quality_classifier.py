"""Learned quality score of documents.

A document is described by a few statistics of its text. Random Fourier features of
the standardised statistics approximate a Gaussian kernel; the normal equations of a
ridge regression on them are summed over the partitions of the training rows. An
isotonic regression on training rows kept apart turns its output into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, fold, saved, slices

# At most so many labelled documents are learned from, chosen by a hash.
MAX_LABELS = 20_000
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
THRESHOLD = 0.3
STATISTICS = 16
SYMBOLS, MARKS = b"#*$%&|<>", b"!?.,;:"


def statistics(text: str) -> list[float]:
    """STATISTICS numbers about a text; shares are 0 where there is nothing to share."""
    words = text.split()
    n = max(len(words), 1)
    data = text.encode("utf-8", "replace")
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = int(bytes_[65:91].sum()), int(bytes_[97:123].sum())
    visible = max(len(data) - int(bytes_[[9, 10, 11, 12, 13, 32]].sum()), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    windows = max(len(words) - 2, 0)
    return [
        math.log1p(len(words)),
        visible / n,
        upper / max(upper + lower, 1),
        int(bytes_[48:58].sum()) / visible,
        *(int(bytes_[list(kind)].sum()) / n for kind in (SYMBOLS, MARKS, b"!", b"|")),
        int(bytes_[128:].sum()) / visible,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        math.log1p(len(words)) * (1 - len(counts) / n),
        (windows - len(set(zip(words, words[1:], words[2:])))) / max(windows, 1),
        len(lines) / n,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        max(map(len, words), default=0) ** 0.5,
    ]


def described(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t or "") for t in texts], float).reshape(-1, STATISTICS)


class QualityModel:
    """Standardisation, random features, ridge weights and calibration."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.waves = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.raw, self.calibrated = np.array([0.0]), np.array([0.5])

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(x @ self.waves + self.phases)
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.calibrated)


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(statistics, quality, calibration) of at most MAX_LABELS labelled documents outside the
    held-out fold; a quarter of them calibrates."""
    chosen = labels.filter(F.col("quality").isNotNull() & (fold(5) != 0)).select("doc_id", "quality")
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELS), "quality-labels")

    @F.pandas_udf("array<double>")
    def describe(text: pd.Series) -> pd.Series:
        return pd.Series(list(described(text)))

    # ``chosen`` has at most MAX_LABELS rows.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        describe("text").alias("statistics"), F.col("quality").cast("double").alias("quality"),
        (F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0).alias("calibration"))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1). Without a
    label every document scores 0.5."""
    rows = saved(labelled(docs, labels), "quality-training")
    each = [F.col("statistics")[k] for k in range(STATISTICS)]
    moments = rows.agg(*[F.avg(x) for x in each], *[F.stddev_pop(x) for x in each]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    model = QualityModel(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            x = model.features(np.stack(batch["statistics"]) if len(batch) else np.zeros((0, STATISTICS)))
            left += x.T @ x
            right += x.T @ batch["quality"].to_numpy(float)
        yield pd.DataFrame({"left": [left.ravel().tolist()], "right": [right.tolist()]})

    fitting = rows.filter(~F.col("calibration")).select("statistics", "quality")
    # One row per partition of a bounded table.
    sums = fitting.coalesce(16).mapInPandas(equations, "left array<double>, right array<double>").collect()
    left = sum(np.array(s["left"]) for s in sums).reshape(FEATURES + 1, -1)
    right = sum(np.array(s["right"]) for s in sums)
    model.weights = np.linalg.solve(left + RIDGE * max(left[-1, -1], 1) * np.eye(FEATURES + 1), right)

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(stats)) @ model.weights)

    held = rows.filter("calibration").select(raw("statistics").alias("raw"), F.col("quality").alias("label"))
    if held.isEmpty():
        held = rows.select(raw("statistics").alias("raw"), F.col("quality").alias("label"))
    steps = IsotonicRegression(featuresCol="raw").fit(held)
    model.raw, model.calibrated = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``; a null text is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.score(described(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.float64())],
                                             ["doc_id", "held_out", "score"])
    rows = docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the ``labels`` table."""
    docs = documents(spark, folder)
    return scored(docs, train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")))
