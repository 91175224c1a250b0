"""A learned rating model: a mean, a bias and a vector of factors for every user and game.

The predicted rating is mean + user bias + game bias + the inner product of both vectors,
held within the range of ratings. Biases are damped means; the factors are fitted to what
the biases leave over by alternating least squares, which Spark spreads by blocks of users
and games. A fitted model is two tables, so predicting is two joins.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .indexing import dense_index

# Ratings that a bias is drawn to the mean by.
DAMPING = 5.0


def _biases(left: DataFrame, key: str) -> DataFrame:
    """(key, bias): mean of ``left`` per key, drawn towards 0 when there are few ratings."""
    return left.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + F.lit(DAMPING))).alias("bias"))


class RatingModel:
    """A fitted model stored under ``path``: tables ``users`` and ``games`` (id, bias, factors)
    and ``mean``."""

    def __init__(self, spark: SparkSession, path: str):
        self.users, self.games, self.mean = (spark.read.parquet(f"{path}/{t}") for t in ("users", "games", "mean"))

    @classmethod
    def fit(cls, ratings: DataFrame, path: str, rank: int = 8, damping: float = 0.5, rounds: int = 8, seed: int = 1) -> "RatingModel":
        """Fit to ``ratings`` (uid, gid, rate), one row per pair, and save under ``path``."""
        spark = ratings.sparkSession
        checkpoint_root(spark)
        mean = ratings.agg(F.coalesce(F.avg("rate"), F.lit(0.0)).alias("mean"), F.min("rate").alias("low"), F.max("rate").alias("high"))
        mean.write.mode("overwrite").parquet(f"{path}/mean")
        average = spark.read.parquet(f"{path}/mean").first()["mean"]
        left = ratings.select("uid", "gid", (F.col("rate") - average).alias("left"))
        games = dense_index(_biases(left, "gid"), "gid", "game")
        left = left.join(games, "gid").select("uid", "game", (F.col("left") - F.col("bias")).alias("left"))
        users = dense_index(_biases(left, "uid"), "uid", "user")
        left = left.join(users, "uid").select(F.col("user").cast("int"), F.col("game").cast("int"), (F.col("left") - F.col("bias")).cast("float").alias("left"))
        no_factors = spark.createDataFrame([], "id int, features array<float>")
        fitted = None if left.isEmpty() else ALS(rank=rank, regParam=damping, maxIter=rounds, seed=seed, userCol="user", itemCol="game",
                                                 ratingCol="left", checkpointInterval=4).fit(left.checkpoint())
        for name, ids, key, number, factors in (("users", users, "uid", "user", fitted and fitted.userFactors),
                                                ("games", games, "gid", "game", fitted and fitted.itemFactors)):
            rows = ids.join((factors or no_factors).withColumnRenamed("id", number), number)
            rows.select(key, "bias", F.col("features").cast("array<double>").alias("factors")).write.mode("overwrite").parquet(f"{path}/{name}")
        return cls(spark, path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (uid, gid, ...) of known users and games with ``predicted``; others are left out."""
        users = self.users.select("uid", F.col("bias").alias("_ub"), F.col("factors").alias("_uf"))
        games = self.games.select("gid", F.col("bias").alias("_gb"), F.col("factors").alias("_gf"))
        together = F.aggregate(F.zip_with("_uf", "_gf", lambda u, g: u * g), F.lit(0.0), lambda s, v: s + v)
        mean = self.mean.first()
        score = F.least(F.greatest(F.lit(mean["mean"]) + F.col("_ub") + F.col("_gb") + together, F.lit(mean["low"])), F.lit(mean["high"]))
        return pairs.join(users, "uid").join(games, "gid").withColumn("predicted", score).drop("_ub", "_uf", "_gb", "_gf")
