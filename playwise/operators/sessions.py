"""Play sessions: heartbeats of one user and game grouped by the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .topn import top_n


def sessions(plays: DataFrame, gap_minutes: int, minutes_per_play: int) -> DataFrame:
    """(uid, gid, start_ts, end_ts, plays, minutes) from plays (uid, gid, ts).

    A play belongs to the session of the one before it when at most ``gap_minutes`` lie
    between them. The window only looks one row back, so a pair with very many plays is
    streamed, and the aggregation needs no second shuffle.
    """
    order = Window.partitionBy("uid", "gid").orderBy("ts")
    apart = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order)) > F.lit(gap_minutes * 60_000_000)
    begins = plays.select("uid", "gid", "ts", F.when(apart, 1).otherwise(0).alias("_new"))
    numbered = begins.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("uid", "gid", "_session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("plays"),
        (F.count(F.lit(1)) * minutes_per_play).alias("minutes")).drop("_session")


def moves(played: DataFrame) -> DataFrame:
    """(uid, gid, next_gid): a user's session of one game followed by one of another game."""
    order = Window.partitionBy("uid").orderBy("start_ts", "gid")
    follows = played.select("uid", "gid", F.lead("gid").over(order).alias("next_gid"))
    return follows.filter(F.col("next_gid") != F.col("gid"))


def next_games(moved: DataFrame, targets: DataFrame, n: int) -> DataFrame:
    """(gid, next_gid, players, moves, share, rank): the ``n`` games of ``targets`` (gid) that
    most players turn to after a game; share is that of all moves from the game."""
    per_user = moved.groupBy("gid", "next_gid", "uid").agg(F.count(F.lit(1)).alias("moves"))
    pairs = per_user.groupBy("gid", "next_gid").agg(F.count(F.lit(1)).alias("players"), F.sum("moves").alias("moves"))
    left = moved.groupBy("gid").agg(F.count(F.lit(1)).alias("_left"))
    listed = pairs.join(targets.select(F.col("gid").alias("next_gid")), "next_gid", "left_semi").join(left, "gid")
    top = top_n(listed, "gid", [F.col("players").desc(), F.col("moves").desc(), F.col("next_gid")], n, "rank")
    return top.select("gid", "next_gid", "players", "moves", (F.col("moves") / F.col("_left")).alias("share"),
                      F.col("rank").cast("int").alias("rank"))
