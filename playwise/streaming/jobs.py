"""Streaming jobs over the action log: daily ratings, daily play counts and the
catalogue upsert, kept current while the log arrives.

Late rows. A row is accepted when it arrives (``ingest_ts``) at most
``lateness_days`` after the end of the UTC day of its ``ts``. The rule is an
explicit filter on each row's own times, so which rows count never depends on
how arrivals were cut into micro-batches or where the stream was restarted.

Closing a day. Rows land in one folder per micro-batch, by UTC day. A day is closed when
a row has arrived after the day's deadline: no row that arrives later can be accepted for
it. It is then computed, once and complete, from the rows that landed for it. Only arrival
times decide, so a row whose clock runs ahead never closes a day early.

End of log. A stream does not know that its input has ended, so the last days are still
open. :func:`sealed_ratings` and :func:`sealed_play_counts` close them by computing exactly
those days in batch from the landed rows with the same rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..config import DEFAULT, HEARTBEAT, VALID_ACTIONS, Params
from ..functions.columns import MICROS_PER_DAY, col, day_start_micros, game_type, utc_day
from ..operators.ratings import rate_actions

LATENESS_DAYS = 1
RATING_SCHEMA = "day date, uid string, lang string, gid string, rate double"
PLAY_COUNT_SCHEMA = "day date, gid string, plays bigint, players bigint"


def accepted(actions: DataFrame, lateness_days: int = LATENESS_DAYS, ts: str = "ts",
             arrival: str = "ingest_ts") -> DataFrame:
    """Rows that arrive at most ``lateness_days`` after the end of their UTC day."""
    return actions.filter(col(arrival) <= deadline(utc_day(ts), lateness_days))


def deadline(day: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """The last arrival time at which a row of ``day`` is accepted."""
    return F.timestamp_micros(day_start_micros(day) + F.lit((lateness_days + 1) * MICROS_PER_DAY))


class DayTable:
    """Keeps the table ``sink`` of whole days, one partition per day.

    Micro-batch N overwrites only its own landed folder and writes the days that close
    with it, so a batch replayed after a failure writes the same rows again. Rows must
    arrive in the order of ``ingest_ts`` from batch to batch.
    """

    def __init__(self, sink: str, compute: Callable[[DataFrame], DataFrame], lateness_days: int):
        self.sink, self.landed = sink.rstrip("/"), f"{sink.rstrip('/')}-landed"
        self.compute, self.lateness_days = compute, lateness_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = accepted(batch, self.lateness_days).withColumn("event_day", utc_day("ts"))
        rows.write.mode("overwrite").partitionBy("event_day").parquet(f"{self.landed}/batch={batch_id}")
        newest = batch.agg(F.max("ingest_ts")).first()[0]
        landed = batch.sparkSession.read.schema(
            f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in batch.schema)}, batch bigint, event_day date"
        ).parquet(self.landed).filter(F.col("batch") <= batch_id)
        before = landed.filter(F.col("batch") < batch_id).agg(F.max("ingest_ts")).first()[0]
        closes = deadline(F.col("event_day"), self.lateness_days)
        ready = landed.filter(closes < F.lit(newest))
        if before is not None:
            ready = ready.filter(closes >= F.lit(before))
        (self.compute(ready.drop("batch", "event_day")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.sink))


# ---------------------------------------------------------------- daily ratings

def rating_writer(stream: DataFrame, sink: str, params: Params = DEFAULT,
                  lateness_days: int = LATENESS_DAYS) -> DataStreamWriter:
    """Write the ratings of each closed day to the parquet table ``sink``."""
    return stream.writeStream.foreachBatch(
        DayTable(sink, lambda rows: batch_ratings(rows, params, lateness_days), lateness_days))


def batch_ratings(actions: DataFrame, params: Params = DEFAULT, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The same ratings computed in batch over the accepted rows."""
    from ..sources.actions import rating_input
    rows = rating_input(accepted(actions.select("event_id", "action", "ts", "gid", "uid", "l", "cl", "ingest_ts"),
                                 lateness_days))
    return rate_actions(rows, params).select("day", "uid", "lang", "gid", "rate")


def _last_day(table: DataFrame):
    return table.agg(F.max("day")).first()[0]


def _seal(streamed: DataFrame, landed: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The days the stream has closed, plus the open days after them computed in batch."""
    last = _last_day(streamed)
    if last is not None:
        landed = landed.filter(utc_day("ts") > F.lit(last))
    return streamed.unionByName(compute(landed))


def sealed_ratings(spark: SparkSession, sink: str, landed: DataFrame, params: Params = DEFAULT,
                   lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Ratings after the end of the log: the sink's days plus the open days."""
    streamed = spark.read.schema(RATING_SCHEMA).parquet(sink).select("day", "uid", "lang", "gid", "rate")
    return _seal(streamed, landed, lambda rows: batch_ratings(rows, params, lateness_days))


# ---------------------------------------------------------------- play counts

def play_count_writer(stream: DataFrame, sink: str, lateness_days: int = LATENESS_DAYS) -> DataStreamWriter:
    """Write accepted plays and distinct players of each closed day to the table ``sink``."""
    return stream.writeStream.foreachBatch(
        DayTable(sink, lambda rows: batch_play_counts(rows, lateness_days), lateness_days))


def batch_play_counts(actions: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    hb = accepted(actions.filter(F.col("action") == HEARTBEAT).select("event_id", "ts", "gid", "uid", "ingest_ts"),
                  lateness_days).dropDuplicates(["event_id"])
    per_user = hb.groupBy(utc_day("ts").alias("day"), "gid", "uid").agg(F.count(F.lit(1)).alias("plays"))
    return per_user.groupBy("day", "gid").agg(F.sum("plays").cast("bigint").alias("plays"),
                                             F.count(F.lit(1)).cast("bigint").alias("players"))


def sealed_play_counts(spark: SparkSession, sink: str, landed: DataFrame,
                       lateness_days: int = LATENESS_DAYS) -> DataFrame:
    streamed = spark.read.schema(PLAY_COUNT_SCHEMA).parquet(sink).select("day", "gid", "plays", "players")
    return _seal(streamed, landed, lambda rows: batch_play_counts(rows, lateness_days))


# ---------------------------------------------------------------- late rows

def late_row_writer(stream: DataFrame, sink: str, lateness_days: int = LATENESS_DAYS) -> DataStreamWriter:
    """Append the rows that the day tables reject as late to the parquet table ``sink``."""
    late = stream.filter(F.col("action").isin(*VALID_ACTIONS) & (F.col("ingest_ts") > deadline(utc_day("ts"), lateness_days)))
    return (late.select("event_id", "action", "ts", "ingest_ts").writeStream.outputMode("append")
            .format("parquet").option("path", sink))


def late_row_report(late: DataFrame) -> DataFrame:
    """Rejected rows per day and whole hours of delay, repeated deliveries counted once."""
    hours = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("ts")) / F.lit(3_600_000_000)).cast("bigint")
    once = late.dropDuplicates(["event_id"]).select(utc_day("ts").alias("day"), hours.alias("delay_hours"), "action")
    return once.groupBy("day", "delay_hours").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("action") == HEARTBEAT, True)).alias("plays"))


# ---------------------------------------------------------------- catalogue

class CatalogueMerge:
    """Merges games first seen in the log into an append-only catalogue table.

    The table at ``path`` is partitioned by ``batch``: ``batch=-1`` holds the
    catalogue as it was, ``batch=N`` the games micro-batch N added. A new game
    takes the type of its first row to arrive (arrival time, then event id) that
    has a type; a game seen only without a type is recorded with a null type and
    reads as ``m`` until a typed row arrives. Existing rows never change.

    Micro-batch N overwrites only ``batch=N`` and reads only batches before N, so
    a batch replayed after a failure writes the same rows again, never twice.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def create(self, catalogue: DataFrame) -> None:
        catalogue.select("gid", "gt").write.mode("errorifexists").parquet(f"{self.path}/batch=-1")

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.table(spark).filter(F.col("batch") < F.lit(batch_id))
        typed = before.filter(F.col("gt").isNotNull()).select("gid").distinct()
        untyped = before.filter(F.col("gt").isNull()).select("gid").distinct()
        first = F.min_by(F.col("gt"), F.when(F.col("gt").isNotNull(), F.struct("ingest_ts", "event_id")))
        seen = batch.groupBy("gid").agg(first.alias("_gt")).join(typed, "gid", "left_anti")
        now_typed = seen.filter(F.col("_gt").isNotNull()).select("gid", game_type("_gt").alias("gt"))
        still_untyped = (seen.filter(F.col("_gt").isNull()).join(untyped, "gid", "left_anti")
                         .select("gid", F.lit(None).cast("string").alias("gt")))
        now_typed.unionByName(still_untyped).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The catalogue now: every typed row, and ``m`` for games without a type yet."""
        t = self.table(spark)
        typed = t.filter(F.col("gt").isNotNull()).select("gid", "gt").distinct()
        pending = (t.filter(F.col("gt").isNull()).select("gid").distinct()
                   .join(typed.select("gid"), "gid", "left_anti").select("gid", F.lit("m").alias("gt")))
        return typed.unionByName(pending)


def catalogue_writer(stream: DataFrame, merge: CatalogueMerge) -> DataStreamWriter:
    rows = stream.select("gid", "gt", "ingest_ts", "event_id")
    return rows.writeStream.foreachBatch(merge)
