"""The action log: cleaning rules shared by every job that reads it.

The collector delivers some rows twice (identical rows with the same event id)
and logs unknown action codes. Jobs drop the repeats by event id and keep only
the three known codes, compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HEARTBEAT, VALID_ACTIONS
from ..functions.columns import action_lang, raw_language, utc_day


def distinct_events(actions: DataFrame) -> DataFrame:
    """One row per event id. Rows sharing an event id are copies, so any one serves."""
    return actions.dropDuplicates(["event_id"])


def valid_actions(actions: DataFrame) -> DataFrame:
    """Known action codes only (hb, up, do; case-sensitive), each event once."""
    return distinct_events(actions.filter(F.col("action").isin(*VALID_ACTIONS)))


def with_day(actions: DataFrame, name: str = "day") -> DataFrame:
    return actions.withColumn(name, utc_day("ts"))


def in_days(actions: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose UTC day of ``ts`` lies in [start, end). The bounds are also stated
    on ``ts`` itself so that parquet row groups outside the range are skipped."""
    if start is not None:
        start = dt.date.fromisoformat(str(start))
        actions = actions.filter(F.col("ts") >= F.lit(dt.datetime(start.year, start.month, start.day,
                                                                  tzinfo=dt.timezone.utc)))
    if end is not None:
        end = dt.date.fromisoformat(str(end))
        actions = actions.filter(F.col("ts") < F.lit(dt.datetime(end.year, end.month, end.day,
                                                                 tzinfo=dt.timezone.utc)))
    return actions


def rating_input(actions: DataFrame, start=None, end=None) -> DataFrame:
    """Valid actions of [start, end) with their day and two-character language."""
    rows = in_days(actions.select("event_id", "action", "ts", "gid", "uid", "l", "cl"), start, end)
    return (valid_actions(rows)
            .select("event_id", "action", "ts", "gid", "uid",
                    utc_day("ts").alias("day"), action_lang().alias("lang")))


def plays(actions: DataFrame, *extra: str) -> DataFrame:
    """Heartbeats, each event once, with day and raw language (``l``, else ``cl``)."""
    cols = ["event_id", "ts", "gid", "uid", "l", "cl", *extra]
    hb = distinct_events(actions.filter(F.col("action") == HEARTBEAT).select(*dict.fromkeys(cols)))
    return hb.withColumn("day", utc_day("ts")).withColumn("language", raw_language())
