"""Streaming jobs, run over a stored action log by replaying it in arrival order.

Each job lands the log chunk by chunk (see :class:`ArrivalReplay`), runs its
stream once per chunk from one checkpoint, and returns the table the stream keeps
current as it stands after the whole log, open days sealed. All files go to a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, Params
from ..session import scratch_path
from ..sources.tables import read_table
from ..streaming import jobs
from ..streaming.replay import ArrivalReplay

DEFAULT_CHUNK_HOURS = 24 * 7


def _replay(spark: SparkSession, folder: str, name: str, chunk_hours: int) -> ArrivalReplay:
    return ArrivalReplay(spark, read_table(spark, folder, "user_actions"), scratch_path(spark, name),
                         chunk_hours=chunk_hours)


def _landed(spark: SparkSession, replay: ArrivalReplay) -> DataFrame:
    return spark.read.schema(replay.schema).parquet(replay.landing)


def streaming_daily_ratings(spark: SparkSession, folder: str, chunk_hours: int = DEFAULT_CHUNK_HOURS,
                            params: Params = DEFAULT, lateness_days: int = jobs.LATENESS_DAYS) -> DataFrame:
    """Daily ratings kept by the stream over the accepted rows of the log."""
    replay = _replay(spark, folder, "stream-ratings", chunk_hours)
    sink = f"{replay.root}/ratings"
    replay.run(lambda s: jobs.rating_writer(s, sink, params, lateness_days), "ratings")
    return jobs.sealed_ratings(spark, sink, _landed(spark, replay), params, lateness_days)


def streaming_play_counts(spark: SparkSession, folder: str, chunk_hours: int = DEFAULT_CHUNK_HOURS,
                          lateness_days: int = jobs.LATENESS_DAYS) -> DataFrame:
    """Accepted plays and distinct players per day and game, kept by the stream."""
    replay = _replay(spark, folder, "stream-plays", chunk_hours)
    sink = f"{replay.root}/play_counts"
    replay.run(lambda s: jobs.play_count_writer(s, sink, lateness_days), "play_counts")
    return jobs.sealed_play_counts(spark, sink, _landed(spark, replay), lateness_days)


def streaming_late_rows_report(spark: SparkSession, folder: str, chunk_hours: int = DEFAULT_CHUNK_HOURS,
                               lateness_days: int = jobs.LATENESS_DAYS) -> DataFrame:
    """Rows the day streams reject as late, per day and arrival delay."""
    replay = _replay(spark, folder, "stream-late", chunk_hours)
    sink = f"{replay.root}/late"
    replay.run(lambda s: jobs.late_row_writer(s, sink, lateness_days), "late")
    return jobs.late_row_report(spark.read.schema("event_id bigint, action string, ts timestamp, ingest_ts timestamp").parquet(sink))


def streaming_catalogue_upsert(spark: SparkSession, folder: str, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """The catalogue after the stream merged every game of the log into it."""
    replay = _replay(spark, folder, "stream-catalogue", chunk_hours)
    merge = jobs.CatalogueMerge(f"{replay.root}/catalogue")
    merge.create(read_table(spark, folder, "game_catalogue"))
    replay.run(lambda s: jobs.catalogue_writer(s, merge), "catalogue")
    return merge.current(spark)


_ACCEPTED = """a AS (SELECT DISTINCT * FROM user_actions
      WHERE ingest_ts <= CAST(CAST(ts AS DATE) + 2 AS TIMESTAMPTZ))"""

# Daily ratings over the rows that arrive at most one day after the end of their day.
STREAMING_DAILY_RATINGS_SQL = f"""WITH {_ACCEPTED},
  v AS (
    SELECT event_id, action, ts, gid, uid, CAST(ts AS DATE) AS day,
           coalesce(substr(coalesce(l, cl), 1, 2), '') AS lang
    FROM a WHERE action IN ('hb', 'up', 'do')),
  g AS (
    SELECT day, uid, lang, gid, count(*) FILTER (WHERE action = 'hb') AS n_hb,
           arg_max(action, {{'ts': ts, 'e': event_id}}) FILTER (WHERE action <> 'hb') AS last_thumb
    FROM v GROUP BY day, uid, lang, gid)
SELECT day, uid, lang, gid,
       CASE WHEN n_hb > 0 THEN round_even(least(10.0, n_hb * 5 / 120 * 10), 3)
            WHEN last_thumb = 'up' THEN 10.0 ELSE 0.001 END AS rate
FROM g
"""

# Accepted plays and distinct players per day and game.
STREAMING_PLAY_COUNTS_SQL = f"""WITH {_ACCEPTED}
SELECT CAST(ts AS DATE) AS day, gid, count(DISTINCT event_id) AS plays, count(DISTINCT uid) AS players
FROM a WHERE action = 'hb' GROUP BY 1, 2
"""

# Rows that arrive more than one day after the end of their day.
STREAMING_LATE_ROWS_REPORT_SQL = """SELECT CAST(ts AS DATE) AS day,
  (epoch_us(ingest_ts) - epoch_us(ts)) // 3600000000 AS delay_hours,
  count(*) AS rows, count(*) FILTER (WHERE action = 'hb') AS plays
FROM (SELECT DISTINCT event_id, action, ts, ingest_ts FROM user_actions)
WHERE action IN ('hb', 'up', 'do') AND ingest_ts > CAST(CAST(ts AS DATE) + 2 AS TIMESTAMPTZ)
GROUP BY 1, 2
"""

# The catalogue plus every new game, typed by its first arriving row with a type.
STREAMING_CATALOGUE_UPSERT_SQL = """WITH n AS (
  SELECT gid, arg_min(gt, {'i': ingest_ts, 'e': event_id}) FILTER (WHERE gt IS NOT NULL) AS gt
  FROM user_actions WHERE gid NOT IN (SELECT gid FROM game_catalogue) GROUP BY gid)
SELECT DISTINCT gid, gt FROM game_catalogue
UNION ALL
SELECT gid, coalesce(substr(gt, 1, 1), 'm') FROM n
"""
