"""How people play: sessions, the games they turn to next, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..operators import sessions as S
from ..operators.lists import to_json_lists
from ..session import scratch_path
from ..sources.actions import plays
from ..sources.catalogue import mini_games
from ..sources.tables import read_table

# Longest pause between two heartbeats of one session.
SESSION_GAP_MINUTES = 10


def play_sessions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """When and how long people play a game in one sitting. Sessions may cross midnight."""
    return S.sessions(plays(read_table(spark, folder, "user_actions")), SESSION_GAP_MINUTES, params.minutes_per_heartbeat)


def play_next_lists(spark: SparkSession, folder: str, root: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Per game the mini games that most players turn to after it. The lists are also written
    as JSON, one row per game, under ``root`` (a new folder by default)."""
    moved = S.moves(play_sessions(spark, folder, params))
    minis = mini_games(read_table(spark, folder, "game_catalogue"))
    root = root or scratch_path(spark, "play-next")
    S.next_games(moved, minis, params.item_list_size).write.mode("overwrite").parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    to_json_lists(pairs, "gid", "next_gid", "players", "rank").write.mode("overwrite").parquet(f"{root}/lists")
    return pairs


def recommended_game_retention(spark: SparkSession, folder: str, days: int = 7, params: Params = DEFAULT) -> DataFrame:
    """Per start day: how many players of a game come back to it within ``days`` days, for
    games found through a recommendation and for others. The first play of a user and game
    tells which. Plays are counted per day first, so later steps see one row per day played."""
    rows = plays(read_table(spark, folder, "user_actions"), "rt")
    daily = rows.groupBy("uid", "gid", "day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min(F.struct("ts", "event_id", F.col("rt").isNotNull().alias("from_rec"), "day")).alias("first"))
    starts = daily.groupBy("uid", "gid").agg(F.min("first").alias("start"))
    after = F.date_diff("day", F.col("start.day"))
    pairs = (daily.join(starts, ["uid", "gid"]).filter(after <= days)
             .groupBy("uid", "gid").agg(F.first("start").alias("start"), F.max(after).alias("latest"), F.sum("plays").alias("plays")))
    out = pairs.groupBy(F.col("start.day").alias("day"), F.col("start.from_rec").alias("from_rec")).agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("latest") > 0).alias("returned"),
        (F.sum("plays") * params.minutes_per_heartbeat).alias("minutes"))
    return out.withColumn("return_rate", F.col("returned") / F.col("starts"))


# Sessions of heartbeats at most ten minutes apart.
PLAY_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT event_id, uid, gid, ts FROM user_actions WHERE action = 'hb'),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new FROM p
      WINDOW w AS (PARTITION BY uid, gid ORDER BY ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY uid, gid ORDER BY ts, event_id) AS session FROM b)
SELECT uid, gid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays, 5 * count(*) AS minutes
FROM s GROUP BY uid, gid, session
"""

# The 35 mini games most players turn to after a game.
PLAY_NEXT_LISTS_SQL = f"""
WITH s AS ({PLAY_SESSIONS_SQL}),
m AS (SELECT * FROM (SELECT uid, gid, lead(gid) OVER (PARTITION BY uid ORDER BY start_ts, gid) AS next_gid FROM s)
      WHERE next_gid <> gid),
p AS (SELECT gid, next_gid, count(DISTINCT uid) AS players, count(*) AS moves FROM m GROUP BY gid, next_gid),
t AS (SELECT gid, count(*) AS n FROM m GROUP BY gid),
r AS (SELECT gid, next_gid, players, moves, moves / n AS share,
             CAST(row_number() OVER (PARTITION BY gid ORDER BY players DESC, moves DESC, next_gid) AS INT) AS rank
      FROM p JOIN t USING (gid) WHERE next_gid IN (SELECT gid FROM game_catalogue WHERE gt = 'm'))
SELECT * FROM r WHERE rank <= 35
"""

# Players who come back within a week, by how they found the game.
RECOMMENDED_GAME_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT event_id, uid, gid, ts, CAST(ts AS DATE) AS day, rt FROM user_actions WHERE action = 'hb'),
f AS (SELECT uid, gid, arg_min(day, {'t': ts, 'e': event_id}) AS start,
             arg_min(rt IS NOT NULL, {'t': ts, 'e': event_id}) AS from_rec FROM p GROUP BY uid, gid),
g AS (SELECT uid, gid, start, from_rec, bool_or(day > start) AS back, count(*) AS n
      FROM p JOIN f USING (uid, gid) WHERE day <= start + 7 GROUP BY ALL)
SELECT start AS day, from_rec, count(*) AS starts, count(*) FILTER (WHERE back) AS returned,
       CAST(5 * sum(n) AS BIGINT) AS minutes, count(*) FILTER (WHERE back) / count(*) AS return_rate
FROM g GROUP BY start, from_rec
"""
