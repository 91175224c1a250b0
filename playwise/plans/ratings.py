"""Rating jobs: action log -> daily ratings -> merged ratings.

Each job takes the Spark session and the folder holding the raw tables. The
``*_SQL`` constants state the same results in DuckDB SQL over those tables
(registered as views under their names, time zone UTC); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_RUN_DATE, LANGS, Params, as_date
from ..operators.ratings import merge_ratings, preferences, rate_actions
from ..sources import rating_lines as rl
from ..sources.actions import rating_input
from ..session import checkpoint_root
from ..sources.tables import read_table

DAILY_KEYS = ("day", "uid", "lang", "gid")
DAILY_SCHEMA = "uid string, lang string, gid string, rate double, day date"


# ---------------------------------------------------------------- daily ratings

def daily_ratings(spark: SparkSession, folder: str, start=None, end=None, params: Params = DEFAULT) -> DataFrame:
    """Rating per (day, uid, lang, gid) for the days in [start, end) (all days by default)."""
    actions = read_table(spark, folder, "user_actions")
    rated = rate_actions(rating_input(actions, start, end), params)
    return rated.select("day", "uid", "lang", "gid", "rate")


def backfill_daily_ratings(spark: SparkSession, folder: str, start="2026-11-05", end="2026-11-12",
                           params: Params = DEFAULT) -> DataFrame:
    """Daily ratings recomputed for [start, end): the rows a back-fill writes."""
    return daily_ratings(spark, folder, start, end, params)


def write_daily_ratings(ratings: DataFrame, path: str) -> None:
    """Write ratings partitioned by day, replacing only the day partitions present
    in ``ratings``; other days of the target stay as they are. Rerunning with the
    same rows gives the same target. Every task writes its own rows of each day,
    so a day is written in parallel rather than by one task."""
    (ratings.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def daily_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``write_daily_ratings`` wrote; it may hold no day yet."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path)


def replace_days(ratings: DataFrame, target: str, start, end) -> int:
    """Make the days of [start, end) in ``target`` hold exactly ``ratings``. A day that has no
    ratings any more is overwritten by an empty partition. Returns the rows written."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    rows = ratings.select("uid", "lang", "gid", "rate", "day").checkpoint()
    write_daily_ratings(rows, target)
    inside = daily_table(spark, target).filter(_in_range(start, end))
    # At most one row per day of the range.
    for stale in inside.select("day").distinct().join(rows.select("day").distinct(), "day", "left_anti").collect():
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{target.rstrip('/')}/day={stale['day']}")
    return rows.count()


def _in_range(start, end):
    return (F.col("day") >= F.lit(as_date(start))) & (F.col("day") < F.lit(as_date(end)))


def backfill(spark: SparkSession, folder: str, target: str, start, end, params: Params = DEFAULT) -> int:
    """Recompute and replace the day partitions of [start, end) in ``target``."""
    return replace_days(backfill_daily_ratings(spark, folder, start, end, params), target, start, end)


def day_fingerprints(table: DataFrame) -> dict:
    """Rows and an order-free content hash per day; one entry per day partition."""
    content = F.xxhash64("uid", "lang", "gid", "rate").cast("decimal(38,0)")
    return {r["day"]: (r["n"], r["content"]) for r in
            table.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("content")).collect()}


def replace_days_checked(ratings: DataFrame, target: str, start, end) -> int:
    """``replace_days`` on a long-lived table: compares all other days before and after the
    write and fails if one changed."""
    others = daily_table(ratings.sparkSession, target).filter(~_in_range(start, end))
    before = day_fingerprints(others)
    written = replace_days(ratings, target, start, end)
    after = day_fingerprints(daily_table(ratings.sparkSession, target).filter(~_in_range(start, end)))
    changed = sorted(day for day in before.keys() | after.keys() if before.get(day) != after.get(day))
    if changed:
        raise RuntimeError(f"days outside {start} to {end} changed in {target}: {', '.join(map(str, changed))}")
    return written


_DAILY_BODY = """
  v AS (
    SELECT event_id, action, ts, gid, uid, CAST(ts AS DATE) AS day,
           coalesce(substr(coalesce(l, cl), 1, 2), '') AS lang
    FROM (SELECT DISTINCT * FROM user_actions) WHERE action IN ('hb', 'up', 'do') {where}),
  g AS (
    SELECT day, uid, lang, gid, count(*) FILTER (WHERE action = 'hb') AS n_hb,
           arg_max(action, {{'ts': ts, 'e': event_id}}) FILTER (WHERE action <> 'hb') AS last_thumb
    FROM v GROUP BY day, uid, lang, gid)
SELECT day, uid, lang, gid,
       CASE WHEN n_hb > 0 THEN round_even(least(10.0, n_hb * 5 / 120 * 10), 3)
            WHEN last_thumb = 'up' THEN 10.0 ELSE 0.001 END AS rate
FROM g
"""

# Daily ratings over all days.
DAILY_RATINGS_SQL = "WITH" + _DAILY_BODY.format(where="")

# Daily ratings of the back-fill range 2026-11-05 .. 2026-11-11.
BACKFILL_DAILY_RATINGS_SQL = "WITH" + _DAILY_BODY.format(
    where="AND CAST(ts AS DATE) >= DATE '2026-11-05' AND CAST(ts AS DATE) < DATE '2026-11-12'")


# ---------------------------------------------------------------- merge

def merge_window_folders(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                         params: Params = DEFAULT) -> DataFrame:
    """The folders a merge for ``run_date`` reads, with their number of lines."""
    lines = read_table(spark, folder, "rating_lines")
    chosen = rl.window_folders(lines, as_date(run_date), params.merge_days)
    return (lines.filter(F.col("folder").isin(chosen)).groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def merged_from_lines(lines: DataFrame, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    chosen = rl.window_folders(lines, as_date(run_date), params.merge_days)
    window = lines.filter(F.col("folder").isin(chosen))
    return merge_ratings(rl.parse_lines(window))


def merged_ratings(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """(uid, gid, lang, rate): maximum rating of the merge window per user, game and
    raw language, the language then mapped to a served code."""
    return merged_from_lines(read_table(spark, folder, "rating_lines"), run_date, params)


def rating_lines_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rating lines with the reason: 'width' or 'rate'."""
    return rl.malformed_lines(read_table(spark, folder, "rating_lines"))


def cf_prefs(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """(uid, gid, x): one milli-rating per user and game, checkpointed: the pair
    join, the pruning and the prediction all read it, so it is built once."""
    checkpoint_root(spark)
    return preferences(merged_ratings(spark, folder, run_date, params)).checkpoint()


def shared_merged_ratings(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                          params: Params = DEFAULT) -> DataFrame:
    """The merged ratings, checkpointed for jobs that read them in several branches."""
    checkpoint_root(spark)
    return merged_ratings(spark, folder, run_date, params).checkpoint()


_LANG_LIST = ", ".join(f"'{c}'" for c in LANGS)

# Folders of the 30-day merge window before 2026-12-01 (plus the back-fill folder when short).
WINDOW_FOLDERS_SQL = """
WITH f AS (SELECT DISTINCT folder FROM rating_lines),
d AS (SELECT folder FROM f
      WHERE regexp_full_match(folder, '[0-9]{8}') AND try_strptime(folder, '%Y%m%d') IS NOT NULL
        AND CAST(try_strptime(folder, '%Y%m%d') AS DATE) < DATE '2026-12-01'
      ORDER BY folder DESC LIMIT 30)
SELECT folder FROM d
UNION ALL
SELECT 'init' WHERE (SELECT count(*) FROM d) < 30 AND EXISTS (SELECT 1 FROM f WHERE folder = 'init')
"""

MERGE_WINDOW_FOLDERS_SQL = f"""
WITH chosen AS ({WINDOW_FOLDERS_SQL})
SELECT folder, count(*) AS n_lines FROM rating_lines WHERE folder IN (SELECT folder FROM chosen) GROUP BY folder
"""

# Merged ratings for the run of 2026-12-01.
MERGED_RATINGS_SQL = f"""
WITH chosen AS ({WINDOW_FOLDERS_SQL}),
s AS (SELECT string_split(line, ',') AS p FROM rating_lines WHERE folder IN (SELECT folder FROM chosen)),
v AS (SELECT p[1] AS uid, p[2] AS gid, CAST(p[3] AS DOUBLE) AS rate, CASE WHEN len(p) = 5 THEN p[5] END AS raw
      FROM s WHERE len(p) IN (4, 5) AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
m AS (SELECT uid, gid, raw, max(rate) AS rate FROM v GROUP BY uid, gid, raw)
SELECT uid, gid,
       CASE WHEN raw IS NULL OR raw = '' THEN 'en' WHEN raw IN ({_LANG_LIST}) THEN raw ELSE 'pt' END AS lang,
       rate
FROM m
"""

# Malformed rating lines and why.
RATING_LINES_VALIDATION_SQL = """
WITH s AS (SELECT line_id, folder, line, string_split(line, ',') AS p FROM rating_lines)
SELECT line_id, folder, line,
       CASE WHEN len(p) NOT IN (4, 5) THEN 'width' ELSE 'rate' END AS reason
FROM s
WHERE len(p) NOT IN (4, 5)
   OR NOT coalesce(regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)
"""

# One milli-rating per (uid, gid) of the merged ratings.
PREFS_SQL = f"""
SELECT uid, gid, CAST(max(round(rate * 1000)) AS BIGINT) AS x FROM ({MERGED_RATINGS_SQL}) GROUP BY uid, gid
"""
