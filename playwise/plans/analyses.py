"""Ad-hoc analyses that check the batch: play counts, rating counts, catalogue and
tag checks, action-store lookups, and checks of the published lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_RUN_DATE, HEARTBEAT, MINI, Params, as_date
from ..functions.columns import day_start_micros, game_type, md5_prefix_value, utc_day
from ..operators.indexing import dense_index
from ..session import checkpoint_root, scratch_path
from ..sources import action_keys as ak
from ..sources.actions import distinct_events, in_days, plays, valid_actions
from ..sources.catalogue import mini_games, web_games
from ..sources.published import KINDS, USER_KINDS, list_elements, list_lengths as lengths_of
from ..sources.tables import read_table
from .ratings import MERGED_RATINGS_SQL, merged_ratings


def _actions(spark, folder):
    return read_table(spark, folder, "user_actions")


# ---------------------------------------------------------------- plays

def total_play_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total: plays, minutes, distinct users and games."""
    p = plays(_actions(spark, folder))
    return p.agg(F.count(F.lit(1)).alias("plays"), (F.count(F.lit(1)) * 5).alias("minutes"),
                 F.countDistinct("uid").alias("users"), F.countDistinct("gid").alias("games"))


def plays_per_language_game(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per two-character language prefix (null stays null) and game."""
    p = plays(_actions(spark, folder))
    return p.groupBy(F.substring("language", 1, 2).alias("prefix"), "gid").agg(F.count(F.lit(1)).alias("plays"))


def game_tag_map(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (gid, tag_id) of the map table; its game key is the type letter + gid."""
    m = read_table(spark, folder, "tag_game_map")
    return m.select(F.expr("substring(game_identify, 2)").alias("gid"), "tag_id").distinct()


def plays_per_game_language_tag(spark: SparkSession, folder: str, language: str = "en",
                                since="2026-11-15") -> DataFrame:
    """Plays per game, language and mapped tag, for one language since a day."""
    p = plays(in_days(_actions(spark, folder), since, None))
    p = p.filter((F.col("language") == language) & (F.col("day") >= F.lit(as_date(since))))
    j = p.join(game_tag_map(spark, folder), "gid")
    return j.groupBy("gid", "language", "tag_id").agg(F.count(F.lit(1)).alias("plays"))


def recommendation_driven_plays(spark: SparkSession, folder: str, since="2026-11-01") -> DataFrame:
    """Per day since ``since``: plays, plays from a recommendation, their share."""
    p = plays(in_days(_actions(spark, folder), since, None), "rt")
    p = p.filter(F.col("day") >= F.lit(as_date(since)))
    g = p.groupBy("day").agg(F.count(F.lit(1)).alias("plays"), F.count("rt").alias("from_rec"))
    return g.withColumn("share", F.col("from_rec") / F.col("plays"))


def plays_per_user_game_type(spark: SparkSession, folder: str, month: str = "2026-11") -> DataFrame:
    """Plays per user and catalogue type in a month; unknown games under a null type."""
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    p = plays(in_days(_actions(spark, folder), first, nxt))
    cat = read_table(spark, folder, "game_catalogue").select("gid", "gt").distinct()
    j = p.join(cat, "gid", "left")
    return j.groupBy("uid", "gt").agg(F.count(F.lit(1)).alias("plays"))


def daily_game_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and game: plays, minutes, players, thumbs and plays from recommendations."""
    a = valid_actions(_actions(spark, folder).select("event_id", "action", "ts", "gid", "uid", "rt"))
    a = a.withColumn("day", utc_day("ts"))
    hb = F.col("action") == HEARTBEAT
    g = a.groupBy("day", "gid").agg(
        F.count(F.when(hb, True)).alias("plays"),
        F.countDistinct(F.when(hb, F.col("uid"))).alias("players"),
        F.count(F.when(F.col("action") == "up", True)).alias("ups"),
        F.count(F.when(F.col("action") == "do", True)).alias("downs"),
        F.count(F.when(hb & F.col("rt").isNotNull(), True)).alias("from_rec"))
    return g.select("day", "gid", "plays", (F.col("plays") * 5).alias("minutes"), "players", "ups", "downs",
                    "from_rec")


# Estimates up to this are replaced by exact counts, so that 100 players are always 100.
RECOUNTED = 110


def distinct_players_per_game_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct players per game and day from mergeable HLL sketches, about 1 %
    relative error (lg_k = 14). Games with few players are counted exactly."""
    p = plays(_actions(spark, folder))
    g = p.groupBy("day", "gid").agg(F.hll_sketch_agg("uid", lg_k).alias("_sketch"))
    estimates = g.select("day", "gid", F.hll_sketch_estimate("_sketch").alias("players"))
    checkpoint_root(spark)
    estimates = estimates.checkpoint()
    small = F.col("players") <= RECOUNTED
    recounted = p.join(estimates.filter(small).select("day", "gid"), ["day", "gid"]).groupBy("day", "gid").agg(
        F.countDistinct("uid").alias("players"))
    return estimates.filter(~small).union(recounted)


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of ts: rows, rows more than an hour late, rows past a one-day
    watermark (later than day end + 1 day), and the largest delay in seconds."""
    a = distinct_events(_actions(spark, folder).select("event_id", "ts", "ingest_ts"))
    a = a.withColumn("day", utc_day("ts"))
    delay = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    late = delay > F.lit(3_600_000_000)
    dropped = F.unix_micros("ingest_ts") > day_start_micros("day") + F.lit(2 * 86_400_000_000)
    g = a.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, True)).alias("late"),
                             F.count(F.when(dropped, True)).alias("dropped"), F.max(delay).alias("_d"))
    return g.select("day", "rows", "late", "dropped",
                    F.floor(F.col("_d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def export_actions(spark: SparkSession, folder: str, action: str = HEARTBEAT, run_date=DEFAULT_RUN_DATE,
                   days: int = 30) -> DataFrame:
    """Rows of one action kind in the ``days`` before ``run_date``, numbered 1..n
    in (ts, event_id) order across the cluster."""
    end = as_date(run_date)
    start = end - dt.timedelta(days=days)
    a = in_days(_actions(spark, folder).filter(F.col("action") == action), start, end)
    a = distinct_events(a.select("event_id", "action", "uid", "gid", "gt", "cl", "ts"))
    numbered = dense_index(a, ["ts", "event_id"], "id")
    return numbered.select(F.col("id").cast("bigint").alias("id"), "action", "uid", "gid",
                           F.coalesce(F.col("gt"), F.lit("mini")).alias("type"), F.col("cl").alias("lang"),
                           F.col("ts").alias("time"))


# ---------------------------------------------------------------- catalogue

def catalogue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Games listed under both types, and played games missing from the catalogue."""
    cat = read_table(spark, folder, "game_catalogue")
    both = (cat.groupBy("gid").agg(F.countDistinct("gt").alias("_t"),
                                   F.max(F.when(F.col("gt") == "m", 1)).alias("_m"),
                                   F.max(F.when(F.col("gt") == "w", 1)).alias("_w"))
            .filter((F.col("_m") == 1) & (F.col("_w") == 1)).select("gid", F.lit("both_types").alias("problem")))
    logged = _actions(spark, folder).select("gid").distinct()
    missing = logged.join(cat.select("gid"), "gid", "left_anti").select("gid", F.lit("missing").alias("problem"))
    problems = both.unionByName(missing)
    counts = plays(_actions(spark, folder)).groupBy("gid").agg(F.count(F.lit(1)).alias("plays"))
    return problems.join(counts, "gid", "left").select("gid", "problem", F.coalesce("plays", F.lit(0)).alias("plays"))


def new_games(actions: DataFrame, catalogue: DataFrame, order_cols=("ts", "event_id")) -> DataFrame:
    """(gid, gt) for logged games absent from the catalogue: the first character of
    the type of the game's latest row (by ``order_cols``) with a type, else m."""
    order = F.struct(*[F.col(c) for c in order_cols])
    fresh = actions.select("gid", "gt", *order_cols).join(catalogue.select("gid"), "gid", "left_anti")
    g = fresh.groupBy("gid").agg(F.max_by("gt", F.when(F.col("gt").isNotNull(), order)).alias("_gt"))
    return g.select("gid", game_type("_gt").alias("gt"))


def catalogue_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The catalogue with newly logged games added, written to ``path`` (a new folder by
    default); existing rows unchanged, one row per (gid, gt) even where the catalogue
    file repeats a row."""
    path = path or scratch_path(spark, "game-catalogue")
    cat = read_table(spark, folder, "game_catalogue").select("gid", "gt")
    cat.distinct().unionByName(new_games(_actions(spark, folder), cat)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalogue_growth_per_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """When each game was first seen in the log, with its type and its players on that day.
    The number of new games per day and type is saved under ``root``."""
    rows = _actions(spark, folder).select("gid", "uid", "ts", utc_day("ts").alias("day"))
    players = rows.groupBy("gid", "day").agg(F.count_distinct("uid").alias("first_players"))
    first = players.groupBy("gid").agg(F.min(F.struct("day", "first_players")).alias("first"))
    types = catalogue_upsert(spark, folder).groupBy("gid").agg(F.coalesce(F.max(F.when(F.col("gt") == MINI, F.col("gt"))), F.min("gt")).alias("gt"))
    known = read_table(spark, folder, "game_catalogue").select("gid", F.lit(True).alias("known")).distinct()
    out = first.join(types, "gid").join(known, "gid", "left").select(
        "first.day", "gid", "gt", F.coalesce("known", F.lit(False)).alias("in_catalogue"), "first.first_players")
    root = root or scratch_path(spark, "catalogue-growth")
    out.write.mode("overwrite").parquet(f"{root}/games")
    games = spark.read.parquet(f"{root}/games")
    games.groupBy("day", "gt").agg(F.count(F.lit(1)).alias("games")).write.mode("overwrite").parquet(f"{root}/per_day")
    return games


# ---------------------------------------------------------------- merged ratings

def ratings_per_user(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Merged rows and distinct games per user."""
    m = merged_ratings(spark, folder, run_date, params)
    return m.groupBy("uid").agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("gid").alias("games"))


def sparse_user_counts(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Users with exactly one merged rating, with two or three, and all users."""
    r = ratings_per_user(spark, folder, run_date, params)
    return r.agg(F.count(F.when(F.col("ratings") == 1, True)).alias("one"),
                 F.count(F.when(F.col("ratings").isin(2, 3), True)).alias("two_three"),
                 F.count(F.lit(1)).alias("users"))


def ratings_per_language(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                         params: Params = DEFAULT) -> DataFrame:
    """Merged rows and the sum of their ratings per language (summed exactly)."""
    m = merged_ratings(spark, folder, run_date, params)
    return m.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"),
                                 (F.sum(F.round(F.col("rate") * 1000).cast("bigint")) / F.lit(1000.0)).alias("total"))


def web_game_ratings(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Merged rows of web games, with their distinct games and users."""
    m = merged_ratings(spark, folder, run_date, params)
    w = m.join(web_games(read_table(spark, folder, "game_catalogue")), "gid", "left_semi")
    return w.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("gid").alias("games"),
                 F.countDistinct("uid").alias("users"))


# ---------------------------------------------------------------- tag tables

def _named_tags(spark: SparkSession, folder: str) -> DataFrame:
    d = read_table(spark, folder, "tag_dictionary").dropDuplicates(["language", "tag_id"])
    return game_tag_map(spark, folder).join(d, "tag_id")


def _joined_names(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("tag_id", "tagname"))).alias("_t"))
    return g.select(*keys, F.array_join(F.transform("_t", lambda e: e["tag_id"].cast("string")), ":").alias("tagids"),
                    F.array_join(F.transform("_t", lambda e: e["tagname"]), ":").alias("tagnames"))


def game_tag_names_one_language(spark: SparkSession, folder: str, language: str = "en") -> DataFrame:
    """Per game, its tag ids (ascending) and names in one language, joined with ':'."""
    named = _named_tags(spark, folder).filter(F.col("language") == language)
    return _joined_names(named, ["gid"])


def game_tag_names_all_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and language, tag ids and names joined with ':'."""
    return _joined_names(_named_tags(spark, folder), ["gid", "language"])


def language_cells_matching(spark: SparkSession, folder: str, s: str = "e") -> DataFrame:
    """Tag-file cells whose language contains ``s`` (case-sensitive)."""
    t = read_table(spark, folder, "game_tags").filter(F.col("lang").contains(s))
    return t.select("gid", "lang", "tagids").distinct()


# ---------------------------------------------------------------- action store

def decode_action_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys split into action, time, game and user."""
    return ak.decode_keys(read_table(spark, folder, "action_keys"))


def action_keys_containing(spark: SparkSession, folder: str, s: bytes = b"candy_bubble") -> DataFrame:
    """Rows whose key contains a byte string."""
    return ak.keys_containing(read_table(spark, folder, "action_keys"), s)


def rows_with_column(spark: SparkSession, folder: str, column: str = "cl") -> DataFrame:
    """One column of the action store, only rows that have it."""
    return ak.rows_with(read_table(spark, folder, "action_keys"), column)


def action_rows_by_type(spark: SparkSession, folder: str, v: str = "web") -> DataFrame:
    """Rows of one game type, rows without a type kept."""
    return ak.rows_of_type(read_table(spark, folder, "action_keys"), v)


# ---------------------------------------------------------------- published lists

def parse_published_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of every well-formed published list."""
    return list_elements(read_table(spark, folder, "published_lists"))


def list_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each well-formed list, flagging lists longer than 20."""
    return lengths_of(read_table(spark, folder, "published_lists"))


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Global dense rank by ``value`` descending without a single-task window over
    all rows: the distinct values (few) are ranked, then joined back."""
    values = df.select(value).distinct()
    ranked = values.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return df.join(ranked, value)


def game_recommendation_frequency(spark: SparkSession, folder: str, kinds=KINDS) -> DataFrame:
    """How often each game is listed: elements naming it, lists naming it, rank."""
    e = parse_published_lists(spark, folder).filter(F.col("kind").isin(*kinds))
    g = e.groupBy("gid").agg(F.count(F.lit(1)).alias("times"), F.countDistinct("list_id").alias("lists"))
    return dense_rank_desc(g, "times").select("gid", "times", "lists", "rank")


def publish_fingerprint(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, root: str | None = None) -> DataFrame:
    """Publish the lists: a dated snapshot of each kind, and beside it rows and an order-free
    content fingerprint per kind, under ``root`` (a new folder by default)."""
    day = f"{root or scratch_path(spark, 'published')}/{as_date(run_date):%Y%m%d}"
    lists = read_table(spark, folder, "published_lists")
    lists.write.mode("overwrite").partitionBy("kind").parquet(f"{day}/lists")
    fingerprint(spark.read.schema(lists.schema).parquet(f"{day}/lists"), "kind", "id", "recs").write.mode("overwrite").parquet(f"{day}/fingerprint")
    return spark.read.parquet(f"{day}/fingerprint")


def fingerprint(df: DataFrame, key: str, id_col: str, body: str) -> DataFrame:
    """Per ``key``: rows, and the sum of md5 prefixes of ``id TAB body``."""
    text = F.concat(F.col(id_col), F.lit("\t"), F.col(body))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.sum(md5_prefix_value(text)).alias("fingerprint"))


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per list kind: lists, distinct games, mini games, unknown games, share of the minis."""
    e = parse_published_lists(spark, folder)
    cat = read_table(spark, folder, "game_catalogue")
    minis = mini_games(cat)
    n_minis = minis.count()
    games = e.select("kind", "gid").distinct()
    games = (games.join(minis.withColumn("_mini", F.lit(1)), "gid", "left")
             .join(cat.select("gid").distinct().withColumn("_known", F.lit(1)), "gid", "left"))
    per = games.groupBy("kind").agg(F.count(F.lit(1)).alias("games"), F.count("_mini").alias("mini"),
                                    F.count(F.when(F.col("_known").isNull(), True)).alias("unknown"))
    lists = e.groupBy("kind").agg(F.countDistinct("list_id").alias("lists"))
    share = F.col("mini") / F.lit(n_minis) if n_minis else F.lit(None).cast("double")
    return lists.join(per, "kind").select("kind", "lists", "games", "mini", "unknown", share.alias("catalogue_share"))


def list_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per user-list kind: listed (user, game) pairs, those played, those played from a recommendation."""
    e = parse_published_lists(spark, folder).filter(F.col("kind").isin(*USER_KINDS))
    pairs = e.select("kind", F.col("id").alias("uid"), "gid").distinct()
    p = plays(_actions(spark, folder), "rt").groupBy("uid", "gid").agg(F.count("rt").alias("_rec"))
    j = pairs.join(p, ["uid", "gid"], "left")
    g = j.groupBy("kind").agg(F.count(F.lit(1)).alias("elements"), F.count("_rec").alias("hits"),
                              F.count(F.when(F.col("_rec") > 0, True)).alias("rec_hits"))
    return g.withColumn("hit_rate", F.col("hits") / F.col("elements"))


# ---------------------------------------------------------------- reference SQL

_PLAYS = """plays AS (
  SELECT *, CAST(ts AS DATE) AS day, coalesce(l, cl) AS language
  FROM (SELECT DISTINCT * FROM user_actions) WHERE action = 'hb')"""

TOTAL_PLAY_MINUTES_SQL = f"""WITH {_PLAYS}
SELECT count(*) AS plays, 5 * count(*) AS minutes, count(DISTINCT uid) AS users, count(DISTINCT gid) AS games FROM plays"""

PLAYS_PER_LANGUAGE_GAME_SQL = f"""WITH {_PLAYS}
SELECT substr(language, 1, 2) AS prefix, gid, count(*) AS plays FROM plays GROUP BY ALL"""

PLAYS_PER_GAME_LANGUAGE_TAG_SQL = f"""WITH {_PLAYS},
m AS (SELECT DISTINCT substr(game_identify, 2) AS gid, tag_id FROM tag_game_map)
SELECT p.gid, p.language, m.tag_id, count(*) AS plays FROM plays p JOIN m ON m.gid = p.gid
WHERE p.language = 'en' AND p.day >= DATE '2026-11-15' GROUP BY ALL"""

RECOMMENDATION_DRIVEN_PLAYS_SQL = f"""WITH {_PLAYS}
SELECT day, count(*) AS plays, count(rt) AS from_rec, count(rt) / count(*) AS share FROM plays
WHERE day >= DATE '2026-11-01' GROUP BY day"""

PLAYS_PER_USER_GAME_TYPE_SQL = f"""WITH {_PLAYS},
c AS (SELECT DISTINCT gid, gt FROM game_catalogue)
SELECT p.uid, c.gt, count(*) AS plays FROM plays p LEFT JOIN c ON c.gid = p.gid
WHERE p.day >= DATE '2026-11-01' AND p.day < DATE '2026-12-01' GROUP BY ALL"""

DAILY_GAME_ENGAGEMENT_SQL = """WITH a AS (
  SELECT *, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM user_actions) WHERE action IN ('hb', 'up', 'do'))
SELECT day, gid, count(*) FILTER (WHERE action = 'hb') AS plays, 5 * count(*) FILTER (WHERE action = 'hb') AS minutes,
       count(DISTINCT uid) FILTER (WHERE action = 'hb') AS players,
       count(*) FILTER (WHERE action = 'up') AS ups, count(*) FILTER (WHERE action = 'do') AS downs,
       count(*) FILTER (WHERE action = 'hb' AND rt IS NOT NULL) AS from_rec
FROM a GROUP BY day, gid"""

LATE_ARRIVAL_AUDIT_SQL = """WITH a AS (SELECT *, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM user_actions))
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 3600000000) AS late,
       count(*) FILTER (WHERE ingest_ts > CAST(day AS TIMESTAMPTZ) + INTERVAL 2 DAY) AS dropped,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM a GROUP BY day"""

EXPORT_ACTIONS_SQL = """WITH a AS (SELECT DISTINCT * FROM user_actions
  WHERE action = 'hb' AND CAST(ts AS DATE) >= DATE '2026-11-01' AND CAST(ts AS DATE) < DATE '2026-12-01')
SELECT row_number() OVER (ORDER BY ts, event_id) AS id, action, uid, gid, coalesce(gt, 'mini') AS type, cl AS lang,
       ts AS time FROM a"""

CATALOGUE_CONFLICTS_SQL = f"""WITH {_PLAYS},
b AS (SELECT gid, 'both_types' AS problem FROM game_catalogue GROUP BY gid
      HAVING bool_or(gt = 'm') AND bool_or(gt = 'w')),
mi AS (SELECT DISTINCT gid, 'missing' AS problem FROM user_actions WHERE gid NOT IN (SELECT gid FROM game_catalogue)),
pc AS (SELECT gid, count(*) AS n FROM plays GROUP BY gid)
SELECT x.gid, x.problem, coalesce(pc.n, 0) AS plays FROM (SELECT * FROM b UNION ALL SELECT * FROM mi) x
LEFT JOIN pc ON pc.gid = x.gid"""

CATALOGUE_UPSERT_SQL = """WITH n AS (
  SELECT gid, arg_max(gt, {'t': ts, 'e': event_id}) FILTER (WHERE gt IS NOT NULL) AS gt0 FROM user_actions
  WHERE gid NOT IN (SELECT gid FROM game_catalogue) GROUP BY gid)
SELECT DISTINCT gid, gt FROM game_catalogue UNION ALL SELECT gid, coalesce(substr(gt0, 1, 1), 'm') FROM n"""

# The day each game was first seen, with its type and players.
CATALOGUE_GROWTH_PER_DAY_SQL = f"""WITH c AS ({CATALOGUE_UPSERT_SQL}),
t AS (SELECT gid, CASE WHEN bool_or(gt = 'm') THEN 'm' ELSE min(gt) END AS gt FROM c GROUP BY gid),
f AS (SELECT gid, CAST(min(ts) AS DATE) AS day FROM user_actions GROUP BY gid)
SELECT f.day, f.gid, t.gt, f.gid IN (SELECT gid FROM game_catalogue) AS in_catalogue, count(DISTINCT a.uid) AS first_players
FROM f JOIN t ON t.gid = f.gid JOIN user_actions a ON a.gid = f.gid AND CAST(a.ts AS DATE) = f.day GROUP BY ALL"""

_MERGED = f"m AS ({MERGED_RATINGS_SQL})"

RATINGS_PER_USER_SQL = f"WITH {_MERGED} SELECT uid, count(*) AS ratings, count(DISTINCT gid) AS games FROM m GROUP BY uid"

SPARSE_USER_COUNTS_SQL = f"""WITH {_MERGED}, r AS (SELECT uid, count(*) AS n FROM m GROUP BY uid)
SELECT count(*) FILTER (WHERE n = 1) AS one, count(*) FILTER (WHERE n IN (2, 3)) AS two_three, count(*) AS users FROM r"""

RATINGS_PER_LANGUAGE_SQL = f"""WITH {_MERGED}
SELECT lang, count(*) AS rows, sum(CAST(round(rate * 1000) AS BIGINT)) / 1000.0 AS total FROM m GROUP BY lang"""

WEB_GAME_RATINGS_SQL = f"""WITH {_MERGED}, w AS (SELECT * FROM m WHERE gid IN (SELECT gid FROM game_catalogue WHERE gt = 'w'))
SELECT count(*) AS rows, count(DISTINCT gid) AS games, count(DISTINCT uid) AS users FROM w"""

_NAMED = """n AS (
  SELECT DISTINCT m.gid, m.tag_id, d.language, d.tagname
  FROM (SELECT DISTINCT substr(game_identify, 2) AS gid, tag_id FROM tag_game_map) m
  JOIN (SELECT DISTINCT tag_id, language, tagname FROM tag_dictionary) d ON d.tag_id = m.tag_id)"""

GAME_TAG_NAMES_ONE_LANGUAGE_SQL = f"""WITH {_NAMED}
SELECT gid, string_agg(CAST(tag_id AS VARCHAR), ':' ORDER BY tag_id) AS tagids,
       string_agg(tagname, ':' ORDER BY tag_id) AS tagnames FROM n WHERE language = 'en' GROUP BY gid"""

GAME_TAG_NAMES_ALL_LANGUAGES_SQL = f"""WITH {_NAMED}
SELECT gid, language, string_agg(CAST(tag_id AS VARCHAR), ':' ORDER BY tag_id) AS tagids,
       string_agg(tagname, ':' ORDER BY tag_id) AS tagnames FROM n GROUP BY gid, language"""

LANGUAGE_CELLS_MATCHING_SQL = "SELECT DISTINCT gid, lang, tagids FROM game_tags WHERE contains(lang, 'e')"

DECODE_ACTION_KEYS_SQL = """WITH k AS (SELECT *, hex(row_key) AS h FROM action_keys),
s AS (SELECT *, string_split(decode(unhex(substr(h, 21))), chr(1)) AS rest FROM k)
SELECT row_key, decode(unhex(substr(h, 1, 4))) AS action,
       make_timestamp(CAST(('0x' || substr(h, 5, 16))::UBIGINT AS BIGINT) * 1000) AS ts,
       rest[1] AS gid, CASE WHEN len(rest) > 1 AND rest[2] <> '' THEN rest[2] END AS uid, gt, l, cl FROM s"""

ACTION_KEYS_CONTAINING_SQL = """SELECT * FROM action_keys
WHERE regexp_matches(hex(row_key), '^(..)*' || hex('candy_bubble'::BLOB))"""

ROWS_WITH_COLUMN_SQL = "SELECT row_key, cl AS value FROM action_keys WHERE cl IS NOT NULL"

ACTION_ROWS_BY_TYPE_SQL = "SELECT * FROM action_keys WHERE gt = 'web' OR gt IS NULL"

_ELEMENTS = """j AS (SELECT list_id, kind, id, recs, try_cast(recs AS JSON) AS js FROM published_lists),
ok AS (SELECT * FROM j WHERE js IS NOT NULL AND json_type(js) = 'ARRAY'
       AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(CAST(js AS JSON[])) AS e) WHERE json_type(e) <> 'OBJECT'
                       OR len(json_keys(e)) <> 1)),
el AS (SELECT list_id, kind, id, unnest(json_transform(js, '["MAP(VARCHAR, VARCHAR)"]')) AS e,
              unnest(range(1, CAST(json_array_length(js) AS BIGINT) + 1)) AS pos FROM ok),
pe AS (SELECT list_id, kind, id, CAST(pos AS INT) AS pos, map_keys(e)[1] AS gid,
              CASE WHEN kind = 'game_rule' THEN try_cast(split_part(map_values(e)[1], '-', 1) AS DOUBLE)
                   ELSE try_cast(map_values(e)[1] AS DOUBLE) END AS score,
              CASE WHEN kind = 'game_rule' THEN try_cast(split_part(map_values(e)[1], '-', 2) AS BIGINT) END AS support
       FROM el)"""

PARSE_PUBLISHED_LISTS_SQL = f"WITH {_ELEMENTS} SELECT * FROM pe"

LIST_LENGTHS_SQL = f"""WITH {_ELEMENTS}
SELECT list_id, kind, id, CAST(json_array_length(js) AS INT) AS n, json_array_length(js) > 20 AS is_long FROM ok"""

GAME_RECOMMENDATION_FREQUENCY_SQL = f"""WITH {_ELEMENTS},
g AS (SELECT gid, count(*) AS times, count(DISTINCT list_id) AS lists FROM pe GROUP BY gid)
SELECT gid, times, lists, CAST(dense_rank() OVER (ORDER BY times DESC) AS INT) AS rank FROM g"""

PUBLISH_FINGERPRINT_SQL = """SELECT kind, count(*) AS rows,
  sum(CAST(('0x' || substr(md5(id || chr(9) || recs), 1, 8)) AS BIGINT)) AS fingerprint FROM published_lists GROUP BY kind"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {_ELEMENTS},
mini AS (SELECT DISTINCT gid FROM game_catalogue WHERE gt = 'm'),
g AS (SELECT DISTINCT kind, gid FROM pe)
SELECT kind, (SELECT count(DISTINCT list_id) FROM pe p WHERE p.kind = g.kind) AS lists, count(*) AS games,
       count(*) FILTER (WHERE gid IN (SELECT gid FROM mini)) AS mini,
       count(*) FILTER (WHERE gid NOT IN (SELECT gid FROM game_catalogue)) AS unknown,
       count(*) FILTER (WHERE gid IN (SELECT gid FROM mini)) / (SELECT count(*) FROM mini) AS catalogue_share
FROM g GROUP BY kind"""

LIST_HIT_RATE_SQL = f"""WITH {_ELEMENTS}, {_PLAYS},
pairs AS (SELECT DISTINCT kind, id AS uid, gid FROM pe WHERE kind IN ('user_cf', 'user_tag')),
pl AS (SELECT uid, gid, count(rt) AS r FROM plays GROUP BY uid, gid)
SELECT kind, count(*) AS elements, count(pl.uid) AS hits, count(*) FILTER (WHERE pl.r > 0) AS rec_hits,
       count(pl.uid) / count(*) AS hit_rate
FROM pairs LEFT JOIN pl ON pl.uid = pairs.uid AND pl.gid = pairs.gid GROUP BY kind"""

