"""Tag jobs: tag file -> tags of each rating -> user tag scores, top tags, tag
ranking, similar tags, tag CF, expanded tag sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_RUN_DATE, DEFAULT_TAG, LANGS, Params
from ..functions.columns import r3
from ..operators import similarity as sim
from ..operators import tags as T
from ..operators.predict import predict, prune_prefs
from ..operators.topn import top_n
from ..session import checkpoint_root, scratch_path
from ..sources.catalogue import mini_games
from ..sources.tables import read_table
from .cf import SIMS_CTES
from .ratings import MERGED_RATINGS_SQL, cf_prefs, merged_ratings


def load_game_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag file in long form: one row per game, language and tag."""
    return T.tag_long_form(read_table(spark, folder, "game_tags"))


def game_tags_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue game: its type (m if listed as mini) and a map language -> tags."""
    cat = read_table(spark, folder, "game_catalogue")
    games = cat.groupBy("gid").agg(
        F.when(F.max(F.when(F.col("gt") == "m", 1).otherwise(0)) == 1, F.lit("m")).otherwise(F.lit("w")).alias("gt"))
    long = load_game_tags(spark, folder)
    per_lang = long.groupBy("gid", "lang").agg(F.array_sort(F.collect_list(F.struct("pos", "tag"))).alias("_t"))
    per_lang = per_lang.select("gid", "lang", F.transform("_t", lambda e: e["tag"]).alias("tags"))
    maps = per_lang.groupBy("gid").agg(F.map_from_entries(F.collect_list(F.struct("lang", "tags"))).alias("tags"))
    out = games.join(maps, "gid", "left")
    empty = F.create_map().cast("map<string,array<string>>")
    return out.select("gid", "gt", F.coalesce(F.col("tags"), empty).alias("tags"))


def game_play_tags_of(merged: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    return T.play_tags(merged, load_game_tags(spark, folder))


def game_play_tags(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Each merged rating with each tag of its game in its language."""
    return game_play_tags_of(merged_ratings(spark, folder, run_date, params), spark, folder)


def user_tag_sums(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    return T.user_tag_sums(game_play_tags(spark, folder, run_date, params))


def write_user_tags(plays: DataFrame, root: str, params: Params = DEFAULT) -> dict[str, DataFrame]:
    """Three tables under ``root`` from one pass over ``plays``: ``triples`` (uid, tag, gid,
    rate), and from their sums per user and tag ``scores`` and ``top_tags``."""
    spark = plays.sparkSession
    out = {}

    def save(name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    save("triples", plays.select("uid", "tag", "gid", "rate"))
    save("sums", T.user_tag_sums(out["triples"]))
    save("scores", T.user_tag_scores(out["sums"]))
    save("top_tags", T.user_top_tags(out["sums"], params.user_top_tags))
    return out


def user_tag_scores(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT,
                    root: str | None = None) -> DataFrame:
    """Mean rating per user and tag; saved with the triples and top tags under ``root`` (a
    new folder by default)."""
    plays = game_play_tags(spark, folder, run_date, params)
    return write_user_tags(plays, root or scratch_path(spark, "user-tags"), params)["scores"]


def user_top_tags(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Each user's most played tags."""
    return T.user_top_tags(user_tag_sums(spark, folder, run_date, params), params.user_top_tags)


def tag_game_plays(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Plays per tag and game."""
    return T.tag_game_plays(game_play_tags(spark, folder, run_date, params))


def untagged_played_games(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                          params: Params = DEFAULT) -> DataFrame:
    """Played games that carry only the default tag because the tag file has no
    tag for them in any language: their rating rows and distinct players, a
    check of the tag file against what is actually played."""
    plays = game_play_tags(spark, folder, run_date, params).filter(F.col("tag") == F.lit(DEFAULT_TAG))
    return plays.groupBy("gid").agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("uid").alias("players"))


def tag_ranking(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Mini games ranked within each tag, the top share but at least the minimum kept."""
    minis = mini_games(read_table(spark, folder, "game_catalogue"))
    return T.tag_ranking(game_play_tags(spark, folder, run_date, params), minis, params.tag_rank_share,
                         params.tag_rank_min)


def tag_ranking_distinct_users(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                               params: Params = DEFAULT) -> DataFrame:
    """The tag ranking by distinct users: a user counts once per tag and game, however
    many languages the ratings come in."""
    minis = mini_games(read_table(spark, folder, "game_catalogue"))
    users = game_play_tags(spark, folder, run_date, params).select("tag", "gid", "uid").distinct()
    return T.tag_ranking(users, minis, params.tag_rank_share, params.tag_rank_min).withColumnRenamed("plays", "users")


def tag_similarities(scores: DataFrame) -> DataFrame:
    """Upper-triangle Pearson similarity of tags over users' tag scores."""
    return sim.similarity(sim.pair_stats(T.tag_prefs(scores)), "pearson")


def similar_tags_of(scores: DataFrame, params: Params = DEFAULT, sims: DataFrame | None = None) -> DataFrame:
    """``sims`` are the tag similarities, if they are at hand."""
    both = sim.mirror(tag_similarities(scores) if sims is None else sims).select(F.col("item").alias("tag"), F.col("other").alias("similar"),
                                                       r3("sim").alias("sim"))
    both = both.filter(F.col("sim") > F.lit(params.similar_threshold))
    top = top_n(both, "tag", [F.col("sim").desc(), F.col("similar")], params.similar_tags, "rank")
    return top.select("tag", "similar", "sim", F.col("rank").cast("int").alias("rank"))


def similar_tags(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Per tag its most similar tags above the threshold."""
    return similar_tags_of(T.user_tag_scores(user_tag_sums(spark, folder, run_date, params)), params)


def tag_cf_of(scores: DataFrame, params: Params = DEFAULT, sims: DataFrame | None = None) -> DataFrame:
    """Top predicted new tags per user. The tag prefs feed the item sums, the pair
    join, the pruning and the prediction, so they are checkpointed once. ``sims`` are
    the tag similarities, if they are at hand."""
    checkpoint_root(scores.sparkSession)
    prefs = T.tag_prefs(scores).checkpoint()
    sims = sim.mirror(sim.similarity(sim.pair_stats(prefs), "pearson") if sims is None else sims)
    kept = prune_prefs(prefs, params.max_prefs_per_user)
    pred = predict(kept, sims, prefs, None, params.min_points, n=params.tag_recommendations)
    top = top_n(pred, "uid", [F.col("score").desc(), F.col("gid")], params.tag_recommendations, "rank")
    return top.select("uid", F.col("gid").alias("tag"), "score", F.col("rank").cast("int").alias("rank"))


def tag_cf_recommendations(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                           params: Params = DEFAULT) -> DataFrame:
    """Each user's best predicted new tags, by item-based CF over tag scores."""
    return tag_cf_of(T.user_tag_scores(user_tag_sums(spark, folder, run_date, params)), params)


def tag_recommendation_counts(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                              params: Params = DEFAULT) -> DataFrame:
    """Per tag, how many users got it recommended with a predicted score above 1."""
    recs = tag_cf_recommendations(spark, folder, run_date, params)
    return recs.filter(F.col("score") > 1).groupBy("tag").agg(F.count(F.lit(1)).alias("users"))


def expanded_tags_of(merged: DataFrame, long_tags: DataFrame, similar: DataFrame) -> DataFrame:
    """(gid, lang, tag, own) for each played (gid, lang): its tags plus their similar tags."""
    own = T.tags_of_pairs(merged.select("gid", "lang").distinct(), long_tags)
    grown = own.join(similar.select("tag", "similar"), "tag").select("gid", "lang", F.col("similar").alias("tag"))
    both = (own.withColumn("own", F.lit(True))
            .unionByName(grown.withColumn("own", F.lit(False))))
    return both.groupBy("gid", "lang", "tag").agg(F.max("own").alias("own"))


def expanded_tags(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Each played game-language tag set grown by the similar tags of its tags."""
    merged = merged_ratings(spark, folder, run_date, params)
    long = load_game_tags(spark, folder)
    similar = similar_tags_of(T.user_tag_scores(T.user_tag_sums(T.play_tags(merged, long))), params)
    return expanded_tags_of(merged, long, similar)


# ---------------------------------------------------------------- reference SQL

def suggested_game_tags(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT,
                        root: str | None = None) -> DataFrame:
    """Tags for rated games from the similar games that have tags. A tag weighs the share of
    the neighbours' similarity that carries it, summed in exact thousandths. ``known`` tells
    whether the game itself has the tag (null if it has none); the share of known ones
    among suggestions for tagged games is saved under ``root``."""
    prefs = cf_prefs(spark, folder, run_date, params)
    own = load_game_tags(spark, folder).select("gid", "tag").distinct()
    tagged = own.select("gid").distinct()
    near = sim.mirror(sim.similarity(sim.pair_stats(prefs), "pearson")).select(
        F.col("item").alias("game"), F.col("other").alias("gid"), F.round(r3("sim") * 1000).cast("bigint").alias("s"))
    near = near.filter(F.col("s") > int(params.similar_threshold * 1000)).join(tagged, "gid", "left_semi").checkpoint()
    total = near.groupBy("game").agg(F.sum("s").alias("total"))
    carried = near.join(own, "gid").groupBy("game", "tag").agg(F.sum("s").alias("s"))
    top = top_n(carried, "game", [F.col("s").desc(), F.col("tag")], params.similar_tags, "rank").join(total, "game")
    has = own.select(F.col("gid").alias("game"), "tag", F.lit(True).alias("has"))
    out = top.join(has, ["game", "tag"], "left").join(tagged.select(F.col("gid").alias("game"), F.lit(False).alias("other")), "game", "left")
    root = root or scratch_path(spark, "suggested-tags")
    out.select(F.col("game").alias("gid"), "tag", (F.col("s") / F.col("total")).alias("weight"), F.col("rank").cast("int").alias("rank"),
               F.coalesce("has", "other").alias("known")).write.mode("overwrite").parquet(f"{root}/tags")
    suggested = spark.read.parquet(f"{root}/tags")
    suggested.agg(F.avg(F.col("known").cast("int")).alias("share_known")).write.mode("overwrite").parquet(f"{root}/share_known")
    return suggested


_LANG_CASE = "CASE " + " ".join(f"WHEN lang = '{c}' THEN {i}" for i, c in enumerate(LANGS)) + f" ELSE {len(LANGS)} END"

# Tag file in long form.
LOAD_GAME_TAGS_SQL = """
WITH t AS (SELECT DISTINCT gid, lang, tagids, tagnames FROM game_tags),
s AS (SELECT gid, lang, list_filter(list_transform(string_split(tagids, ':'), lambda x: trim(x)), lambda x: x <> '') AS ids,
             list_transform(string_split(tagnames, ':'), lambda x: trim(x)) AS names FROM t),
e AS (SELECT gid, lang, ids, names, unnest(list_distinct(ids)) AS tag FROM s)
SELECT gid, lang, tag, CAST(list_position(ids, tag) AS INT) AS pos, names[list_position(ids, tag)] AS name FROM e
"""

_PLAY_TAGS = f"""
m AS ({MERGED_RATINGS_SQL}),
lt AS ({LOAD_GAME_TAGS_SQL}),
tl AS (SELECT DISTINCT gid, lang FROM lt),
fb AS (SELECT gid, arg_min(lang, {{'o': {_LANG_CASE}, 'l': lang}}) AS fb_lang FROM tl GROUP BY gid),
pairs AS (SELECT DISTINCT gid, lang FROM m),
res AS (SELECT p.gid, p.lang, CASE WHEN tl.gid IS NOT NULL THEN p.lang ELSE fb.fb_lang END AS tag_lang
        FROM pairs p LEFT JOIN tl ON tl.gid = p.gid AND tl.lang = p.lang LEFT JOIN fb ON fb.gid = p.gid),
pt AS (SELECT res.gid, res.lang, coalesce(lt.tag, '20000') AS tag FROM res
       LEFT JOIN lt ON lt.gid = res.gid AND lt.lang = res.tag_lang),
gpt AS (SELECT m.uid, m.gid, m.lang, m.rate, pt.tag FROM m JOIN pt ON pt.gid = m.gid AND pt.lang = m.lang)
"""

# Tags of each merged rating.
GAME_PLAY_TAGS_SQL = f"WITH {_PLAY_TAGS} SELECT * FROM gpt"

# Played games whose only tag is the default one, with rating rows and players.
UNTAGGED_PLAYED_GAMES_SQL = f"""WITH {_PLAY_TAGS}
SELECT gid, count(*) AS ratings, count(DISTINCT uid) AS players FROM gpt WHERE tag = '20000' GROUP BY gid
"""

_SCORES = f"""{_PLAY_TAGS},
sc0 AS (SELECT uid, tag, count(*) AS times, sum(CAST(round(rate * 1000) AS BIGINT)) AS sx FROM gpt GROUP BY uid, tag),
sc AS (SELECT uid, tag, times,
              (sx // times + CASE WHEN 2 * (sx % times) > times OR (2 * (sx % times) = times AND (sx // times) % 2 = 1)
                                  THEN 1 ELSE 0 END) / 1000.0 AS score FROM sc0)
"""

# Mean rating per user and tag.
USER_TAG_SCORES_SQL = f"WITH {_SCORES} SELECT * FROM sc"

# Five most played tags per user.
USER_TOP_TAGS_SQL = f"""WITH {_PLAY_TAGS},
t AS (SELECT uid, tag, count(*) AS times FROM gpt GROUP BY uid, tag)
SELECT uid, tag, times, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY times DESC, tag) AS INT) AS rank FROM t) WHERE rank <= 5
"""

# Plays per tag and game.
TAG_GAME_PLAYS_SQL = f"WITH {_PLAY_TAGS} SELECT tag, gid, count(*) AS plays FROM gpt GROUP BY tag, gid"

# Mini games per tag, top 30 percent but at least 35.
TAG_RANKING_SQL = f"""WITH {_PLAY_TAGS},
c AS (SELECT tag, gid, count(*) AS plays FROM gpt WHERE gid IN (SELECT gid FROM game_catalogue WHERE gt = 'm')
      GROUP BY tag, gid),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY plays DESC, gid) AS rn,
             count(*) OVER (PARTITION BY tag) AS n FROM c)
SELECT tag, gid, plays, CAST(rn AS INT) AS rank FROM r WHERE rn <= greatest(ceil(n * 3 / 10.0), least(n, 35))
"""

# The same ranking by distinct users.
TAG_RANKING_DISTINCT_USERS_SQL = f"""WITH {_PLAY_TAGS},
c AS (SELECT tag, gid, count(DISTINCT uid) AS users FROM gpt
      WHERE gid IN (SELECT gid FROM game_catalogue WHERE gt = 'm') GROUP BY tag, gid),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY users DESC, gid) AS rn,
             count(*) OVER (PARTITION BY tag) AS n FROM c)
SELECT tag, gid, users, CAST(rn AS INT) AS rank FROM r WHERE rn <= greatest(ceil(n * 3 / 10.0), least(n, 35))
"""

_TAG_SIMS = f"""{_SCORES},
p AS (SELECT uid, tag AS gid, CAST(round(score * 1000) AS BIGINT) AS x FROM sc),
st AS (SELECT gid, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM p GROUP BY gid),
pr AS (SELECT a.gid AS item_a, b.gid AS item_b, count(*) AS c, sum(a.x * b.x) AS d, sum(a.x) AS sa_c, sum(b.x) AS sb_c
       FROM p a JOIN p b ON a.uid = b.uid AND a.gid < b.gid GROUP BY a.gid, b.gid),
ps AS (SELECT pr.*, sa.n AS n_a, sa.s AS s_a, sa.q AS q_a, sb.n AS n_b, sb.s AS s_b, sb.q AS q_b
       FROM pr JOIN st sa ON sa.gid = pr.item_a JOIN st sb ON sb.gid = pr.item_b),
pe AS (SELECT * FROM (SELECT item_a, item_b,
  CASE WHEN n_a::HUGEINT * q_a - s_a::HUGEINT * s_a > 0 AND n_b::HUGEINT * q_b - s_b::HUGEINT * s_b > 0 THEN
    (n_a::HUGEINT * n_b * d - n_a::HUGEINT * s_b * sa_c - n_b::HUGEINT * s_a * sb_c + c::HUGEINT * s_a * s_b)::DOUBLE
    / (sqrt(n_a::DOUBLE * n_b) * sqrt((n_a::HUGEINT * q_a - s_a::HUGEINT * s_a)::DOUBLE)
       * sqrt((n_b::HUGEINT * q_b - s_b::HUGEINT * s_b)::DOUBLE)) END AS sim FROM ps) WHERE sim IS NOT NULL),
sims AS (SELECT item_a AS item, item_b AS other, sim FROM pe UNION ALL SELECT item_b, item_a, sim FROM pe),
stg AS (SELECT tag, "similar", sim, rank FROM (
  SELECT item AS tag, other AS "similar", round_even(sim, 3) AS sim,
         CAST(row_number() OVER (PARTITION BY item ORDER BY round_even(sim, 3) DESC, other) AS INT) AS rank
  FROM sims WHERE round_even(sim, 3) > 0.10) WHERE rank <= 5)
"""

# Five most similar tags per tag.
SIMILAR_TAGS_SQL = f"WITH {_TAG_SIMS} SELECT * FROM stg"

_TAG_CF = f"""{_TAG_SIMS},
kept AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY uid ORDER BY x DESC) AS rk FROM p) WHERE rk <= 10),
pred AS (
  SELECT k.uid, s.other AS tag,
         (CAST(CAST(sum(CAST(round(s.sim * 1125899906842624) AS HUGEINT) * k.x) AS VARCHAR) AS DOUBLE) / 1125899906842624 / 1000)
         / (CAST(CAST(sum(abs(CAST(round(s.sim * 1125899906842624) AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 1125899906842624) AS score
  FROM kept k JOIN sims s ON s.item = k.gid
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.uid = k.uid AND q.gid = s.other)
  GROUP BY k.uid, s.other HAVING count(*) >= 2 AND sum(abs(s.sim)) > 0),
tcf AS (SELECT uid, tag, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, tag) AS INT) AS rank FROM pred)
  WHERE rank <= 5)
"""

# Five best predicted new tags per user.
TAG_CF_RECOMMENDATIONS_SQL = f"WITH {_TAG_CF} SELECT * FROM tcf"

# Users per tag among tag recommendations scored above 1.
TAG_RECOMMENDATION_COUNTS_SQL = f"WITH {_TAG_CF} SELECT tag, count(*) AS users FROM tcf WHERE score > 1 GROUP BY tag"

# Played game-language tag sets grown by similar tags.
EXPANDED_TAGS_SQL = f"""WITH {_TAG_SIMS},
g AS (SELECT gid, lang, tag, true AS own FROM pt
      UNION ALL SELECT pt.gid, pt.lang, stg."similar", false FROM pt JOIN stg ON stg.tag = pt.tag)
SELECT gid, lang, tag, bool_or(own) AS own FROM g GROUP BY gid, lang, tag
"""

# Wide catalogue view: type and language -> ordered tag list.
GAME_TAGS_WIDE_SQL = f"""WITH lt AS ({LOAD_GAME_TAGS_SQL}),
g AS (SELECT gid, CASE WHEN bool_or(gt = 'm') THEN 'm' ELSE 'w' END AS gt FROM game_catalogue GROUP BY gid),
pl AS (SELECT gid, lang, list(tag ORDER BY pos) AS tags FROM lt GROUP BY gid, lang),
mp AS (SELECT gid, map_from_entries(list({{'k': lang, 'v': tags}})) AS tags FROM pl GROUP BY gid)
SELECT g.gid, g.gt, coalesce(mp.tags, MAP {{}}) AS tags FROM g LEFT JOIN mp ON mp.gid = g.gid
"""

# Tags of similar games, by the share of similarity that carries them.
SUGGESTED_GAME_TAGS_SQL = f"""WITH {SIMS_CTES},
own AS (SELECT DISTINCT gid, tag FROM ({LOAD_GAME_TAGS_SQL})),
n AS (SELECT item, other, CAST(round(round_even(sim, 3) * 1000) AS BIGINT) AS s FROM sims
      WHERE round_even(sim, 3) > 0.10 AND other IN (SELECT gid FROM own)),
t AS (SELECT item, sum(s) AS total FROM n GROUP BY item),
w AS (SELECT item, tag, sum(s) AS s FROM n JOIN own ON own.gid = n.other GROUP BY item, tag),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item ORDER BY s DESC, tag) AS INT) AS rank FROM w)
SELECT item AS gid, tag, CAST(s AS DOUBLE) / CAST(total AS DOUBLE) AS weight, rank,
       CASE WHEN item IN (SELECT gid FROM own) THEN (item, tag) IN (SELECT (gid, tag) FROM own) END AS known
FROM r JOIN t USING (item) WHERE rank <= 5
"""
