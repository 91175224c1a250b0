"""Collaborative filtering jobs: preferences -> pair sums -> similarities ->
predictions -> per-user lists, and the similar-games list.

Preferences are milli-ratings (exact integers); every similarity is an
expression over exact integer sums of one pair join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_RUN_DATE, Params
from ..functions.columns import id_index, r3
from ..operators import similarity as sim
from ..operators.expand import self_pairs
from ..operators.indexing import dense_index
from ..operators.lists import to_json_lists
from ..operators.predict import predict, prune_prefs
from ..operators.topn import top_n
from ..session import scratch_path
from ..sources.catalogue import mini_games
from ..sources.published import list_elements
from ..sources.tables import read_table
from .ratings import MERGED_RATINGS_SQL, PREFS_SQL, cf_prefs, merged_ratings


# ---------------------------------------------------------------- building blocks

def pair_stats_of(prefs: DataFrame) -> DataFrame:
    """Pair sums of all prefs."""
    return sim.pair_stats(prefs)


def pearson_of(prefs: DataFrame) -> DataFrame:
    return sim.similarity(pair_stats_of(prefs), "pearson")


def candidate_games(spark: SparkSession, folder: str, prefs: DataFrame, minis: DataFrame | None = None) -> DataFrame:
    """Mini games with at least one rating: the allowed targets of predictions. ``minis``
    replaces those of the catalogue."""
    if minis is None:
        minis = mini_games(read_table(spark, folder, "game_catalogue"))
    return minis.join(prefs.select("gid").distinct(), "gid", "left_semi")


def predicted(spark: SparkSession, folder: str, prefs: DataFrame, sims: DataFrame,
              params: Params = DEFAULT, minis: DataFrame | None = None, **best) -> DataFrame:
    """Predictions of all candidate games, or with ``best`` (see :func:`predict`) of each user's best."""
    kept = prune_prefs(prefs, params.max_prefs_per_user)
    return predict(kept, sims, prefs, candidate_games(spark, folder, prefs, minis), params.min_points, **best)


def top_recommendations(pred: DataFrame, n: int) -> DataFrame:
    return top_n(pred, "uid", [F.col("score").desc(), F.col("gid")], n, "rank")


def similar_list(pearson: DataFrame, minis: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(gid, target, sim) kept for the similar-games list: rounded sim above the
    threshold, mini targets, the best ``similar_items`` per source."""
    # Rounding is slow and moves a similarity by 0.0005 at most, so far smaller ones are left out before it.
    near = sim.mirror(pearson).filter(F.col("sim") > F.lit(params.similar_threshold - 0.001))
    both = near.select(F.col("item").alias("gid"), F.col("other").alias("target"), r3("sim").alias("sim"))
    both = both.filter(F.col("sim") > F.lit(params.similar_threshold))
    both = both.join(minis.select(F.col("gid").alias("target")), "target", "left_semi")
    return top_n(both, "gid", [F.col("sim").desc(), F.col("target")], params.similar_items, "rank")


# ---------------------------------------------------------------- queries

def dense_id_dictionary(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                        params: Params = DEFAULT, root: str | None = None) -> DataFrame:
    """Dense 1-based ids of users and games in ascending id order, with rows per id. The
    dictionaries and their sizes are saved under ``root`` (a new folder by default)."""
    merged = merged_ratings(spark, folder, run_date, params)
    parts = []
    for kind, c in (("user", "uid"), ("game", "gid")):
        counts = merged.groupBy(F.col(c).alias("id")).agg(F.count(F.lit(1)).alias("n_ratings"))
        numbered = dense_index(counts, "id", "idx")
        parts.append(numbered.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int").alias("idx"),
                                     "n_ratings"))
    root = root or scratch_path(spark, "dictionaries")
    parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")
    ids.groupBy("kind").agg(F.count(F.lit(1)).alias("size")).write.mode("overwrite").parquet(f"{root}/sizes")
    return ids


def cf_preferences(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Preference matrix with dense integer ids."""
    prefs = cf_prefs(spark, folder, run_date, params)
    ids = dense_id_dictionary(spark, folder, run_date, params)
    users = ids.filter(F.col("kind") == "user").select(F.col("id").alias("uid"), F.col("idx").alias("user_idx"))
    games = ids.filter(F.col("kind") == "game").select(F.col("id").alias("gid"), F.col("idx").alias("game_idx"))
    return prefs.join(users, "uid").join(games, "gid").select("uid", "gid", "user_idx", "game_idx", "x")


def heavy_user_sampling(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT,
                        k: int = 1000) -> DataFrame:
    """At most ``k`` prefs per user, chosen repeatably from the seed."""
    prefs = cf_prefs(spark, folder, run_date, params)
    return sim.cap_user_prefs(prefs, k, params.seed).select("uid", "gid", "x")


def similarity_min_prefs(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT,
                         minima=(1, 2, 3, 5, 10)) -> DataFrame:
    """What leaving users with fewer than a minimum of prefs out of the similarity phase
    costs: users, prefs, games and co-rated pairs that stay, per minimum.

    Pairs are joined once. The largest number of prefs among a pair's co-raters is the
    highest minimum that keeps it; a game is kept alike.
    """
    prefs = cf_prefs(spark, folder, run_date, params)
    sizes = prefs.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    sized = prefs.select("uid", "gid").join(sizes, "uid")
    games = sized.groupBy("gid").agg(F.max("n").alias("n"))
    pairs = (self_pairs(sized, "uid", "gid", "n").groupBy("item_a", "item_b").agg(F.max("va").alias("n")))

    def kept(rows: DataFrame, name: str, amount=F.lit(1)) -> DataFrame:
        """One row: how much of ``rows`` each minimum keeps."""
        return rows.agg(*[F.coalesce(F.sum(F.when(F.col("n") >= m, amount)), F.lit(0)).alias(f"{name}_{m}") for m in minima])
    row = {}
    for counts in (kept(sizes, "users"), kept(sizes, "prefs", F.col("n")), kept(games, "games"), kept(pairs, "pairs")):
        row |= counts.first().asDict()
    everybody = sizes.count()
    return spark.createDataFrame(
        [(m, row[f"users_{m}"], everybody - row[f"users_{m}"], row[f"prefs_{m}"], row[f"games_{m}"], row[f"pairs_{m}"]) for m in minima],
        "min_prefs int, users bigint, left_out bigint, prefs bigint, games bigint, pairs bigint")


def split_by_min_prefs(prefs: DataFrame, minimum: int, root: str) -> tuple[DataFrame, DataFrame]:
    """The prefs of users with at least ``minimum`` of them, and the users left out (uid, n),
    both saved under ``root``."""
    sizes = prefs.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    prefs.join(sizes.filter(F.col("n") >= minimum).select("uid"), "uid").write.mode("overwrite").parquet(f"{root}/prefs")
    sizes.filter(F.col("n") < minimum).write.mode("overwrite").parquet(f"{root}/left_out")
    return tuple(prefs.sparkSession.read.parquet(f"{root}/{name}") for name in ("prefs", "left_out"))


def item_pair_stats(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Exact item and co-rated pair sums, one row per pair a < b."""
    return sim.pair_stats(cf_prefs(spark, folder, run_date, params))


def _similarity_query(name: str):
    def query(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
        prefs = cf_prefs(spark, folder, run_date, params)
        n_users = sim.count_users(prefs) if name == "loglikelihood" else None
        return sim.similarity(sim.pair_stats(prefs), name, n_users)
    query.__name__ = f"item_similarity_{name}"
    query.__doc__ = f"Item-item {name} similarity, one row per co-rated pair a < b."
    return query


item_similarity_pearson = _similarity_query("pearson")
item_similarity_cosine = _similarity_query("cosine")
item_cooccurrence = _similarity_query("cooccurrence")
item_similarity_tanimoto = _similarity_query("tanimoto")
item_similarity_city_block = _similarity_query("city_block")
item_similarity_euclidean = _similarity_query("euclidean")
item_similarity_loglikelihood = _similarity_query("loglikelihood")


def item_similarity_all_measures(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                                 params: Params = DEFAULT) -> DataFrame:
    """All seven measures per pair from one pass over the pair sums."""
    prefs = cf_prefs(spark, folder, run_date, params)
    n_users = sim.count_users(prefs)
    stats = sim.pair_stats(prefs)
    return stats.select("item_a", "item_b", *[sim.measure(m, n_users).alias(m) for m in sim.MEASURES])


def top_similar_items(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """The ``max_similar_per_item`` most similar neighbours of each game."""
    pearson = pearson_of(cf_prefs(spark, folder, run_date, params))
    both = sim.mirror(pearson).select("item", F.col("other").alias("neighbour"), "sim")
    return top_n(both, "item", [F.col("sim").desc(), F.col("neighbour")], params.max_similar_per_item, "rank")


def similar_games_list(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Per game its most similar mini games above the threshold, as a JSON list."""
    prefs = cf_prefs(spark, folder, run_date, params)
    kept = similar_list(pearson_of(prefs), mini_games(read_table(spark, folder, "game_catalogue")), params)
    return to_json_lists(kept, "gid", "target", "sim", "rank")


def pruned_user_prefs(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Each user's strongest prefs, ties at the cut kept."""
    return prune_prefs(cf_prefs(spark, folder, run_date, params), params.max_prefs_per_user).select(
        "uid", "gid", "x", F.col("rank").cast("int").alias("rank"))


def cf_predicted_ratings(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Predicted rating of each unrated candidate game per user."""
    prefs = cf_prefs(spark, folder, run_date, params)
    return predicted(spark, folder, prefs, sim.mirror(pearson_of(prefs)), params)


def cf_boolean_scores(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Boolean-data scores: summed Tanimoto similarity to the user's games."""
    prefs = cf_prefs(spark, folder, run_date, params).withColumn("x", F.lit(1).cast("bigint"))
    sims = sim.mirror(sim.similarity(pair_stats_of(prefs), "tanimoto"))
    return predict(prefs, sims, prefs, candidate_games(spark, folder, prefs), params.min_points, boolean=True)


def cf_user_recommendations(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                            params: Params = DEFAULT) -> DataFrame:
    """Daily CF list per user: the best predicted mini games as a JSON list."""
    prefs = cf_prefs(spark, folder, run_date, params)
    pred = predicted(spark, folder, prefs, sim.mirror(pearson_of(prefs)), params, n=params.cf_recommendations)
    return to_json_lists(top_recommendations(pred, params.cf_recommendations), "uid", "gid", r3("score"), "rank")


def cf_recommendations_min_points_one(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT) -> DataFrame:
    """Predictions that one pref may support beside those that need two: a game's place in
    each order, null beyond the length of a list."""
    prefs = cf_prefs(spark, folder, run_date, params)
    pred = predicted(spark, folder, prefs, sim.mirror(pearson_of(prefs)), params.with_(min_points=1),
                     n=params.cf_recommendations, also=params.min_points, digits=6)
    order = Window.partitionBy("uid").orderBy(F.col("score").desc(), "gid")
    enough = F.col("points") >= params.min_points
    ranked = pred.withColumn("one", F.row_number().over(order)).withColumn("two", F.when(enough, F.count_if(enough).over(
        order.rowsBetween(Window.unboundedPreceding, 0))))
    ranks = [F.when(F.col(c) <= params.cf_recommendations, F.col(c)).cast("int").alias(f"rank_{c}") for c in ("one", "two")]
    return ranked.select("uid", "gid", "score", "points", *ranks).filter("rank_one is not null or rank_two is not null")


def recommendation_reasons(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, params: Params = DEFAULT,
                           reasons: int = 3) -> DataFrame:
    """Why a game is recommended: the games the user rated that add most to its score.

    Only listed games are traced back, so the join has at most (recommendations per user) x
    (kept prefs) rows a user, each looked up in the similarities by both games.
    """
    prefs = cf_prefs(spark, folder, run_date, params)
    sims = sim.mirror(pearson_of(prefs)).checkpoint()
    listed = top_recommendations(predicted(spark, folder, prefs, sims, params, n=params.cf_recommendations), params.cf_recommendations)
    return reasons_of(listed, prune_prefs(prefs, params.max_prefs_per_user), sims, reasons)


def reasons_of(listed: DataFrame, kept: DataFrame, sims: DataFrame, n: int) -> DataFrame:
    """(uid, gid, because, weight, rank) for the ``listed`` (uid, gid): the ``n`` kept prefs
    (uid, gid, x) of the largest positive weight s * r / sum(|s|). All weights of a game add
    up to its predicted score."""
    votes = (listed.select("uid", "gid").join(kept.select("uid", F.col("gid").alias("because"), "x"), "uid")
             .join(sims.select(F.col("item").alias("because"), F.col("other").alias("gid"), "sim"), ["because", "gid"]))
    total = F.sum(F.abs("sim")).over(Window.partitionBy("uid", "gid"))
    weight = F.bround(F.col("sim") * F.col("x") / F.lit(1000.0) / F.nullif(total, F.lit(0.0)), 6)
    positive = votes.withColumn("weight", weight).filter("weight > 0")
    top = top_n(positive, ["uid", "gid"], [F.col("weight").desc(), F.col("because")], n, "rank")
    return top.select("uid", "gid", "because", "weight", F.col("rank").cast("int").alias("rank"))


def cf_recommendations_restricted(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE,
                                  params: Params = DEFAULT) -> DataFrame:
    """CF recommendations for a user list and a candidate list, minus explicit
    (user, game) exclusions; the users are the owners of published CF lists, the
    candidates the mini games, the exclusions the games of published tag lists."""
    lists = read_table(spark, folder, "published_lists")
    users = lists.filter(F.col("kind") == "user_cf").select(F.col("id").alias("uid")).distinct()
    items = mini_games(read_table(spark, folder, "game_catalogue"))
    excluded = (list_elements(lists.filter(F.col("kind") == "user_tag"))
                .select(F.col("id").alias("uid"), "gid").distinct())
    prefs = cf_prefs(spark, folder, run_date, params)
    # Similarities need everybody's prefs; only the listed users and games are predicted for.
    kept = prune_prefs(prefs.join(users, "uid", "left_semi"), params.max_prefs_per_user)
    never = prefs.join(users, "uid", "left_semi").select("uid", "gid").union(excluded)
    pred = predict(kept, sim.mirror(pearson_of(prefs)), never, candidate_games(spark, folder, prefs, items), params.min_points,
                   n=params.cf_recommendations)
    top = top_recommendations(pred, params.cf_recommendations)
    return top.select("uid", "gid", "score", F.col("rank").cast("int").alias("rank"))


def hashed_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Non-negative 31-bit index of every distinct event id."""
    ids = read_table(spark, folder, "user_actions").select("event_id").distinct()
    return ids.select("event_id", id_index("event_id").alias("idx"))


# ---------------------------------------------------------------- reference SQL

PAIR_STATS_CTES = f"""
p AS ({PREFS_SQL}),
st AS (SELECT gid, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM p GROUP BY gid),
pr AS (SELECT a.gid AS item_a, b.gid AS item_b, count(*) AS c, sum(a.x * b.x) AS d,
              sum(a.x) AS sa_c, sum(b.x) AS sb_c
       FROM p a JOIN p b ON a.uid = b.uid AND a.gid < b.gid GROUP BY a.gid, b.gid),
ps AS (SELECT pr.*, sa.n AS n_a, sa.s AS s_a, sa.q AS q_a, sb.n AS n_b, sb.s AS s_b, sb.q AS q_b
       FROM pr JOIN st sa ON sa.gid = pr.item_a JOIN st sb ON sb.gid = pr.item_b),
nu AS (SELECT count(DISTINCT uid) AS nn FROM p)
"""

_PEARSON_EXPR = """
CASE WHEN n_a::HUGEINT * q_a - s_a::HUGEINT * s_a > 0 AND n_b::HUGEINT * q_b - s_b::HUGEINT * s_b > 0 THEN
  (n_a::HUGEINT * n_b * d - n_a::HUGEINT * s_b * sa_c - n_b::HUGEINT * s_a * sb_c + c::HUGEINT * s_a * s_b)::DOUBLE
  / (sqrt(n_a::DOUBLE * n_b) * sqrt((n_a::HUGEINT * q_a - s_a::HUGEINT * s_a)::DOUBLE)
     * sqrt((n_b::HUGEINT * q_b - s_b::HUGEINT * s_b)::DOUBLE)) END
"""


def _cell_sql(k: str, row: str, col: str) -> str:
    return f"(CASE WHEN ({k}) > 0 THEN ({k})::DOUBLE * ln(({k})::DOUBLE * nn / (({row})::DOUBLE * ({col}))) ELSE 0 END)"


_LLR_EXPR = ("1 - 1 / (1 + 2 * (" + " + ".join([
    _cell_sql("c", "n_a", "n_b"), _cell_sql("n_a - c", "n_a", "nn - n_b"),
    _cell_sql("n_b - c", "nn - n_a", "n_b"), _cell_sql("nn - n_a - n_b + c", "nn - n_a", "nn - n_b")]) + "))")

_MEASURE_SQL = {
    "pearson": _PEARSON_EXPR,
    "cosine": "d::DOUBLE / (sqrt(q_a::DOUBLE) * sqrt(q_b::DOUBLE))",
    "cooccurrence": "c::DOUBLE",
    "tanimoto": "c::DOUBLE / (n_a + n_b - c)",
    "city_block": "1.0 / (1 + n_a + n_b - 2 * c)",
    "euclidean": "1.0 / (1 + sqrt(greatest((q_a - 2 * d + q_b)::DOUBLE / 1e6, 0.0)))",
    "loglikelihood": _LLR_EXPR,
}

# Exact pair sums of all co-rated item pairs.
ITEM_PAIR_STATS_SQL = f"WITH {PAIR_STATS_CTES} SELECT * FROM ps"


def _sim_sql(name: str) -> str:
    where = " WHERE sim IS NOT NULL" if name == "pearson" else ""
    return (f"WITH {PAIR_STATS_CTES} SELECT * FROM (SELECT item_a, item_b, {_MEASURE_SQL[name]} AS sim "
            f"FROM ps, nu){where}")


ITEM_SIMILARITY_PEARSON_SQL = _sim_sql("pearson")
ITEM_SIMILARITY_COSINE_SQL = _sim_sql("cosine")
ITEM_COOCCURRENCE_SQL = _sim_sql("cooccurrence")
ITEM_SIMILARITY_TANIMOTO_SQL = _sim_sql("tanimoto")
ITEM_SIMILARITY_CITY_BLOCK_SQL = _sim_sql("city_block")
ITEM_SIMILARITY_EUCLIDEAN_SQL = _sim_sql("euclidean")
ITEM_SIMILARITY_LOGLIKELIHOOD_SQL = _sim_sql("loglikelihood")

# All seven measures side by side.
ITEM_SIMILARITY_ALL_MEASURES_SQL = (f"WITH {PAIR_STATS_CTES} SELECT item_a, item_b, "
                                    + ", ".join(f"{e} AS {m}" for m, e in _MEASURE_SQL.items())
                                    + " FROM ps, nu")

SIMS_CTES = f"""{PAIR_STATS_CTES},
pe AS (SELECT * FROM (SELECT item_a, item_b, {_PEARSON_EXPR} AS sim FROM ps) WHERE sim IS NOT NULL),
sims AS (SELECT item_a AS item, item_b AS other, sim FROM pe UNION ALL SELECT item_b, item_a, sim FROM pe),
minis AS (SELECT DISTINCT gid FROM game_catalogue WHERE gt = 'm'),
cand AS (SELECT gid FROM minis WHERE gid IN (SELECT gid FROM p)),
kept AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY uid ORDER BY x DESC) AS rk FROM p) WHERE rk <= 10),
pred AS (
  SELECT k.uid, s.other AS gid,
         (CAST(CAST(sum(CAST(round(s.sim * 1125899906842624) AS HUGEINT) * k.x) AS VARCHAR) AS DOUBLE) / 1125899906842624 / 1000)
         / (CAST(CAST(sum(abs(CAST(round(s.sim * 1125899906842624) AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 1125899906842624) AS score,
         count(*) AS points
  FROM kept k JOIN sims s ON s.item = k.gid
  WHERE s.other IN (SELECT gid FROM cand)
    AND NOT EXISTS (SELECT 1 FROM p q WHERE q.uid = k.uid AND q.gid = s.other)
  GROUP BY k.uid, s.other HAVING count(*) >= 2 AND sum(abs(s.sim)) > 0)
"""

# The 100 nearest neighbours of each item by Pearson similarity.
TOP_SIMILAR_ITEMS_SQL = f"""WITH {SIMS_CTES}
SELECT item, neighbour, sim, rank FROM (
  SELECT item, other AS neighbour, sim,
         CAST(row_number() OVER (PARTITION BY item ORDER BY sim DESC, other) AS INT) AS rank FROM sims)
WHERE rank <= 100
"""

# Similar-games JSON list per game.
SIMILAR_GAMES_LIST_SQL = f"""WITH {SIMS_CTES},
r AS (SELECT item AS gid, other AS target, round_even(sim, 3) AS sim FROM sims),
k AS (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY sim DESC, target) AS rn
      FROM r WHERE sim > 0.10 AND target IN (SELECT gid FROM minis))
SELECT gid, to_json(list(map([target], [sim]) ORDER BY rn))::VARCHAR AS recs, CAST(count(*) AS INT) AS n
FROM k WHERE rn <= 35 GROUP BY gid
"""

# Each user's top prefs, ties at rank 10 kept.
PRUNED_USER_PREFS_SQL = f"""WITH p AS ({PREFS_SQL})
SELECT uid, gid, x, CAST(rk AS INT) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY uid ORDER BY x DESC) AS rk FROM p) WHERE rk <= 10
"""

# Predicted ratings of unrated candidate games.
CF_PREDICTED_RATINGS_SQL = f"WITH {SIMS_CTES} SELECT uid, gid, score, points FROM pred"

# Boolean-data scores from Tanimoto similarities.
CF_BOOLEAN_SCORES_SQL = f"""WITH {PAIR_STATS_CTES},
ta AS (SELECT item_a, item_b, c::DOUBLE / (n_a + n_b - c) AS sim FROM ps),
sims AS (SELECT item_a AS item, item_b AS other, sim FROM ta UNION ALL SELECT item_b, item_a, sim FROM ta),
cand AS (SELECT DISTINCT gid FROM game_catalogue WHERE gt = 'm' AND gid IN (SELECT gid FROM p))
SELECT k.uid, s.other AS gid, CAST(CAST(sum(CAST(round(s.sim * 1125899906842624) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1125899906842624 AS score,
       count(*) AS points
FROM p k JOIN sims s ON s.item = k.gid
WHERE s.other IN (SELECT gid FROM cand) AND NOT EXISTS (SELECT 1 FROM p q WHERE q.uid = k.uid AND q.gid = s.other)
GROUP BY k.uid, s.other HAVING count(*) >= 2
"""

# Daily CF JSON list per user.
CF_USER_RECOMMENDATIONS_SQL = f"""WITH {SIMS_CTES},
t AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, gid) AS rn FROM pred)
SELECT uid, to_json(list(map([gid], [round_even(score, 3)]) ORDER BY rn))::VARCHAR AS recs, CAST(count(*) AS INT) AS n
FROM t WHERE rn <= 30 GROUP BY uid
"""

# Places among the predictions that one pref may support, and among those that need two.
CF_RECOMMENDATIONS_MIN_POINTS_ONE_SQL = f"""WITH {SIMS_CTES.replace("HAVING count(*) >= 2 AND", "HAVING")},
s AS (SELECT uid, gid, round_even(score, 6) AS score, points FROM pred),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, gid) AS one,
             CASE WHEN points >= 2 THEN row_number() OVER (PARTITION BY uid, points >= 2 ORDER BY score DESC, gid) END AS two FROM s)
SELECT uid, gid, score, points, CAST(CASE WHEN one <= 30 THEN one END AS INT) AS rank_one,
       CAST(CASE WHEN two <= 30 THEN two END AS INT) AS rank_two
FROM r WHERE one <= 30 OR two <= 30
"""

# What each minimum of prefs per user leaves of the similarity phase.
SIMILARITY_MIN_PREFS_SQL = f"""WITH p AS ({PREFS_SQL}), u AS (SELECT uid, count(*) AS n FROM p GROUP BY uid),
m AS (SELECT unnest([1, 2, 3, 5, 10]) AS min_prefs),
s AS (SELECT min_prefs, p.uid, gid FROM m, p JOIN u ON u.uid = p.uid WHERE n >= min_prefs),
c AS (SELECT min_prefs, count(DISTINCT uid) AS users, count(*) AS prefs, count(DISTINCT gid) AS games FROM s GROUP BY min_prefs),
g AS (SELECT a.min_prefs, count(DISTINCT (a.gid, b.gid)) AS pairs
      FROM s a JOIN s b ON a.min_prefs = b.min_prefs AND a.uid = b.uid AND a.gid < b.gid GROUP BY a.min_prefs)
SELECT CAST(min_prefs AS INT) AS min_prefs, coalesce(users, 0) AS users, (SELECT count(*) FROM u) - coalesce(users, 0) AS left_out,
       coalesce(prefs, 0) AS prefs, coalesce(games, 0) AS games, coalesce(pairs, 0) AS pairs
FROM m LEFT JOIN c USING (min_prefs) LEFT JOIN g USING (min_prefs)
"""

# The three rated games that speak most for each listed game.
RECOMMENDATION_REASONS_SQL = f"""WITH {SIMS_CTES},
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, gid) AS rn FROM pred) WHERE rn <= 30),
w AS (SELECT t.uid, t.gid, k.gid AS because,
             round_even(s.sim * k.x / 1000 / sum(abs(s.sim)) OVER (PARTITION BY t.uid, t.gid), 6) AS weight
      FROM t JOIN kept k ON k.uid = t.uid JOIN sims s ON s.item = k.gid AND s.other = t.gid)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid, gid ORDER BY weight DESC, because) AS INT) AS rank
  FROM w WHERE weight > 0)
WHERE rank <= 3
"""

# Dense ids of users and games.
DENSE_ID_DICTIONARY_SQL = f"""WITH m AS ({MERGED_RATINGS_SQL}),
c AS (SELECT 'user' AS kind, uid AS id, count(*) AS n_ratings FROM m GROUP BY uid
      UNION ALL SELECT 'game', gid, count(*) FROM m GROUP BY gid)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) AS INT) AS idx, n_ratings FROM c
"""

# Distinct event ids with their 31-bit index.
HASHED_ID_INDEX_SQL = """
SELECT DISTINCT event_id,
       CAST(xor(event_id, CAST(CAST(event_id AS UBIGINT) >> 32 AS BIGINT)) & 2147483647 AS INTEGER) AS idx
FROM user_actions
"""

# Preference matrix with dense ids.
CF_PREFERENCES_SQL = f"""WITH d AS ({DENSE_ID_DICTIONARY_SQL}), p AS ({PREFS_SQL})
SELECT p.uid, p.gid, u.idx AS user_idx, g.idx AS game_idx, p.x
FROM p JOIN d u ON u.kind = 'user' AND u.id = p.uid JOIN d g ON g.kind = 'game' AND g.id = p.gid
"""

# CF recommendations for owners of CF lists, mini games only, minus tag-list games.
CF_RECOMMENDATIONS_RESTRICTED_SQL = f"""WITH {SIMS_CTES},
users AS (SELECT DISTINCT id AS uid FROM published_lists WHERE kind = 'user_cf'),
tl AS (SELECT id, try_cast(recs AS JSON) AS js FROM published_lists WHERE kind = 'user_tag'),
ex AS (SELECT DISTINCT id AS uid, map_keys(e)[1] AS gid
       FROM (SELECT id, unnest(json_transform(js, '["MAP(VARCHAR, VARCHAR)"]')) AS e FROM tl
             WHERE js IS NOT NULL AND json_type(js) = 'ARRAY')),
f AS (SELECT * FROM pred WHERE uid IN (SELECT uid FROM users) AND gid IN (SELECT gid FROM minis)
      AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.uid = pred.uid AND ex.gid = pred.gid))
SELECT uid, gid, score, rank FROM (
  SELECT uid, gid, score, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, gid) AS INT) AS rank FROM f)
WHERE rank <= 30
"""
