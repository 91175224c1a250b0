"""Bringing stored results up to date instead of computing them anew: ratings for which
actions arrived late, and the pair sums behind all similarities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_RUN_DATE, Params, as_date
from ..functions.columns import action_lang, day_start_micros, utc_day
from ..operators.expand import fan_out_join
from ..operators.ratings import rate_actions
from ..operators.similarity import pair_sums
from ..session import checkpoint_root, scratch_path
from ..sources.actions import valid_actions
from ..sources.tables import read_table
from .cf import PAIR_STATS_CTES
from .ratings import DAILY_KEYS, DAILY_RATINGS_SQL, cf_prefs, daily_table, write_daily_ratings

# The rating run for a day takes place at this time after the day began: 17:50 on the next day.
RUN_AFTER = dt.timedelta(days=1, hours=17, minutes=50)
SUMS = ("c", "d", "sa_c", "sb_c")


def late_rating_corrections(spark: SparkSession, folder: str, root: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Ratings that change when actions arrive after the run of their day: the rate given
    first (null if none), the rate from all actions, and how many came late. The first
    ratings are written to ``root``/daily_ratings and corrected there; days without a
    correction are not written again."""
    root = root or scratch_path(spark, "late-ratings")
    rows = valid_actions(read_table(spark, folder, "user_actions")).withColumn("day", utc_day("ts"))
    run = day_start_micros("day") + F.lit(RUN_AFTER // dt.timedelta(microseconds=1))
    rows = rows.select("event_id", "action", "ts", "day", "uid", action_lang().alias("lang"), "gid", (F.unix_micros("ingest_ts") > run).alias("late"))
    rows.write.mode("overwrite").parquet(f"{root}/actions")
    actions = spark.read.parquet(f"{root}/actions")
    first = rate_actions(actions.filter(~F.col("late")), params)
    write_daily_ratings(first, f"{root}/daily_ratings")
    # Only groups with a late action can change.
    late = actions.filter("late").groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("late_actions"))
    whole = rate_actions(actions.join(late.select(*DAILY_KEYS), list(DAILY_KEYS), "left_semi"), params)
    old = daily_table(spark, f"{root}/daily_ratings").withColumnRenamed("rate", "old_rate")
    changed = whole.join(old, list(DAILY_KEYS), "left").filter("old_rate is null or old_rate <> rate").join(late, list(DAILY_KEYS))
    changed.select(*DAILY_KEYS, "old_rate", "rate", "late_actions").write.mode("overwrite").parquet(f"{root}/corrections")
    corrections = spark.read.parquet(f"{root}/corrections")
    apply_corrections(corrections, f"{root}/daily_ratings")
    return corrections


def apply_corrections(corrections: DataFrame, target: str) -> None:
    """Put the corrected rates into the day partitions of ``target`` that have any. Applying
    them again changes nothing."""
    table = daily_table(corrections.sparkSession, target)
    days = corrections.select("day").distinct()
    new = corrections.select(*DAILY_KEYS, F.col("rate").alias("new_rate"))
    rows = table.join(days, "day", "left_semi").join(new, list(DAILY_KEYS), "full").select(
        *DAILY_KEYS, F.coalesce("new_rate", "rate").alias("rate"))
    # The partitions are read before they are replaced.
    write_daily_ratings(rows.checkpoint(), target)


def pair_sums_daily_update(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE, root: str | None = None,
                           params: Params = DEFAULT) -> DataFrame:
    """The pair sums that differ from the day before, with the former number of co-raters.

    Only pairs with a changed preference are formed, once, with their values of both days;
    the difference is added to the stored sums. Yesterday's sums are in ``root``/<day before>
    (made there if missing), today's are saved beside them.
    """
    root, day = root or scratch_path(spark, "pair-sums"), as_date(run_date)
    before = day - dt.timedelta(days=1)
    old, new = cf_prefs(spark, folder, before, params), cf_prefs(spark, folder, day, params)
    stored = f"{root}/{before:%Y%m%d}"
    # An existing table is kept.
    pair_sums(old).write.mode("ignore").parquet(stored)
    change = pair_sum_changes(old, new)
    both = spark.read.parquet(stored).join(change, ["item_a", "item_b"], "full")
    after = [(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in SUMS]
    updated = scratch_path(spark, "updated-pair-sums")
    both.select("item_a", "item_b", *after, F.coalesce("c", F.lit(0)).alias("old_c"), F.col("_c").isNotNull().alias("changed")).write.parquet(updated)
    sums = spark.read.parquet(updated)
    sums.filter("c > 0").select("item_a", "item_b", *SUMS).write.mode("overwrite").parquet(f"{root}/{day:%Y%m%d}")
    return sums.filter("changed").drop("changed")


def pair_sum_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(item_a, item_b, _c, _d, _sa_c, _sb_c): what the sums of ``new`` prefs (uid, gid, x) have
    more than those of ``old`` ones, for the pairs where any differs. A pref is missing on a
    day where its value is null."""
    prefs = (new.select("uid", "gid", F.col("x").alias("now")).join(old.select("uid", "gid", F.col("x").alias("then")), ["uid", "gid"], "full")
             .withColumn("moved", ~F.col("now").eqNullSafe(F.col("then"))))
    checkpoint_root(prefs.sparkSession)
    prefs = prefs.checkpoint()
    moved = prefs.filter("moved").select("uid", F.struct("gid", "now", "then").alias("p"), F.col("gid").alias("_item"))
    others = prefs.select("uid", F.struct("gid", "now", "then").alias("o"), F.col("moved").alias("_both"))
    # Where both prefs moved, the pair is met from either side and counts once.
    met = fan_out_join(moved, others, "uid", "_item").filter("p.gid < o.gid or (p.gid > o.gid and not _both)")
    first = F.col("p.gid") < F.col("o.gid")
    pairs = met.select(F.when(first, F.col("p")).otherwise(F.col("o")).alias("a"), F.when(first, F.col("o")).otherwise(F.col("p")).alias("b"))

    def terms(when: str) -> list:
        a, b = F.col(f"a.{when}"), F.col(f"b.{when}")
        return [F.when(a.isNotNull() & b.isNotNull(), value).otherwise(F.lit(0)) for value in (F.lit(1), a * b, a, b)]
    return (pairs.groupBy(F.col("a.gid").alias("item_a"), F.col("b.gid").alias("item_b"))
            .agg(*[F.sum(now - then).alias(f"_{c}") for c, now, then in zip(SUMS, terms("now"), terms("then"))])
            .filter(" or ".join(f"_{c} <> 0" for c in SUMS)))


# Ratings from the actions that had arrived at the run of their day, against those from all.
LATE_RATING_CORRECTIONS_SQL = f"""
WITH seen AS (SELECT * FROM user_actions WHERE ingest_ts <= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL '1 day 17 hours 50 minutes'),
old AS ({DAILY_RATINGS_SQL.replace("FROM user_actions", "FROM seen")}),
new AS ({DAILY_RATINGS_SQL}),
late AS (SELECT CAST(ts AS DATE) AS day, uid, coalesce(substr(coalesce(l, cl), 1, 2), '') AS lang, gid, count(DISTINCT event_id) AS late_actions
         FROM user_actions WHERE action IN ('hb', 'up', 'do') AND event_id NOT IN (SELECT event_id FROM seen) GROUP BY ALL)
SELECT new.day, new.uid, new.lang, new.gid, old.rate AS old_rate, new.rate, late_actions
FROM new LEFT JOIN old USING (day, uid, lang, gid) JOIN late USING (day, uid, lang, gid)
WHERE old.rate IS NULL OR old.rate <> new.rate
"""

# Pair sums that differ between two run dates.
PAIR_SUMS_DAILY_UPDATE_SQL = f"""
WITH new AS (WITH {PAIR_STATS_CTES} SELECT * FROM pr),
old AS (WITH {PAIR_STATS_CTES.replace("2026-12-01", "2026-11-30")} SELECT * FROM pr)
SELECT item_a, item_b, coalesce(new.c, 0) AS c, coalesce(new.d, 0) AS d, coalesce(new.sa_c, 0) AS sa_c, coalesce(new.sb_c, 0) AS sb_c,
       coalesce(old.c, 0) AS old_c
FROM new FULL JOIN old USING (item_a, item_b)
WHERE new.c IS DISTINCT FROM old.c OR new.d IS DISTINCT FROM old.d OR new.sa_c IS DISTINCT FROM old.sa_c OR new.sb_c IS DISTINCT FROM old.sb_c
"""
