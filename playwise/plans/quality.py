"""The daily check of all raw inputs: which rows the jobs accept, which they reject and why."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..config import VALID_ACTIONS
from ..operators.tags import usable_tags
from ..session import scratch_path
from ..sources.action_keys import decode_keys
from ..sources.published import accepted
from ..sources.rating_lines import line_problem, split_lines
from ..sources.tables import read_table

OK = "ok"


def _beyond_first(*keys: str):
    """True for all but one of the rows that are equal in ``keys``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 1


def judge_actions(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", F.when(_beyond_first("event_id"), "repeated").when(~F.col("action").isin(*VALID_ACTIONS), "unknown_action"))


def judge_lines(rows: DataFrame) -> DataFrame:
    return split_lines(rows).withColumn("reason", line_problem()).drop("fields", "width")


def judge_tags(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", F.when(_beyond_first(*rows.columns), "repeated").when(F.size(usable_tags()) == 0, "no_tag"))


def judge_lists(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", F.when(~accepted(), "malformed"))


def judge_keys(rows: DataFrame) -> DataFrame:
    return decode_keys(rows).withColumn("reason", F.when(F.col("uid").isNull(), "no_user"))


# Each source with the reasons its rows can be rejected for, the first that applies counts.
SOURCES: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "user_actions": (judge_actions, ("repeated", "unknown_action")),
    "rating_lines": (judge_lines, ("width", "rate")),
    "game_tags": (judge_tags, ("repeated", "no_tag")),
    "published_lists": (judge_lists, ("malformed",)),
    "action_keys": (judge_keys, ("no_user",)),
}


def quarantine(judged: DataFrame, reasons: tuple[str, ...], path: str) -> dict[str, int]:
    """Write the rejected rows of ``judged`` with their reason to ``path``. The same pass
    counts the rows of each reason, and those accepted."""
    seen = Observation()
    counted = judged.observe(seen, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons], F.count_if(F.col("reason").isNull()).alias(OK))
    counted.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
    return seen.get


def input_quality_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """(source, reason, rows, share) over every row of the five raw inputs. Rejected rows are
    set aside in one quarantine table per source under ``root`` (a new folder by default)."""
    root = root or scratch_path(spark, "quarantine")
    report = []
    for source, (judge, reasons) in SOURCES.items():
        counts = quarantine(judge(read_table(spark, folder, source)), reasons, f"{root}/{source}")
        total = sum(counts.values())
        report += [(source, reason, n, n / total) for reason, n in counts.items() if n]
    return spark.createDataFrame(report, "source string, reason string, rows bigint, share double")


_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# Rows of every raw input by the first reason to reject them.
INPUT_QUALITY_REPORT_SQL = rf"""
WITH a AS (SELECT CASE WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'repeated'
                       WHEN action NOT IN ('hb', 'up', 'do') THEN 'unknown_action' ELSE 'ok' END AS reason FROM user_actions),
l AS (SELECT CASE WHEN len(p) NOT IN (4, 5) THEN 'width'
                  WHEN NOT regexp_full_match(p[3], '{_DECIMAL}') THEN 'rate' ELSE 'ok' END AS reason
      FROM (SELECT string_split(line, ',') AS p FROM rating_lines)),
t AS (SELECT CASE WHEN row_number() OVER (PARTITION BY gid, lang, tagids, tagnames) > 1 THEN 'repeated'
                  WHEN regexp_full_match(tagids, '[ :]*') THEN 'no_tag' ELSE 'ok' END AS reason FROM game_tags),
p AS (SELECT CASE WHEN js IS NULL OR json_type(js) <> 'ARRAY' OR len(list_filter(
                    json_extract(js, '$[*]'), lambda e: json_type(e) <> 'OBJECT' OR len(json_keys(e)) <> 1)) > 0
                  THEN 'malformed' ELSE 'ok' END AS reason FROM (SELECT try_cast(recs AS JSON) AS js FROM published_lists)),
k AS (SELECT CASE WHEN right(hex(row_key), 2) = '01' THEN 'no_user' ELSE 'ok' END AS reason FROM action_keys),
u AS (SELECT 'user_actions' AS source, * FROM a UNION ALL SELECT 'rating_lines', * FROM l UNION ALL
      SELECT 'game_tags', * FROM t UNION ALL SELECT 'published_lists', * FROM p UNION ALL SELECT 'action_keys', * FROM k)
SELECT source, reason, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share FROM u GROUP BY source, reason
"""
