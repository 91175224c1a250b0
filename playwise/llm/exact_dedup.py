"""Exact de-duplication: documents with identical text form a group, one row stays.

Rows are grouped by a 128-bit hash of the text *and* the text itself, so the
aggregation compares bytes whenever hashes are equal and two different texts that
share a hash stay apart. Copies collapse in the map tasks before the shuffle, so a
text that makes up a third of the corpus costs one row per task, not one hot task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, saved, text_key, whole


def copy_groups(docs: DataFrame, key: Callable[[Column], Column] = text_key) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. A null text equals the
    empty text; a null doc_id is smaller than any other. Of repeated rows (same id
    and text) one stays. An empty table gives an empty result. ``key`` is the hash;
    any function of the text gives the same result.
    """
    rows = docs.select("doc_id", whole().alias("text")).withColumn("key", key(F.col("text")))
    texts = rows.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    by_key = saved(texts.groupBy("key").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")),
        "copy-groups")
    # Only digests travel to their group, not the texts again.
    digests = rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    out = ["doc_id", "keep_id", "group_size", "text_sha256"]
    found = digests.join(by_key.filter("texts = 1"), "key").select(*out)
    clashes = by_key.filter("texts > 1").select("key")
    if not clashes.isEmpty():
        clashing = rows.join(clashes, "key", "left_semi")
        own = clashing.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.union(clashing.join(own, ["key", "text"]).withColumn(
            "text_sha256", F.sha2("text", 256)).select(*out))
    # Repeated rows share id and text; the first of them stands for all.
    first = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")) == 1
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & first).alias("kept"), "text_sha256")


def one_per_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``copy_groups`` keeps, with all their columns.

    Hash and text are the grouping key again; the row to keep travels with its text,
    so the corpus is shuffled once and nothing is joined back.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = docs.groupBy(text_key(whole()).alias("_key"), whole().alias("_text")).agg(
        F.max_by(row, F.struct("doc_id")).alias("_row"))
    return kept.select("_row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table."""
    return copy_groups(documents(spark, folder))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
