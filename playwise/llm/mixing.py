"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words. Whole passes over a source come first; what is
left of the target is filled by documents in the order of exponential keys
(a uniform number raised to 1 / quality weight), so better documents come earlier.
The order is never materialised: the key's digits are resolved one after another,
each from a table of word sums with at most RADIX rows per source, until the cut is
exact. A source with a third of all rows therefore never meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SPACE, WORD, documents, saved, whole

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# No document is used more often than this.
MAX_PASSES = 3
RADIX = 1024
DIGITS = 3


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def prose_share(text: Column) -> Column:
    """Quality weight of a text in [0.1, 1]: letters among its visible characters."""
    visible = F.length(F.regexp_replace(text, f"{SPACE}+", ""))
    other = F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(other / F.when(visible > 0, visible), F.lit(1.0)))


def keyed(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``_size`` (words) and ``_rank``, the place of the document's
    exponential key among RADIX ** DIGITS equal slots; smaller is drawn earlier.

    The uniform number comes from a hash of id and text, so reruns agree."""
    text = whole()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 11) + 0.5) / math.pow(2, 53)
    place = 1 - F.pow(uniform, 1 / prose_share(text))
    slots = RADIX ** DIGITS
    return docs.withColumn("_size", word_count(text)).withColumn(
        "_rank", F.least(F.floor(place * slots), F.lit(slots - 1)).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Targets of the sources from (source, source_size): source, source_size, target.

    The sources share the corpus size by weight. No target exceeds MAX_PASSES times
    its source; the excess goes to the others by weight. With the sources ordered by
    the share at which they fill up, that share is the largest value of (size still
    to give) / (weight still open).
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(name) - 1) % len(weights)
    cap = MAX_PASSES * F.col("source_size")
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn("cap", cap.cast("double"))
    every = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(every) - before) / open_weight
    return rows.withColumn("share", share).withColumn("share", F.max("share").over(every)).select(
        "source", "source_size", F.least("cap", F.col("share") * F.col("weight")).alias("target"))


def mixing_plan(rows: DataFrame) -> DataFrame:
    """Per source of ``rows`` (source, _size, _rank): source_size, target, passes and
    ``cut``; documents with _rank < cut are used once more than ``passes`` times."""
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"))
    plan = saved(source_targets(sizes), "mixing-targets")
    passes = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    plan = plan.withColumn("passes", passes.cast("int")).withColumn(
        "left", F.col("target") - F.col("passes") * F.col("source_size")).withColumn("cut", F.lit(0).cast("long"))
    for digit in range(DIGITS):
        step = RADIX ** (DIGITS - 1 - digit)
        ends = plan.select(F.col("source").alias("_source"), "left", "cut")
        # The slots of this digit inside the slot that the digits before have found.
        inside = rows.join(ends, F.col("source").eqNullSafe(F.col("_source"))).filter(
            (F.col("_rank") >= F.col("cut")) & (F.col("_rank") < F.col("cut") + step * RADIX))
        slots = inside.groupBy("source", F.floor(F.col("_rank") / step).alias("slot")).agg(
            F.sum("_size").alias("size"), F.first("left").alias("left"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("slot"))
        # The last digit takes the slot that straddles the target if that comes nearer to it.
        fits = F.col("upto") - (F.col("size") / 2 if step == 1 else 0) <= F.col("left")
        found = slots.withColumn("upto", upto).groupBy("source").agg(
            F.max(F.when(fits, F.col("upto"))).alias("taken"),
            F.max(F.when(fits, F.col("slot"))).alias("last"),
            F.min(F.when(~fits, F.col("slot"))).alias("next"))
        found = found.select(F.col("source").alias("_source"), F.coalesce("taken", F.lit(0)).alias("taken"),
                             (F.coalesce("next", F.col("last") + 1) * step).alias("at"))
        plan = saved(plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "passes",
            (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"), F.coalesce("at", "cut").alias("cut")),
            "mixing-cut")
    return plan


def mixed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with their sizes and ranks, the plan of the sources)."""
    rows = keyed(docs)
    small = saved(rows.select("doc_id", "source", "_size", "_rank"), "mixing-sizes")
    return small, mixing_plan(small)


def uses(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with ``_uses``, how often the mix uses each document, and the columns
    ``_source_size`` and ``_target`` of its source."""
    plan = plan.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                       F.col("target").alias("_target"), "passes", F.col("cut").alias("_cut"))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_uses", F.col("passes") + (F.col("_rank") < F.col("_cut")).cast("int"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix uses it, with its
    own columns. Rows that repeat an id and text are used or left together; a null
    source is a source; an empty table gives an empty mix."""
    # The row travels as one column, so that its own columns may have any name.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text", "source")
    _, plan = mixed(rows)
    out = uses(keyed(rows), plan).filter("_uses > 0")
    return out.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_uses")))).select("_row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How the mix uses every document of ``documents``."""
    rows, plan = mixed(documents(spark, folder))
    return uses(rows, plan).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_uses")).alias("taken"), "source")
