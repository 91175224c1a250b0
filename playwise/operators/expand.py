"""Joins whose output is much larger than their input, with the work spread evenly.

Adaptive execution sizes shuffle partitions by the bytes entering a join. For a
join that multiplies its rows (all pairs of a user's games; one vote of a pref
for each neighbour of its game) that puts a large expansion on few tasks, and a
hot key (a user with thousands of games, a game with thousands of voters) on one
task whatever the partition count. These joins therefore

* count their output first, per key, from small aggregates (one row per key);
* split a key whose output exceeds one task's worth: a heavy user's games into
  blocks whose pairs are formed cell by cell, a hot game's voters into salted
  buckets that each meet a copy of the game's neighbours;
* repartition both sides to an explicit number of partitions sized by the
  counted output, a number adaptive execution keeps as it is.

Both join inputs are checkpointed once (they are small next to the output), so
counting them does not run their plans twice. Results are exactly those of the
plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import checkpoint_root

# Output rows one task should produce; about a few hundred MB of join output.
ROWS_PER_TASK = 2_000_000
# A heavy user's games are split into blocks of this many, so one cell of block
# pairs yields at most about ROWS_PER_TASK pairs.
BLOCK = math.isqrt(ROWS_PER_TASK)
# Most partitions of one join; beyond it tasks get longer instead of more numerous.
MAX_PARTITIONS = 100_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a join producing ``rows`` rows: enough for ROWS_PER_TASK
    each, and at least one per core of the cluster."""
    return max(spark.sparkContext.defaultParallelism, min(-(-int(rows) // ROWS_PER_TASK), MAX_PARTITIONS), 1)


def self_pairs(df: DataFrame, key: str, item: str, value: str | None = None) -> DataFrame:
    """(key, item_a, item_b[, va, vb]) for every two rows of the same ``key`` with
    item_a < item_b, as the self-join on ``key`` filtered to the upper triangle.

    A key with n rows is cut into m = ceil(n / BLOCK) blocks by a hash of the
    item; the pair of blocks (i, j), i <= j, is one join cell, so the key's
    n(n-1)/2 pairs spread over m(m+1)/2 cells. Each row is copied m times per side.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(BLOCK))).cast("int")
    cols = [key, item] + ([value] if value else [])
    rows = (df.select(*cols).join(counts.select(key, "_n", blocks.alias("_m")), key)
            .withColumn("_blk", F.pmod(F.xxhash64(col(item)), F.col("_m")).cast("int"))
            .checkpoint())
    # Each of a key's n rows stands for (n - 1) / 2 of its pairs.
    total = rows.agg(F.sum((F.col("_n") - 1) / 2)).first()[0] or 0
    parts = partitions_for(spark, total)
    vx = [F.col(value).alias("_vx")] if value else []
    vy = [F.col(value).alias("_vy")] if value else []
    left = rows.select(key, F.col(item).alias("_x"), *vx, F.col("_blk").alias("_ci"),
                       F.explode(F.sequence(F.col("_blk"), F.col("_m") - 1)).alias("_cj"))
    right = rows.select(key, F.col(item).alias("_y"), *vy,
                        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_ci"), F.col("_blk").alias("_cj"))
    cell = [key, "_ci", "_cj"]
    j = (left.repartition(parts, *cell).join(right.repartition(parts, *cell), cell)
         .filter((F.col("_ci") < F.col("_cj")) | (F.col("_x") < F.col("_y"))))
    lo = F.col("_x") < F.col("_y")
    out = [key, F.when(lo, F.col("_x")).otherwise(F.col("_y")).alias("item_a"),
           F.when(lo, F.col("_y")).otherwise(F.col("_x")).alias("item_b")]
    if value:
        out += [F.when(lo, F.col("_vx")).otherwise(F.col("_vy")).alias("va"),
                F.when(lo, F.col("_vy")).otherwise(F.col("_vx")).alias("vb")]
    return j.select(*out)


def fan_out_join(left: DataFrame, right: DataFrame, key: str, spread: str,
                 regroup: list[str] | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` where both sides may hold
    many rows per key, so a key's output is the product of its counts.

    A key whose product exceeds ROWS_PER_TASK is split into buckets by a hash of
    the left column ``spread``; the right rows of the key are copied into each
    bucket. The per-key counts are one row per key. With ``regroup``, the output
    is hash-partitioned by those columns into the counted number of partitions,
    so an aggregation on them that follows needs no other shuffle.
    """
    spark = left.sparkSession
    checkpoint_root(spark)
    left, right = left.checkpoint(), right.checkpoint()
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    load = lc.join(rc, key).select(key, (F.col("_l") * F.col("_r")).alias("_v"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_v") / F.lit(ROWS_PER_TASK)))
    load = load.select(key, "_v", buckets.cast("int").alias("_b")).checkpoint()
    total = load.agg(F.sum("_v")).first()[0] or 0
    parts = partitions_for(spark, total)
    sized = load.select(key, "_b")
    l2 = left.join(sized, key).withColumn("_salt", F.pmod(F.xxhash64(col(spread)), F.col("_b")).cast("int"))
    r2 = right.join(sized, key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
    on = [key, "_salt"]
    out = l2.drop("_b").repartition(parts, *on).join(r2.drop("_b").repartition(parts, *on), on).drop("_salt")
    return out.repartition(parts, *regroup) if regroup else out
