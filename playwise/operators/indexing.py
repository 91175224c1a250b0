"""Dense global numbering of rows in a sort order, without a single-task window.

The rows are range-partitioned and sorted within partitions, so partition order
is global order. ``monotonically_increasing_id`` then encodes (partition, position);
the checkpoint fixes those values (it is non-deterministic across re-runs), the
row count of each partition is aggregated, and a tiny table of partition offsets
(one row per partition, a proven bound) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import checkpoint_root

_POSITION_BITS = 33


def dense_index(df: DataFrame, order, name: str = "idx", start: int = 1) -> DataFrame:
    """Adds ``name`` = start, start+1, ... in ascending ``order`` (which must be total)."""
    order = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(*[col(o) for o in order]).sortWithinPartitions(*[col(o) for o in order])
    numbered = ranged.withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = (numbered
                .withColumn("_part", F.shiftright("_mono", _POSITION_BITS))
                .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = numbered.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + F.lit(start)).drop("_mono", "_part", "_pos", "_off")
