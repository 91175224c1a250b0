"""Per-group limits: top-n, rank with ties, seeded random choice.

All are a window ``row_number``/``rank`` filtered by a constant; Spark then plans
a group limit before the shuffle, so a hot group reaches its final task already
cut to ``n`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col, seeded_hash


def _order(order):
    return [col(o) for o in order]


def top_n(df: DataFrame, keys, order, n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a list of sort columns,
    which must make the order total), optionally numbered 1..n in ``rank_col``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_n_with_ties(df: DataFrame, keys, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows with fewer than ``n`` rows of the group strictly before them; all rows
    tied at the cut are kept. ``rank_col`` = 1 + number of rows strictly before."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= n)


def sample_n(df: DataFrame, keys, item, n, seed: int, rank_col: str | None = None) -> DataFrame:
    """``n`` rows per group chosen pseudo-randomly but repeatably: ordered by a hash
    of (seed, group key, item), ties by item. All rows when the group is small.

    ``n`` may be an int or a column (a per-row limit).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(seeded_hash(seed, *keys, item), col(item))
    name = rank_col or "_sample_rn"
    limit = F.lit(n) if isinstance(n, int) else col(n)
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)
    return out if rank_col else out.drop(name)
