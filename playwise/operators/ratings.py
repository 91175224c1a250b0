"""Ratings: how strongly a user likes a game, from the action log and the daily files.

Ratings are kept as exact integers of thousandths ("milli-ratings") wherever they
are summed or compared, so results never depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (DEFAULT, HEARTBEAT, MAX_MILLI, THUMB_DOWN, THUMB_DOWN_MILLI, THUMB_UP,
                      THUMB_UP_MILLI, Params)
from ..functions.columns import from_milli, lang_or_default, round_half_even_ratio


def heartbeat_milli(n_hb, params: Params = DEFAULT):
    """min(10, n * minutes_per_heartbeat / satisfy_minutes * 10) in thousandths, half-even."""
    num = F.col(n_hb).cast("bigint") * (params.minutes_per_heartbeat * 10_000)
    return F.least(F.lit(MAX_MILLI).cast("bigint"), round_half_even_ratio(num, F.lit(params.satisfy_minutes)))


def rate_actions(actions: DataFrame, params: Params = DEFAULT, keys=("day", "uid", "lang", "gid")) -> DataFrame:
    """Rating per group of valid, de-duplicated actions.

    Heartbeats rate by play time, capped at 10. Without heartbeats, the latest
    thumb by (ts, event_id) gives 10 (up) or 0.001 (down). Heartbeats always beat
    thumbs. One shuffle on the group key, with partial aggregation map-side.
    """
    is_thumb = F.col("action").isin(THUMB_UP, THUMB_DOWN)
    grouped = actions.groupBy(*keys).agg(
        F.count(F.when(F.col("action") == HEARTBEAT, True)).alias("n_hb"),
        F.max_by(F.col("action"), F.when(is_thumb, F.struct("ts", "event_id"))).alias("last_thumb"),
    )
    x = (F.when(F.col("n_hb") > 0, heartbeat_milli("n_hb", params))
         .when(F.col("last_thumb") == THUMB_UP, F.lit(THUMB_UP_MILLI))
         .when(F.col("last_thumb") == THUMB_DOWN, F.lit(THUMB_DOWN_MILLI)))
    return grouped.select(*keys, from_milli(x).alias("rate")).filter(F.col("rate").isNotNull())


def merge_ratings(lines: DataFrame) -> DataFrame:
    """Maximum rating per (uid, gid, raw language), then the language mapped to a
    served one. Mapping after grouping keeps the rows of two raw languages that
    map to the same code apart."""
    merged = lines.groupBy("uid", "gid", "raw_lang").agg(F.max("rate").alias("rate"))
    return merged.select("uid", "gid", lang_or_default("raw_lang").alias("lang"), "rate")


def preferences(merged: DataFrame) -> DataFrame:
    """One milli-rating per (uid, gid): the maximum over its languages."""
    return (merged.groupBy("uid", "gid")
            .agg(F.max(F.round(F.col("rate") * 1000)).cast("bigint").alias("x")))
