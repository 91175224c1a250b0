"""Daily rating files as text lines: ``uid,gid,rate,day[,lang]``.

A line is valid when it has 4 or 5 comma fields and a finite decimal rate; the
rest is quarantined with a reason. The merge reads only the chosen day folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_decimal_text

BACKFILL_FOLDER = "init"


def split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (every comma splits, empty fields kept) and ``width``."""
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("fields", fields).withColumn("width", F.size("fields"))


def line_problem():
    """'width', 'rate' or null for a split line."""
    rate = F.element_at("fields", 3)
    return (F.when(~F.col("width").isin(4, 5), F.lit("width"))
            .when(~F.coalesce(is_decimal_text(rate), F.lit(False)), F.lit("rate")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: malformed lines unchanged, with the reason."""
    s = split_lines(lines).withColumn("reason", line_problem())
    return s.filter(F.col("reason").isNotNull()).select("line_id", "folder", "line", "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as (uid, gid, rate, day, raw_lang); a 4-field line has no language."""
    s = split_lines(lines).filter(line_problem().isNull())

    def field(i):
        return F.element_at("fields", i)

    return s.select(field(1).alias("uid"), field(2).alias("gid"), field(3).cast("double").alias("rate"),
                    field(4).alias("day"),
                    F.when(F.col("width") == 5, field(5)).alias("raw_lang"), "folder")


def day_folders(lines: DataFrame) -> DataFrame:
    """Distinct folder names that are 8-digit dates, with their date."""
    folders = lines.select("folder").distinct()
    return (folders.filter(F.col("folder").rlike("^[0-9]{8}$"))
            .withColumn("folder_day", F.try_to_timestamp(F.col("folder"), F.lit("yyyyMMdd")).cast("date"))
            .filter(F.col("folder_day").isNotNull()))


def window_folders(lines: DataFrame, run_date: dt.date, days: int) -> list[str]:
    """Names of the folders a merge for ``run_date`` reads: the ``days`` latest day
    folders before it, plus the back-fill folder when fewer exist.

    The list is at most ``days + 1`` names, so it comes to the driver and becomes
    an ``isin`` filter that the scan prunes on.
    """
    chosen = [r.folder for r in (day_folders(lines)
                                 .filter(F.col("folder_day") < F.lit(run_date))
                                 .orderBy(F.col("folder_day").desc())
                                 .limit(days).collect())]
    if len(chosen) < days:
        if lines.filter(F.col("folder") == BACKFILL_FOLDER).limit(1).count() > 0:
            chosen.append(BACKFILL_FOLDER)
    return chosen
