"""Back-fill replaces exactly the day partitions of its range and leaves the
other days of the table as they were."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import rows_of_spark, sf_dir
from playwise.plans import ratings


def test_backfill_replaces_only_its_days(spark):
    folder = sf_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="backfill-test-") + "/daily"
    # Made-up rows: one inside the back-filled range, one outside it.
    planted = spark.createDataFrame(
        [("u-planted", "en", "g-planted", 1.0, dt.date(2026, 11, 6)),
         ("u-kept", "en", "g-kept", 2.0, dt.date(2026, 11, 20))],
        "uid string, lang string, gid string, rate double, day date")
    ratings.write_daily_ratings(planted, target)
    n = ratings.backfill(spark, folder, target, "2026-11-05", "2026-11-12")
    table = spark.read.parquet(target)
    inside = table.filter("day >= DATE'2026-11-05' AND day < DATE'2026-11-12'")
    want = ratings.backfill_daily_ratings(spark, folder, "2026-11-05", "2026-11-12")
    assert n == want.count() > 0
    assert rows_of_spark(inside.select(*want.columns)) == rows_of_spark(want)
    outside = table.filter("day < DATE'2026-11-05' OR day >= DATE'2026-11-12'")
    assert rows_of_spark(outside.select("day", "uid", "lang", "gid", "rate")) == [
        (dt.date(2026, 11, 20), "u-kept", "en", "g-kept", 2.0)]
    before = rows_of_spark(table.select(*want.columns))
    ratings.backfill(spark, folder, target, "2026-11-05", "2026-11-12")
    assert rows_of_spark(spark.read.parquet(target).select(*want.columns)) == before


def test_backfill_clears_days_without_actions(spark):
    """A day of the range that has no actions any more loses its old rows."""
    target = tempfile.mkdtemp(prefix="backfill-test-") + "/daily"
    planted = spark.createDataFrame([("u-planted", "en", "g-planted", 1.0, dt.date(2026, 1, 6)),
                                     ("u-kept", "en", "g-kept", 2.0, dt.date(2026, 1, 20))],
                                    "uid string, lang string, gid string, rate double, day date")
    ratings.write_daily_ratings(planted, target)
    assert ratings.backfill(spark, sf_dir("sf0.001"), target, "2026-01-05", "2026-01-12") == 0
    assert [r.uid for r in spark.read.parquet(target).collect()] == ["u-kept"]


def test_checked_write_fails_when_another_day_changes(spark, monkeypatch):
    """Writing a range twice, or day by day, gives the same table; a write that touches
    another day is reported."""
    folder, target = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="checked-write-test-") + "/daily"
    every = ratings.daily_ratings(spark, folder)
    ratings.write_daily_ratings(every.selectExpr("day", "uid", "lang", "gid", "1D as rate"), target)
    start, end = dt.date(2026, 11, 28), dt.date(2026, 12, 3)
    ratings.replace_days_checked(ratings.daily_ratings(spark, folder, start, end), target, start, end)
    once = rows_of_spark(ratings.daily_table(spark, target))
    assert sum(r[3] != 1.0 for r in once) > 0
    day = start
    while day < end:
        ratings.replace_days_checked(ratings.daily_ratings(spark, folder, day, day + dt.timedelta(days=1)), target, day, day + dt.timedelta(days=1))
        day += dt.timedelta(days=1)
    assert rows_of_spark(ratings.daily_table(spark, target)) == once
    with pytest.raises(RuntimeError, match="2026-11-27"):
        ratings.replace_days_checked(ratings.daily_ratings(spark, folder, "2026-11-27", end), target, start, end)
