"""Streaming jobs: the final tables equal their SQL statements, and stopping and
resuming a stream at other points gives the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck, rows_of_spark
from playwise.plans import streaming as S
from playwise.sources.tables import read_table
from playwise.session import scratch_path
from playwise.streaming import jobs
from playwise.streaming.replay import ArrivalReplay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", ["streaming_daily_ratings", "streaming_play_counts", "streaming_late_rows_report",
                                  "streaming_catalogue_upsert"])
def test_same_as_sql(spark, tables, name):
    folder, con = tables
    assert_same(getattr(S, name)(spark, folder), con, getattr(S, f"{name.upper()}_SQL"))


def test_resume_gives_same_rows(spark):
    """A replay stopped after two chunks and resumed by a new run equals a replay
    with other chunk boundaries; most days come from the stream, not the seal."""
    folder = os.path.join(data_root(), "sf0.001")
    replay = S._replay(spark, folder, "resume-test", 29)
    sink = f"{replay.root}/ratings"
    first = replay.run(lambda s: jobs.rating_writer(s, sink), "ratings", chunks=2)
    assert first == 2
    rest = replay.run(lambda s: jobs.rating_writer(s, sink), "ratings")
    assert rest == len(replay.chunks) - 2
    streamed = spark.read.schema(jobs.RATING_SCHEMA).parquet(sink)
    assert streamed.select("day").distinct().count() >= 20
    resumed = jobs.sealed_ratings(spark, sink, S._landed(spark, replay))
    other = S.streaming_daily_ratings(spark, folder, chunk_hours=24 * 10)
    assert rows_of_spark(resumed) == rows_of_spark(other)


def test_streamed_days_are_complete(spark):
    """A day the stream has emitted is never changed by the rows that follow."""
    folder = os.path.join(data_root(), "sf0.001")
    replay = S._replay(spark, folder, "complete-test", 24 * 5)
    sink = f"{replay.root}/plays"
    replay.run(lambda s: jobs.play_count_writer(s, sink), "plays", chunks=3)
    early = spark.read.schema(jobs.PLAY_COUNT_SCHEMA).parquet(sink).select("day", "gid", "plays", "players")
    early_rows = rows_of_spark(early)
    replay.run(lambda s: jobs.play_count_writer(s, sink), "plays")
    final = jobs.sealed_play_counts(spark, sink, S._landed(spark, replay))
    days = {r[0] for r in early_rows}
    assert days
    assert rows_of_spark(final.filter(final.day.isin(list(days)))) == early_rows


def test_catalogue_rows_never_change(spark):
    """The original catalogue stays as it was, each game gets at most one typed
    row over all batches, and rerunning a finished stream adds nothing."""
    folder = os.path.join(data_root(), "odd")
    replay = S._replay(spark, folder, "catalogue-test", 24 * 4)
    merge = jobs.CatalogueMerge(f"{replay.root}/catalogue")
    base = read_table(spark, folder, "game_catalogue").select("gid", "gt")
    merge.create(base)
    replay.run(lambda s: jobs.catalogue_writer(s, merge), "catalogue", chunks=3)
    first = rows_of_spark(merge.table(spark))
    replay.run(lambda s: jobs.catalogue_writer(s, merge), "catalogue")
    table = merge.table(spark)
    assert rows_of_spark(table.filter("batch = -1").select("gid", "gt")) == rows_of_spark(base)
    after = rows_of_spark(table)
    assert set(first) <= set(after)
    typed = [r.gid for r in table.filter("batch >= 0 AND gt IS NOT NULL").select("gid").collect()]
    assert len(typed) == len(set(typed))
    assert not set(typed) & {r.gid for r in base.select("gid").collect()}
    again = replay.run(lambda s: jobs.catalogue_writer(s, merge), "catalogue")
    assert again == 0
    assert rows_of_spark(merge.table(spark)) == after


def test_rows_dated_ahead_of_their_arrival_drop_nothing(spark):
    """Made-up heartbeats: two clocks run weeks ahead; every accepted row still counts,
    whether the stream runs at once or is resumed after each chunk."""
    t = lambda day, hour: dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, "hb", t(1, 1), "g1", "u1", t(1, 2)), (2, "hb", t(20, 1), "g1", "u2", t(1, 3)),
            (3, "hb", t(28, 1), "g2", "u2", t(1, 4)), (4, "hb", t(12, 1), "g1", "u3", t(12, 2)),
            (5, "hb", t(15, 1), "g1", "u4", t(15, 2)), (6, "hb", t(12, 5), "g1", "u5", t(15, 3))]
    log = spark.createDataFrame(rows, "event_id bigint, action string, ts timestamp, gid string, uid string, ingest_ts timestamp")
    log = log.withColumns({c: F.lit("en") for c in ("l", "cl")})
    for chunk_hours in (24, 24 * 30):
        replays = [ArrivalReplay(spark, log, scratch_path(spark, "ahead-test"), chunk_hours=chunk_hours) for _ in range(2)]
        sinks = [f"{replay.root}/days" for replay in replays]
        replays[0].run(lambda s: jobs.rating_writer(s, sinks[0]), "ratings")
        replays[1].run(lambda s: jobs.play_count_writer(s, sinks[1]), "plays")
        ratings = jobs.sealed_ratings(spark, sinks[0], S._landed(spark, replays[0]))
        plays = jobs.sealed_play_counts(spark, sinks[1], S._landed(spark, replays[1]))
        assert sorted((r.day.day, r.uid) for r in ratings.collect()) == [
            (1, "u1"), (12, "u3"), (15, "u4"), (20, "u2"), (28, "u2")]
        assert sum(r.plays for r in plays.collect()) == 5
