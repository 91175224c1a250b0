"""Session boundaries on made-up heartbeats."""

from __future__ import annotations

import datetime as dt

from playwise.operators import sessions as S

T = dt.datetime(2026, 11, 3, 23, 50)


def at(minutes, micros=0):
    return T + dt.timedelta(minutes=minutes, microseconds=micros)


def test_gaps_and_midnight(spark):
    rows = [("u", "g", at(0)), ("u", "g", at(10)), ("u", "g", at(20)),       # exactly ten minutes apart, over midnight
            ("u", "g", at(30, 1)),                                           # a microsecond more
            ("u", "h", at(5)), ("v", "g", at(12)), ("v", "g", at(12)), ("v", "G", at(12))]
    got = S.sessions(spark.createDataFrame(rows[::-1], "uid string, gid string, ts timestamp"), 10, 5).collect()
    assert sorted((r.uid, r.gid, r.start_ts.replace(tzinfo=None), r.end_ts.replace(tzinfo=None), r.plays, r.minutes) for r in got) == sorted([
        ("u", "g", at(0), at(20), 3, 15), ("u", "g", at(30, 1), at(30, 1), 1, 5), ("u", "h", at(5), at(5), 1, 5),
        ("v", "g", at(12), at(12), 2, 10), ("v", "G", at(12), at(12), 1, 5)])


def test_moves_skip_repeats_of_a_game(spark):
    rows = [("u", g, at(i)) for i, g in enumerate("aabacc")] + [("v", "b", at(0)), ("v", "a", at(0)), ("w", "a", at(0)), ("w", "b", at(9))]
    moved = S.moves(spark.createDataFrame(rows, "uid string, gid string, start_ts timestamp"))
    assert sorted(tuple(r) for r in moved.collect()) == [("u", "a", "b"), ("u", "a", "c"), ("u", "b", "a"), ("v", "a", "b"), ("w", "a", "b")]
    targets = spark.createDataFrame([("b",), ("a",)], "gid string")
    assert sorted(tuple(r) for r in S.next_games(moved, targets, 1).collect()) == [("a", "b", 3, 3, 0.75, 1), ("b", "a", 1, 1, 1.0, 1)]
