"""Expanding joins give exactly the rows of the plain joins, also when a hot key
is split into blocks or buckets (forced here by a tiny per-task budget)."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from playwise.operators import expand


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(expand, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(expand, "BLOCK", 5)


def _rows():
    # Made-up prefs: one heavy user with 40 games, a few light ones, a user with
    # a single game, and game ids that differ only in case.
    rows = [("heavy", f"g{i:02d}", i) for i in range(40)]
    rows += [("u1", "g01", 5), ("u1", "G01", 7), ("u1", "g03", 1), ("u2", "g02", 2), ("u3", "g05", 9)]
    return rows


def test_self_pairs_blocked(spark, tiny_tasks):
    rows = _rows()
    df = spark.createDataFrame(rows, "uid string, gid string, x bigint")
    got = Counter(tuple(r) for r in expand.self_pairs(df, "uid", "gid", "x").collect())
    want = Counter()
    by_user = {}
    for u, g, x in rows:
        by_user.setdefault(u, []).append((g, x))
    for u, items in by_user.items():
        for (a, xa), (b, xb) in itertools.combinations(items, 2):
            if a > b:
                a, xa, b, xb = b, xb, a, xa
            want[(u, a, b, xa, xb)] += 1
    assert got == want
    assert sum(want.values()) == 40 * 39 // 2 + 3


def test_fan_out_join_salted(spark, tiny_tasks):
    # Made-up votes: item 1 has 25 voters and 12 neighbours (300 rows, split into
    # buckets); item 2 has a single pair; item 3 has voters but no neighbours.
    left = [(f"u{i}", 1, i) for i in range(25)] + [("u0", 2, 1), ("u9", 3, 4)]
    right = [(1, f"n{j}", float(j)) for j in range(12)] + [(2, "n0", 0.5)]
    l_df = spark.createDataFrame(left, "_u string, _i int, _x bigint")
    r_df = spark.createDataFrame(right, "_i int, _o string, sim double")
    out = expand.fan_out_join(l_df, r_df, "_i", "_u", regroup=["_u", "_o"])
    got = Counter(tuple(r[c] for c in ("_u", "_i", "_x", "_o", "sim")) for r in out.collect())
    want = Counter((u, i, x, o, s) for u, i, x in left for j, o, s in right if i == j)
    assert got == want
    assert sum(want.values()) == 25 * 12 + 1
