"""Jobs whose result includes a seeded random choice: each is checked against a
brute-force recomputation of what the choice may pick from and how many it must
keep, and a rerun must give identical rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import duck, rows_of_spark, sf_dir
from playwise.plans import analyses, cf, ratings, tags

USER_LIST = 20
GAME_LIST = 35
PER_TAG = 20


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def pairs(df, a, b):
    return {(r[a], r[b]) for r in df.select(a, b).collect()}


def grouped(pair_set):
    out = defaultdict(set)
    for k, v in pair_set:
        out[k].add(v)
    return out


@pytest.fixture(scope="module")
def merged_pairs(spark, folder):
    return pairs(ratings.merged_ratings(spark, folder), "uid", "gid")


@pytest.fixture(scope="module")
def ranking(spark, folder):
    return grouped(pairs(tags.tag_ranking(spark, folder), "tag", "gid"))


def test_heavy_user_sampling_keeps_min_k_n(spark, folder):
    prefs = {(r.uid, r.gid): r.x for r in ratings.cf_prefs(spark, folder).collect()}
    per_user = defaultdict(int)
    for u, _ in prefs:
        per_user[u] += 1
    k = 3
    got = cf.heavy_user_sampling(spark, folder, k=k)
    rows = rows_of_spark(got)
    kept = defaultdict(int)
    for u, g, x in rows:
        assert prefs[(u, g)] == x
        kept[u] += 1
    assert kept == {u: min(k, n) for u, n in per_user.items()}
    assert any(n > k for n in per_user.values())
    assert rows_of_spark(cf.heavy_user_sampling(spark, folder, k=k)) == rows


def test_distinct_players_per_game_approx(spark):
    folder = sf_dir("sf0.1")
    con = duck(folder)
    exact = dict(((d, g), n) for d, g, n in con.execute(
        "SELECT CAST(ts AS DATE), gid, count(DISTINCT uid) FROM user_actions WHERE action = 'hb' GROUP BY 1, 2"
    ).fetchall())
    got = {(r.day, r.gid): r.players for r in analyses.distinct_players_per_game_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert any(n > 100 for n in exact.values())
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n
