"""Applying stored changes gives what a new computation gives, and twice changes nothing."""

from __future__ import annotations

import tempfile

from conftest import rows_of_spark, sf_dir
from playwise.operators.expand import fan_out_join
from playwise.operators.similarity import pair_sums
from playwise.plans import ratings, updates


def test_corrected_ratings_equal_all_ratings(spark):
    folder, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="late-ratings-test-")
    corrections = updates.late_rating_corrections(spark, folder, root)
    assert not corrections.isEmpty()
    want = ratings.daily_ratings(spark, folder)
    for _ in range(2):
        assert rows_of_spark(ratings.daily_table(spark, f"{root}/daily_ratings").select(*want.columns)) == rows_of_spark(want)
        updates.apply_corrections(corrections, f"{root}/daily_ratings")


def test_updated_pair_sums_equal_new_ones(spark):
    folder, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="pair-sums-test-")
    for day in ("2026-11-30", "2026-12-01"):
        changes = updates.pair_sums_daily_update(spark, folder, day, root)
        assert not changes.isEmpty()
        want = pair_sums(ratings.cf_prefs(spark, folder, day))
        assert rows_of_spark(spark.read.parquet(f"{root}/{day.replace('-', '')}").select(*want.columns)) == rows_of_spark(want)


def test_changed_pairs_are_formed_once(spark, monkeypatch):
    """Made-up prefs of two days: values that change, appear, go and stay. The changes are the
    differences of the pair sums, and prefs that stay are not joined with each other."""
    old = [("u1", f"g{i:02d}", i + 1) for i in range(40)] + [("u2", "g01", 3), ("u2", "g02", 4), ("u3", "g05", 1), ("u3", "g06", 2)]
    new = [("u1", f"g{i:02d}", i + 1 + 5 * (i in (7, 8))) for i in range(1, 41)] + [("u2", "g01", 3), ("u2", "g02", 4), ("u3", "g05", 1)]
    prefs = [spark.createDataFrame(rows, "uid string, gid string, x bigint") for rows in (old, new)]
    then, now = ({(r.item_a, r.item_b): (r.c, r.d, r.sa_c, r.sb_c) for r in pair_sums(p).collect()} for p in prefs)
    want = {}
    for pair in then.keys() | now.keys():
        change = tuple(b - a for a, b in zip(then.get(pair, (0,) * 4), now.get(pair, (0,) * 4)))
        if any(change):
            want[pair] = change
    met = []

    def counted(left, right, *keys):
        met.append(left.join(right, keys[0]).count())
        return fan_out_join(left, right, *keys)
    monkeypatch.setattr(updates, "fan_out_join", counted)
    got = {(r.item_a, r.item_b): (r._c, r._d, r._sa_c, r._sb_c) for r in updates.pair_sum_changes(*prefs).collect()}
    assert got == want
    # Four of the 41 games of u1 changed, and one of the two of u3.
    assert met == [4 * 41 + 2]
