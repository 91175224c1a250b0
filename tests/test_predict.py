"""Predictions against a plain loop over users and games, and what one task holds of them."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from playwise.operators import predict as P
from playwise.operators.similarity import mirror

SCHEMA = pa.schema([("_o", pa.int32()), ("_name", pa.string()), ("_i", pa.list_(pa.int32())), ("_v", pa.list_(pa.int64()))])


@pytest.fixture(scope="module")
def ratings():
    """Made-up prefs and similarities in eighths, so that sums are exact and many scores tie."""
    rng = random.Random(3)
    games = [f"g{k:02}" for k in range(40)]
    prefs = {(f"u{u}", g): rng.choice([2000, 4000, 8000]) for u in range(30) for g in rng.sample(games, rng.randint(1, 9))}
    sims = {pair: rng.randint(-4, 8) / 8 for pair in itertools.combinations(games, 2) if rng.random() < 0.5}
    return prefs, sims | {(b, a): s for (a, b), s in sims.items()}


def by_hand(prefs, sims, least):
    rows = {}
    for user in {u for u, _ in prefs}:
        own = {g: x for (u, g), x in prefs.items() if u == user}
        for target in {b for _, b in sims} - set(own):
            votes = [(sims[g, target], x / 1000) for g, x in own.items() if (g, target) in sims]
            if len(votes) >= least and any(s for s, _ in votes):
                rows[user, target] = (sum(s * r for s, r in votes) / sum(abs(s) for s, _ in votes), len(votes))
    return rows


@pytest.mark.parametrize("cells", [60, 2_000_000])
def test_best_targets_are_those_of_the_whole_prediction(spark, ratings, monkeypatch, cells):
    monkeypatch.setattr(P, "SIM_CELLS", cells)
    prefs, sims = ratings
    kept = spark.createDataFrame([(*k, x) for k, x in prefs.items()], "uid string, gid string, x bigint")
    s = spark.createDataFrame([(*k, v) for k, v in sims.items()], "item string, other string, sim double")
    hand = by_hand(prefs, sims, 1)
    found = {(r.uid, r.gid): (r.score, r.points) for r in P.predict(kept, s, kept, None, 1).collect()}
    assert found.keys() == hand.keys()
    assert all(found[k][1] == hand[k][1] and found[k][0] == pytest.approx(hand[k][0], abs=1e-12) for k in hand)
    best = set()
    for least in (1, 3):
        for user in {u for u, _ in found}:
            ranked = sorted((-round(score, 6), gid) for (u, gid), (score, points) in found.items() if u == user and points >= least)
            best |= {(user, gid) for _, gid in ranked[:4]}
    rows = P.predict(kept, s, kept, None, 1, n=4, also=3, digits=6).collect()
    assert len(rows) == len(best) and {(r.uid, r.gid) for r in rows} == best


def test_scores_leave_a_task_before_it_has_read_all_targets(monkeypatch):
    """A task that waits for its last target holds users x targets."""
    monkeypatch.setattr(P, "SIM_CELLS", 1)
    read = []

    def batches():
        yield pa.record_batch([[None], ["u"], [[1, 2]], [[5000, 5000]]], schema=SCHEMA)
        for o in range(3, 100):
            read.append(o)
            yield pa.record_batch([[o], [f"g{o}"], [[1, 2]], [[1 << 50, 1 << 49]]], schema=SCHEMA)
    scores = P.scored_targets(100, 2, False, None, None, None)(batches())
    assert next(scores).to_pylist() == [{"_u": "u", "_t": "g3", "score": 5.0, "points": 2}]
    assert len(read) < 5
    assert sum(len(b) for b in scores) == 96


def test_halves_are_rounded_as_decimal_numbers():
    assert P.round_half_even(pa.array([1.0000005, 1.0000015, 2.5, -0.0000001]).to_numpy(), 6).tolist() == [1.0, 1.000002, 2.5, 0.0]


def test_rows_that_reach_a_task_stay_short(spark, monkeypatch):
    """A target with many neighbours comes in several rows: tasks get rows by the ten thousand."""
    def longest_row(*_):
        def lengths(batches):
            for batch in batches:
                yield pa.record_batch([["u"], ["t"], [0.0], [max(map(len, batch["_i"].to_pylist()), default=0)]], names=["_u", "_t", "score", "points"])
        return lengths
    monkeypatch.setattr(P, "scored_targets", longest_row)
    prefs = spark.createDataFrame([("u", "g0000", 1000), ("u", "g0001", 2000)], "uid string, gid string, x bigint")
    sims = spark.createDataFrame([("g0000", f"g{k:04}", 0.5) for k in range(1, 600)], "item_a string, item_b string, sim double")
    longest = max(row["points"] for row in P.predict(prefs, mirror(sims), prefs, None, 1).collect())
    assert 64 <= longest <= 128
