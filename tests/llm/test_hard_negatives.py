"""Hard negatives against brute force over all rows, on made-up vectors with odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from playwise.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, x int, id string, positive int"


def by_hand(rows: list[tuple], every: int) -> list[tuple]:
    whole = {i: ([math.floor(256 * c) for c in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a, (x, label) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, (y, other) in whole.items() if i != a)
        for minus, p, _ in [s for s in scored if s[2]][:5]:
            negatives = [(i, -s) for s, i, same in scored if not same and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            out += [(a, p, rank, n, -minus, s) for rank, (n, s) in enumerate(negatives, 1)]
    return sorted(out)


def made_up_vectors(n: int) -> list[tuple]:
    """Clusters in eight dimensions; components are multiples of 1/8, so scores tie."""
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [round(8 * (c + rng.gauss(0, .4))) / 8 for c in centres[rng.randrange(6)]], rng.randrange(3), 1, "i", 2) for i in range(n)]
    # A vector that a third of all rows share.
    rows = [(i, rows[0][1] if i % 3 == 0 else v, *rest) for i, v, *rest in rows]
    return rows + [(n + 10, None, 1, 1, "i", 2), (n + 20, [1.0] * 8, None, 1, "i", 2), (n + 30, [float("nan")] * 8, 1, 1, "i", 2),
                   (n + 40, [float("inf")] + [0.0] * 7, 1, None, None, None), (n + 50, [None] * 8, 1, 1, "i", 2), (None, [1.0] * 8, 1, 1, "i", 2),
                   (n + 60, [0.5, 0.25], 1, 1, "i", 2), (n + 70, [], 2, 1, "i", 2), (n + 80, [0.0] * 8, 2, 1, "i", 2)]


@pytest.mark.parametrize("n", [4, 900])
def test_same_as_brute_force(spark, n):
    rows = made_up_vectors(n)
    # A repeated row counts once.
    df = spark.createDataFrame(rows + rows[1:3], SCHEMA)
    got = sorted(tuple(r) for r in mining.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == by_hand(rows, 10)
    assert n < 10 or len(got) > 1000


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
