"""The prefix trie against a plain Python trie, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from playwise.llm.prefix_trie import NodeTable, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth int"


def by_hand(turns: list[tuple], conversations: set[int]) -> list[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        role, text = role or "", text or ""
        content = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        said[conv].append((turn is not None, turn or 0, content, role, text))
    paths = {c: tuple((t[3], t[4]) for t in sorted(said[c])) for c in conversations}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)

    def under(top):
        return [p for p in members if p[:len(top)] == top]

    children = {p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in members) for p in members}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], sum(not children[q] for q in under(p)),
                   sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in under(p) if q),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == p).encode()).hexdigest())
                  for p, m in members.items())


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_same_as_a_plain_trie(spark, batch_rows):
    """Also when conversations are cut into batches of three rows."""
    rng = random.Random(5)
    # Made-up turns: few different ones, so that beginnings are shared.
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "c", None]), "n", 0) for c in range(60) for t in range(rng.randrange(7))]
    turns += [(7, None, "user", "first of all", "n", 0), (7, 2, "user", "same turn", "n", 0), (7, 2, "user", "same turn", "n", 0)]
    # A long conversation, and copies of it.
    turns += [(c, t, "user", f"word {t}", None, None) for c in (100, 101, 102) for t in range(40)]
    ids = {t[0] for t in turns} | {-5, 900}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        df = prefix_trie(spark.createDataFrame(turns + [(None, 1, "user", "nobody", "n", 0)], SCHEMA),
                         spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
        assert found(df) == by_hand(turns, ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_table_is_minimal_and_knows_strangers():
    digests = np.frombuffer(b"".join(hashlib.md5(str(i).encode()).digest() for i in range(5000)), np.uint64).reshape(-1, 2)
    table = NodeTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert set(table.slots(digests[4000:])) == {-1}
