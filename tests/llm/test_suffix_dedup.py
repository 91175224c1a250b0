"""Repeated passages against brute force over all strings, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from playwise.llm import suffix_dedup
from playwise.llm.suffix_dedup import LENGTH, without_repeats

SCHEMA = "doc_id bigint, text string, key string, start int, head string"


def by_hand(texts: list[bytes]) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdefgh  ü") for _ in range(n))

    passage, just_long, too_short = prose(700), "x" + prose(LENGTH)[:LENGTH - 1], "y" + "z" * (LENGTH - 2)
    texts = [prose(300) + passage + prose(100), passage[:400] + prose(50), prose(30) + passage[150:600] + prose(40) + passage[20:330]]
    # Near copies: one letter differs here and there.
    texts += [passage[:i] + "#" + passage[i + 1:] for i in (5, 199, 200, 350, 351, 690)]
    # Passages at the least length and one byte below it, at the ends of texts.
    ascii_passage = "".join(rng.choice("abcdefgh ") for _ in range(LENGTH))
    texts += [ascii_passage + "1", "2" + ascii_passage, ascii_passage[:-1] + "3", "4" + ascii_passage[1:]]
    # Texts that repeat themselves: one letter, short and long periods.
    texts += ["a" * 1000, "a" * (LENGTH + 1), "b" * LENGTH, "line\n" * 100, prose(150) * 3, prose(400) * 2, prose(30) * 7 + prose(300)]
    texts += [None, "", "short", just_long, just_long, too_short, too_short, prose(5000)]
    return texts


@pytest.mark.parametrize("piece,many", [(suffix_dedup.PIECE, suffix_dedup.MANY_BODIES), (256, 2)])
def test_same_as_brute_force(spark, monkeypatch, piece, many):
    """Also when texts are cut into many pieces and most heads have many bodies."""
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)
    monkeypatch.setattr(suffix_dedup, "MANY_BODIES", many)
    texts = made_up_texts()
    rows = [(i, t, "k", 1, None) for i, t in enumerate(texts)]
    got = sorted(tuple(r) for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect())
    want = [(i, *w) for i, w in enumerate(by_hand([(t or "").encode() for t in texts]))]
    assert [(*g[:4], bytes(g[4])) for g in got] == want


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
