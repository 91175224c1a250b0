"""De-duplication, quality rules and mixing against brute force on small, odd tables."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sf_dir
from playwise.llm import exact_dedup, mixing, near_dedup, quality_rules
from playwise.llm.common import documents

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, target double"
# Made-up documents: nulls, empty texts, repeated rows, a repeated id, extra columns with common names.
ROWS = [(1, "a b", "en", "s", "k", 0.0), (2, "a b", None, None, None, None), (2, "a b", None, None, None, None),
        (3, None, "en", "s", "k", 1.0), (4, "", "en", "s", "k", 1.0), (None, "a b", "en", "s", "k", 1.0),
        (5, "A b", "de", "t", "k", 2.0), (5, "other words here", "de", "t", "k", 2.0)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates_same_as_sql(spark):
    folder = sf_dir("sf0.001")
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same(exact_dedup.exact_duplicates(spark, folder), con, exact_dedup.EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("weak", [False, True])
def test_copies_of_odd_rows(odd, weak):
    """Also with a hash under which all texts collide."""
    key = {"key": lambda text: F.lit(b"same")} if weak else {}
    found = exact_dedup.copy_groups(odd, **key).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == collections.Counter([
        (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False),
        (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (5, 5, 1, True)])
    assert sorted((r.doc_id, r.text or "") for r in exact_dedup.one_per_text(odd).collect()) == [
        (2, "a b"), (4, ""), (5, "A b"), (5, "other words here")]


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.copy_groups, exact_dedup.one_per_text, near_dedup.near_duplicate_classes,
                near_dedup.one_per_class, quality_rules.judged, mixing.mix_documents):
        assert job(empty).count() == 0, job.__name__


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_find_every_link(spark):
    folder = sf_dir("sf0.01")
    texts = {r.doc_id: shingles(r.text or "") for r in documents(spark, folder).collect()}
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, folder).collect()}
    assert classes.keys() == texts.keys()
    holders = collections.defaultdict(list)
    for doc, own in texts.items():
        for shingle in own:
            holders[shingle].append(doc)
    pairs = {p for docs in holders.values() for p in itertools.combinations(docs, 2)}
    similar = {(a, b): len(texts[a] & texts[b]) / len(texts[a] | texts[b]) for a, b in pairs}
    assert sum(j >= 0.8 for j in similar.values()) > 50
    assert not [p for p, j in similar.items() if j >= 0.8 and classes[p[0]] != classes[p[1]]]
    # Documents that share little with anything are alone.
    most = collections.Counter()
    for (a, b), j in similar.items():
        most[a], most[b] = max(most[a], j), max(most[b], j)
    sizes = collections.Counter(classes.values())
    assert all(sizes[classes[doc]] == 1 for doc in texts if most[doc] < 0.6)


def test_a_shared_passage_hides_no_near_duplicate(spark):
    # Made-up texts: 2,000 share most of their words but are not similar enough; 100 have a near-copy.
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    passage = words(170)
    texts = [passage + words(30) for _ in range(2000)]
    texts += [text[:-20] + words(20) for text in texts[:100]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: i % 2000 for i in range(2100)}


def test_open_texts_meet_every_similar_text(spark):
    # Made-up families: each text changes some words of its family's, a third of the family is one class.
    draw = random.Random(7)
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    rows = []
    for family in range(12):
        base = words(150) + ["again"] * (family % 3)
        for member in range(15):
            text = list(base)
            for place in draw.sample(range(150), draw.randrange(6)):
                text[place] = words(1)[0]
            key = bytes([family, member])
            rows.append((key, " ".join(text), bytes([family, 0]) if member % 3 == 0 else key))
    texts = spark.createDataFrame(rows, "key binary, text string, label binary")
    weights = near_dedup.Weights(near_dedup.document_frequencies(texts), len(rows))
    met = [(bytes(r.a), bytes(r.b)) for r in near_dedup.unsettled_pairs(texts, weights).collect()]
    own = {key: shingles(text) for key, text, _ in rows}
    label = {key: label for key, _, label in rows}
    similar = {(a, b) for a, b in itertools.combinations(sorted(own), 2)
               if label[a] != label[b] and len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b])}
    assert len(similar) > 200 and len(met) == len(set(met))
    assert similar <= set(met) and all(label[a] != label[b] for a, b in met)


def test_near_duplicates_of_odd_rows(odd):
    found = {(r.doc_id, r.class_id) for r in near_dedup.near_duplicate_classes(odd).collect()}
    # "A b" and "a b" have the same words; null and empty texts are copies.
    assert found == {(1, 1), (2, 1), (None, 1), (5, 1), (3, 3), (4, 3), (5, 5)}
    assert near_dedup.one_per_class(odd).count() == 3


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark):
    # Made-up texts with odd white space, repeats and characters outside the basic plane.
    texts = [None, "", " \n\t", "a", "a b c a b c", "a a a a a", "x\x0by\x1cz w", "é# 😀|\n\né# 😀|\nb\r\nb\r\n",
             "one two three one two three four one two", "p q r s " * 40]
    odd = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    for docs in (odd, documents(spark, sf_dir("sf0.001"))):
        want = {r.doc_id: counts(r.text) for r in docs.collect()}
        got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.judged(docs).collect()}
        assert got == want


def test_mixture_meets_its_targets(spark):
    rows = mixing.source_mixture(spark, sf_dir("sf0.01")).collect()
    total = sum(r["size"] for r in rows)
    sources = collections.defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    # Water filling by repeated sharing.
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sources))}
    cap = {s: 3 * sum(r["size"] for r in own) for s, own in sources.items()}
    target, free, left = {}, set(sources), float(total)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > cap[s]}
        for s in full or free:
            target[s] = cap[s] if full else weight[s] * share
        left -= sum(cap[s] for s in full)
        free = free - full if full else set()
    for source, own in sources.items():
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r["size"] for r in own)
        assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] for r in own if r["size"])
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixing.source_mixture(spark, sf_dir("sf0.01")).collect()}


def test_small_sources_are_capped(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 1480 * 2 / 3, "c": 1480 / 3, None: 0.0})


def test_quality_limits_follow_the_source(spark):
    """Made-up sources: program code with symbols in most texts, and prose, of which every
    third text is junk full of symbols. Limits and verdicts equal a plain version."""
    words = [f"word{k}" for k in range(100)]
    share = {("code", i): i % 80 for i in range(400)} | {("prose", i): 0 if i % 3 else 250 for i in range(399)} | {(None, 0): 90, (None, 1): 0}
    texts = [(k, " ".join(words) + " " + "#" * n, "en", source) for k, ((source, _), n) in enumerate(share.items())]
    docs = spark.createDataFrame([*texts, *texts[:1]], "doc_id bigint, text string, lang string, source string")
    got = quality_rules.judged(docs).collect()

    measured, gap = collections.defaultdict(list), quality_rules.MEASURES["symbols_per_word"]
    for _, text, _, source in [*texts, *texts[:1]]:
        measured[source].append(text.count("#") / len(text.split()))

    def limit(values):
        percentiles = np.quantile(values, quality_rules.PERCENTILES, method="inverted_cdf")
        top = percentiles[0]
        for v in percentiles:
            top = v if v <= top + gap else top
        return top + gap

    everything, prior = [v for values in measured.values() for v in values], quality_rules.PRIOR
    wanted = {s: (len(v) * limit(v) + prior * limit(everything)) / (len(v) + prior) for s, v in measured.items()}
    for row in got:
        assert row.max_symbols_per_word == pytest.approx(wanted[row.source], abs=0.02)
        assert row.kept == (row.symbols_per_word <= row.max_symbols_per_word)
    assert len(got) == len(texts) + 1 and wanted["code"] > wanted["prose"] + 0.2
    assert all(r.kept for r in got if r.source == "code")
    assert all(r.kept == (r.n_symbols == 0) for r in got if r.source == "prose")
