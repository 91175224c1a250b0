"""Text forms of preferences and baskets round-trip exactly, malformed lines are
dropped, and only strict JSON counts as a published list."""

from __future__ import annotations

from conftest import rows_of_spark, sf_dir
from playwise.plans import ratings
from playwise.sources import published
from playwise.sources.text import baskets_from_text, prefs_from_text, prefs_to_text


def test_prefs_round_trip(spark):
    prefs = ratings.cf_prefs(spark, sf_dir("sf0.001"))
    for sep in (",", "\t"):
        assert rows_of_spark(prefs_from_text(prefs_to_text(prefs, sep))) == rows_of_spark(prefs)


def test_malformed_pref_lines_dropped(spark):
    # Made-up lines: good ones with either separator, and broken ones.
    lines = spark.createDataFrame([("u1,g1,4167",), ("u2\tg2\t10000",), ("u3,g3",), ("u4,g4,4.5",),
                                   ("u5,g5,1,en",), ("",)], "value string")
    assert rows_of_spark(prefs_from_text(lines)) == [("u1", "g1", 4167), ("u2", "g2", 10000)]


def test_baskets_from_messy_text(spark):
    # Made-up lines: repeats, extra spaces, an empty line.
    lines = spark.createDataFrame([(1, "g2  g1 g2 "), (2, "  "), (3, "g3")], "basket int, value string")
    assert rows_of_spark(baskets_from_text(lines)) == [(1, ["g1", "g2"]), (3, ["g3"])]


def test_published_lists_are_strict_json(spark):
    # Made-up lists: only whole, standard JSON counts.
    texts = ['[{"g1":1.5},{"g2":2}]', '[{"a":1}] junk ]', "[{'a':1}]", "[1,2]", '[{"a":1,"b":2}]', "[]", '[{"a":', None]
    lists = spark.createDataFrame([(i, "user_cf", "u", t) for i, t in enumerate(texts)],
                                  "list_id bigint, kind string, id string, recs string")
    assert {(r.list_id, r.gid) for r in published.list_elements(lists).collect()} == {(0, "g1"), (0, "g2")}
    assert {r.list_id: r.n for r in published.list_lengths(lists).collect()} == {0: 2, 3: 2, 4: 1, 5: 0}
    assert {r.list_id for r in published.malformed_lists(lists).collect()} == {1, 2, 3, 4, 6, 7}
