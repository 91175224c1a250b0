"""Similarities in both directions, and the list of similar games."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playwise.operators.similarity import mirror
from playwise.plans.cf import similar_list


def test_each_similarity_is_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def measured(value):
        worked_out.add(1)
        return value / 4.0
    pairs = spark.createDataFrame([("a", "b", 1), ("a", "c", 2), ("b", "c", 3)], "item_a string, item_b string, c int")
    both = mirror(pairs.select("item_a", "item_b", measured("c").alias("sim")))
    assert both.columns == ["item", "other", "sim"]
    assert {tuple(r) for r in both.collect()} == {("a", "b", 0.25), ("b", "a", 0.25), ("a", "c", 0.5), ("c", "a", 0.5), ("b", "c", 0.75), ("c", "b", 0.75)}
    assert worked_out.value == 3


@pytest.mark.parametrize("threshold, kept", [(0.1, {"d"}), (0.1008, {"d"}), (0.099, {"b", "c", "d"})])
def test_similar_games_are_compared_after_rounding(spark, threshold, kept):
    from playwise.config import DEFAULT
    pearson = spark.createDataFrame([("a", "b", 0.1001), ("a", "c", 0.0996), ("a", "d", 0.1007)], "item_a string, item_b string, sim double")
    minis = spark.createDataFrame([("b",), ("c",), ("d",)], "gid string")
    found = similar_list(pearson, minis, DEFAULT.with_(similar_threshold=threshold))
    assert {r["target"] for r in found.collect()} == kept
