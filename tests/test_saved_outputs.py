"""Tables that jobs save beside what they return."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark, sf_dir
from playwise.plans import analyses, cf, tags
from playwise.sources.tables import read_table


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="saved-outputs-test-")


def test_user_tags_are_three_tables(spark, root):
    folder = sf_dir("sf0.001")
    scores = tags.user_tag_scores(spark, folder, root=root)
    assert rows_of_spark(spark.read.parquet(f"{root}/scores")) == rows_of_spark(scores)
    assert rows_of_spark(spark.read.parquet(f"{root}/top_tags")) == rows_of_spark(tags.user_top_tags(spark, folder))
    triples = tags.game_play_tags(spark, folder).select("uid", "tag", "gid", "rate")
    assert rows_of_spark(spark.read.parquet(f"{root}/triples")) == rows_of_spark(triples)


def test_dictionary_sizes(spark, root):
    ids = cf.dense_id_dictionary(spark, sf_dir("sf0.001"), root=root)
    assert {r.kind: r["size"] for r in spark.read.parquet(f"{root}/sizes").collect()} == {
        r.kind: r.last for r in ids.groupBy("kind").agg(F.max("idx").alias("last")).collect()}


def test_snapshot_of_published_lists(spark, root):
    folder = sf_dir("sf0.001")
    found = analyses.publish_fingerprint(spark, folder, "2026-11-30", root)
    saved, given = spark.read.parquet(f"{root}/20261130/lists"), read_table(spark, folder, "published_lists")
    assert rows_of_spark(saved.select(*given.columns)) == rows_of_spark(given)
    assert rows_of_spark(spark.read.parquet(f"{root}/20261130/fingerprint")) == rows_of_spark(found)


def test_new_games_per_day(spark, root):
    games = analyses.catalogue_growth_per_day(spark, sf_dir("sf0.001"), root)
    assert spark.read.parquet(f"{root}/per_day").agg(F.sum("games")).first()[0] == games.count() > 0
