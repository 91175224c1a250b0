"""Rejected rows land in the quarantine table of their source."""

from __future__ import annotations

import tempfile

from conftest import sf_dir
from playwise.plans import quality, ratings
from playwise.sources.tables import read_table


def test_rows_add_up_and_rejects_are_kept(spark):
    folder, root = sf_dir("sf0.01"), tempfile.mkdtemp(prefix="quarantine-test-")
    report = quality.input_quality_report(spark, folder, root).collect()
    for source in quality.SOURCES:
        own = {r.reason: r.rows for r in report if r.source == source}
        assert sum(own.values()) == read_table(spark, folder, source).count()
        held = spark.read.parquet(f"{root}/{source}").groupBy("reason").count().collect()
        assert {r.reason: r["count"] for r in held} == {reason: n for reason, n in own.items() if reason != quality.OK}
    lines = spark.read.parquet(f"{root}/rating_lines")
    want = ratings.rating_lines_validation(spark, folder)
    assert sorted(tuple(r) for r in lines.select(*want.columns).collect()) == sorted(tuple(r) for r in want.collect())
