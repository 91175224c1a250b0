"""How a stored log is split for the streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from playwise.streaming import replay


def test_a_chunk_is_staged_in_files_that_many_tasks_can_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "STAGED_FILE_ROWS", 10)
    log = spark.range(0, 95, 1, 1).select("id", F.timestamp_seconds(F.col("id") + 1_790_000_000).alias("ingest_ts"))
    stored = replay.ArrivalReplay(spark, log, str(tmp_path / "log"))
    files = spark.read.parquet(stored.staged).groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in files) <= 10
    while stored.land_next():
        pass
    assert sorted(row["id"] for row in spark.read.parquet(stored.landing).collect()) == list(range(95))
