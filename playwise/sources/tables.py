"""Reading the raw tables of the batch from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the daily batch, one parquet table each.
TABLES = ("user_actions", "game_catalogue", "game_tags", "tag_dictionary", "tag_game_map",
          "action_keys", "rating_lines", "published_lists")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table. Parquet keeps the schema, so nothing is inferred; column
    pruning and filter pushdown reach the scan because the jobs select and filter
    declaratively."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).user_actions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
