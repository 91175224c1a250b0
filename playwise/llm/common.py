"""What the corpus operators share: the word pattern, intermediate tables, text keys."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

# A word is a run of characters other than the ASCII white space below.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    It cuts the lineage (a lost executor re-reads files instead of recomputing),
    lets several readers share one computation, and tells Spark the table's size,
    so that a join broadcasts it only when it is below the broadcast threshold.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole(text: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that a task never holds Python copies of
    thousands of texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_key(text: Column) -> Column:
    """128-bit content hash of a text, 16 bytes."""
    return F.unhex(F.md5(text))


def fold(modulus: int) -> Column:
    """crc32 of the decimal doc_id modulo ``modulus``: a stable split of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % F.lit(modulus)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
