"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps;
its result is written as Parquet and read back as the next stage's documents, so a lost
executor never reaches further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playwise.llm import exact_dedup, language_id, mixing, near_dedup, packing
from playwise.llm.common import documents, saved, tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the predicted one.
    If no document is labelled, no language can be learned: then only documents without a
    letter go, and ``lang`` stays null."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), language_id.predicted(model).alias("_found"))
    kept = rows.filter(F.col("_found.lang") != language_id.UNKNOWN)
    return kept.select(F.col("_row").withField("lang", F.col("_found.lang")).alias("_row")).select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.one_per_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one that names the class."""
    return near_dedup.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: sequence_id, token ids and the document pieces in them."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
