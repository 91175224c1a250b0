"""The pipeline from start to end on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, passes string, _size int, _key string, _row int, _found int")


def made_up_rows(labelled: bool) -> list[tuple]:
    rng = random.Random(4)
    words = {"en": ["the", "river", "walks", "quickly", "towards", "house", "with", "many", "green"],
             "de": ["der", "Fluss", "geht", "schnell", "zum", "Haus", "mit", "vielen", "Wegen"]}
    texts = [(lang, " ".join(rng.choice(words[lang]) + str(rng.randrange(50)) for _ in range(60))) for lang in ("en", "de") for _ in range(40)]
    texts += texts[:5] + [("en", texts[7][1] + " more")] + [("en", None), ("en", ""), ("en", "12 + 3")]
    return [(i, t, lang if labelled else None, "s" if i % 3 else None, len(t or ""), "p", 7, "k", i, None) for i, (lang, t) in enumerate(texts)]


@pytest.mark.parametrize("labelled", [True, False])
def test_every_stage_keeps_clean_documents(spark, labelled):
    rows = made_up_rows(labelled)
    docs = spark.createDataFrame(rows, SCHEMA)
    given = {r[0]: r for r in rows}
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
        assert all(tuple(r)[3:] == given[r.doc_id][3:] and r.text == given[r.doc_id][1] for r in docs.collect()), name
        left.append(docs.select("doc_id").distinct().count())
    assert left[:3] == [86, 81, 80]
    assert left[3] > 40


def test_run_packs_the_documents(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame(made_up_rows(True), SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    sequences = corpus_pipeline.run(spark, folder)
    pieces = sequences.select("sequence_id", F.length("ids").alias("bytes"), F.explode("pieces").alias("p")).select("sequence_id", "bytes", "p.*")
    per = pieces.groupBy("sequence_id", "bytes").agg(F.sum("length").alias("tokens")).collect()
    assert per and all(r.bytes == 4 * r.tokens <= 4 * 2048 for r in per)
