"""Quality rules whose thresholds follow the data.

Every text gets a few measures (repeated word windows, repeated lines, symbols,
upper-case words, word length). Quantile sketches of the measures are built per
language and source and merged for the languages and the whole corpus. From its median
on, a group's values count as normal as long as they follow one another without a gap; a
measure fails beyond that. So a source of program code may be full of symbols, while
junk that stands apart from its group goes, even where it is frequent. Everything is built
from SQL functions; only measures are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from .common import SPACE, WORD, documents, saved, whole

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Measure -> the gap between two neighbouring percentiles that ends the normal values.
MEASURES = {"symbols_per_word": 0.15, "shouts_per_word": 0.3, "dup_line_share": 0.3,
            "repeat_share": 0.15, "word_length": 1.5}
PERCENTILES = [p / 100 for p in range(50, 100)]
# A group's limit counts as much as its documents, that of its language as much as these.
PRIOR = 200
SKETCH_K = 400


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in ``words``.

    Each window becomes one integer, its hash with the window's position in the low
    bits, so that sorting brings equal windows together and still tells where they
    are. A text of n words keeps 64 - log2(n) bits of hash.
    """
    n = F.size(words)
    mask = F.pow(F.lit(2), F.ceil(F.log2(n + 1))).cast("long") - 1
    high = F.bitwise_not(mask)

    def coded(i: Column) -> Column:
        window = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return window.bitwiseAND(high).bitwiseOR(i.cast("long"))

    codes = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), coded))).otherwise(
        F.array().cast("array<bigint>"))

    def starts(codes: Column) -> Column:
        def twice(code: Column, j: Column) -> Column:
            same = [F.coalesce(F.get(codes, k).bitwiseAND(high) == code.bitwiseAND(high), F.lit(False))
                    for k in (j - 1, j + 1)]
            return same[0] | same[1]
        return F.sort_array(F.transform(F.filter(codes, twice), lambda c: c.bitwiseAND(mask)))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, j: F.least(F.lit(3), s - F.coalesce(F.get(starts, j - 1), F.lit(-3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, k: total + k)

    return bound(bound(codes, starts), covered)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and measures of every text: doc_id, lang, source, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words and the columns named in MEASURES (null
    for a text without a word). A null text counts as empty."""
    text = F.col("text")
    split = docs.select("doc_id", "lang", "source", whole().alias("text")).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), 0)).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    words, lines = F.col("words"), F.col("lines")
    counted = split.select(
        "doc_id", "lang", "source",
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - F.length(F.regexp_replace(text, f"{SPACE}+", "")) ).alias("_spaces"),
        F.length(text).alias("_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).alias("_shouts"),
        F.size(lines).alias("_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"))
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    return counted.select(
        "doc_id", "lang", "source", "n_words", (F.col("_chars") - F.col("_spaces")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("_shouts") / n).alias("shouts_per_word"),
        (F.col("n_dup_lines") / F.when(n > 0, F.col("_lines"))).alias("dup_line_share"),
        (F.col("n_repeat_words") / n).alias("repeat_share"),
        ((F.col("_chars") - F.col("_spaces")) / n).alias("word_length"))


def thresholds(rows: DataFrame) -> DataFrame:
    """Upper limits per (lang, source): one column ``max_<measure>`` each.

    Limits of groups are drawn towards those of their language, and these towards the
    corpus, the more the fewer documents they have. Null languages and sources are groups
    of their own.
    """
    groups = saved(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES]), "quality-sketches")

    def limit(sketch: Column, gap: float) -> Column:
        values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, PERCENTILES)))
        return F.aggregate(values, F.get(values, F.lit(0)), lambda top, v: F.when(v <= top + gap, v).otherwise(top)) + gap

    def drawn(own: Column, docs: Column, wider: Column) -> Column:
        return (docs * own + PRIOR * wider) / (docs + PRIOR)

    language, corpus = Window.partitionBy("lang"), Window.partitionBy()
    merged = groups.select("lang", "source", "docs", F.sum("docs").over(language).alias("lang_docs"), *[
        F.struct(F.col(m).alias("own"), F.kll_merge_agg_double(m).over(language).alias("language"),
                 F.kll_merge_agg_double(m).over(corpus).alias("corpus")).alias(m) for m in MEASURES])
    return merged.select("lang", "source", *[
        drawn(limit(F.col(f"{m}.own"), gap), F.col("docs"),
              drawn(limit(F.col(f"{m}.language"), gap), F.col("lang_docs"), limit(F.col(f"{m}.corpus"), gap))).alias(f"max_{m}")
        for m, gap in MEASURES.items()])


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every document with base_failed and kept.

    base_failed: under MIN_WORDS words, or more than MAX_REPEAT_PERCENT of the words
    in repeated windows. kept: not base_failed and every measure within the limits
    of its language and source. The limits come from documents that pass the base
    rules. An empty table gives an empty result.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(measured(docs).withColumn("base_failed", base), "quality-measures")
    limits = saved(thresholds(rows.filter(~F.col("base_failed"))), "quality-limits").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[f"max_{m}" for m in MEASURES])
    on = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    good = F.lit(True)
    for m in MEASURES:
        good = good & F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return rows.join(limits, on, "left").withColumn("kept", ~F.col("base_failed") & good).drop("_lang", "_source")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document, with its counts."""
    return judged(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)
