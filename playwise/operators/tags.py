"""Tags: loading the tag file, attaching tags to ratings, scoring and ranking per tag."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_TAG
from ..functions.columns import lang_order, round_half_even_ratio
from .topn import top_n


def _split_trimmed(c):
    return F.transform(F.split(F.col(c), ":", -1), lambda e: F.trim(e))


def usable_tags():
    """The non-empty tag ids of a tag-file row, trimmed."""
    return F.filter(_split_trimmed("tagids"), lambda e: e != "")


def tag_long_form(game_tags: DataFrame) -> DataFrame:
    """(gid, lang, tag, pos, name): tag ids split on ':', trimmed, empty ones dropped;
    pos = first position among the kept ids; name = tag name at that position.
    Repeated rows are copies and count once."""
    t = game_tags.dropDuplicates(["gid", "lang"])
    s = t.select("gid", "lang", usable_tags().alias("ids"), _split_trimmed("tagnames").alias("names"))
    e = s.select("gid", "lang", "ids", "names", F.explode(F.array_distinct("ids")).alias("tag"))
    pos = F.array_position("ids", F.col("tag")).cast("int")
    return e.select("gid", "lang", "tag", pos.alias("pos"), F.try_element_at("names", pos).alias("name"))


def tagless_rows(game_tags: DataFrame) -> DataFrame:
    """Distinct tag-file rows without a usable tag id, counted by the loader."""
    t = game_tags.dropDuplicates(["gid", "lang"])
    return t.filter(F.size(usable_tags()) == 0)


def resolve_tag_languages(pairs: DataFrame, long_tags: DataFrame) -> DataFrame:
    """For each (gid, lang) the language whose tags it uses: its own when the game
    has tags there, else the game's first language with tags (served languages in
    their order, then others by code), else null (the game has no tags)."""
    langs = long_tags.select("gid", "lang").distinct()
    fallback = langs.groupBy("gid").agg(
        F.min_by("lang", F.struct(lang_order("lang").alias("o"), F.col("lang").alias("l"))).alias("fallback_lang"))
    own = langs.withColumn("has_own", F.lit(True))
    r = pairs.join(own, ["gid", "lang"], "left").join(fallback, "gid", "left")
    return r.select("gid", "lang", F.when(F.col("has_own"), F.col("lang")).otherwise(F.col("fallback_lang"))
                    .alias("tag_lang"))


def tags_of_pairs(pairs: DataFrame, long_tags: DataFrame) -> DataFrame:
    """(gid, lang, tag) for each (gid, lang) pair; the default tag for untagged games."""
    r = resolve_tag_languages(pairs, long_tags)
    t = long_tags.select("gid", F.col("lang").alias("tag_lang"), "tag")
    tagged = r.join(t, ["gid", "tag_lang"], "left")
    return tagged.select("gid", "lang", F.coalesce(F.col("tag"), F.lit(DEFAULT_TAG)).alias("tag"))


def play_tags(merged: DataFrame, long_tags: DataFrame) -> DataFrame:
    """One row per merged rating row and tag of its (gid, lang)."""
    pairs = merged.select("gid", "lang").distinct()
    tags = tags_of_pairs(pairs, long_tags)
    return merged.join(tags, ["gid", "lang"]).select("uid", "gid", "lang", "rate", "tag")


def user_tag_sums(plays: DataFrame) -> DataFrame:
    """(uid, tag, times, sum_x): plays and summed milli-ratings, the input of scores and top tags."""
    return plays.groupBy("uid", "tag").agg(F.count(F.lit(1)).alias("times"), F.sum(F.round(F.col("rate") * 1000).cast("bigint")).alias("sum_x"))


def user_tag_scores(sums: DataFrame) -> DataFrame:
    """(uid, tag, times, score): score = mean rate, rounded half-even to 3 decimals,
    computed exactly from milli-ratings."""
    return sums.select("uid", "tag", "times", (round_half_even_ratio("sum_x", "times") / F.lit(1000.0)).alias("score"))


def user_top_tags(sums: DataFrame, n: int) -> DataFrame:
    top = top_n(sums.select("uid", "tag", "times"), "uid", [F.col("times").desc(), F.col("tag")], n, "rank")
    return top.select("uid", "tag", "times", F.col("rank").cast("int").alias("rank"))


def tag_game_plays(plays: DataFrame) -> DataFrame:
    return plays.groupBy("tag", "gid").agg(F.count(F.lit(1)).alias("plays"))


def tag_ranking(plays: DataFrame, minis: DataFrame, share: Fraction, minimum: int) -> DataFrame:
    """Mini games per tag by plays (rows), keeping the first
    max(ceil(share * n), min(n, minimum)) of the n games, ties by gid."""
    counts = tag_game_plays(plays.join(minis, "gid", "left_semi"))
    n = counts.groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
    share = Fraction(share)
    keep = F.greatest(F.floor((F.col("_n") * share.numerator + (share.denominator - 1)) / share.denominator),
                      F.least(F.col("_n"), F.lit(minimum)))
    ranked = counts.join(n, "tag")
    w = Window.partitionBy("tag").orderBy(F.col("plays").desc(), F.col("gid"))
    ranked = ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= keep)
    return ranked.select("tag", "gid", "plays", F.col("rank").cast("int").alias("rank"))


def tag_prefs(scores: DataFrame) -> DataFrame:
    """Tag scores as preferences (uid, gid = tag, x = score in thousandths)."""
    return scores.select("uid", F.col("tag").alias("gid"), F.round(F.col("score") * 1000).cast("bigint").alias("x"))
