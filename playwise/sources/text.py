"""Text forms of preferences and baskets, as other tools exchange them.

A preference line is ``user<sep>item<sep>value`` where each separator is a tab or
a comma; a basket line lists items separated by a pattern (spaces by default).
Both are parsed with built-in string functions, one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col

# Separators of a preference line: a tab or a comma.
PREF_SEPARATOR = "[\t,]"
# Separator of a basket line: one or more spaces.
BASKET_SEPARATOR = " +"


def split_pref(line) -> F.Column:
    """The tokens of a preference line, split on every tab or comma."""
    return F.split(col(line), PREF_SEPARATOR, -1)


def prefs_from_text(lines: DataFrame, line: str = "value") -> DataFrame:
    """(uid, gid, x) from lines ``user,item,milli`` (tabs or commas). Lines without
    exactly three tokens, or whose third token is not an integer, are dropped."""
    t = lines.select(split_pref(line).alias("_t"))
    ok = (F.size("_t") == 3) & F.element_at("_t", 3).rlike("^-?[0-9]+$")
    return t.filter(ok).select(F.element_at("_t", 1).alias("uid"), F.element_at("_t", 2).alias("gid"),
                               F.element_at("_t", 3).cast("bigint").alias("x"))


def prefs_to_text(prefs: DataFrame, separator: str = ",") -> DataFrame:
    """One line per pref: ``uid<separator>gid<separator>x``."""
    return prefs.select(F.concat_ws(separator, "uid", "gid", F.col("x").cast("string")).alias("value"))


def baskets_from_text(lines: DataFrame, line: str = "value", pattern: str = BASKET_SEPARATOR) -> DataFrame:
    """(basket, items): the distinct non-empty items of each line, sorted. The
    basket is the lines' ``basket`` column when they have one, else the line text.
    Lines without any item give no basket."""
    key = "basket" if "basket" in lines.columns else line
    items = F.array_sort(F.array_distinct(F.filter(F.split(F.trim(col(line)), pattern), lambda s: s != "")))
    return lines.select(F.col(key).alias("basket"), items.alias("items")).filter(F.size("items") > 0)


def baskets_to_text(baskets: DataFrame, separator: str = " ") -> DataFrame:
    """One line per basket: its items joined by ``separator``."""
    return baskets.select("basket", F.array_join("items", separator).alias("value"))

