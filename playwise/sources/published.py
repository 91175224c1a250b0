"""Published recommendation lists: ``[{"gid": score}, ...]`` per owner and kind.

A list is accepted when its whole text is one strict JSON array whose elements are all
one-key objects; anything else is quarantined by list id. Rule lists (kind game_rule)
carry ``"confidence-support"`` strings as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_KIND = "game_rule"
USER_KINDS = ("user_cf", "user_tag")
KINDS = ("user_cf", "user_tag", "game_sim", "game_rule")


# Standard JSON only: double quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _array(element: str):
    """recs as one JSON array of ``element``, or null. The parser stops after the first
    value of a text; inside another array, text that follows the list is an error."""
    whole = F.from_json(F.concat(F.lit("["), F.col("recs"), F.lit("]")), f"array<array<{element}>>", STRICT)
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def accepted():
    """Whether recs as a whole is a JSON array of one-key objects."""
    arr = _array("map<string,string>")
    ok = arr.isNotNull() & F.forall(arr, lambda m: F.coalesce(F.size(m) == 1, F.lit(False)))
    return F.coalesce(ok, F.lit(False))


def _parsed(lists: DataFrame) -> DataFrame:
    return lists.withColumn("_arr", _array("map<string,string>")).withColumn("_ok", accepted())


def malformed_lists(lists: DataFrame) -> DataFrame:
    """Quarantine: lists whose text is not a JSON array of one-key objects."""
    return _parsed(lists).filter(~F.col("_ok")).select("list_id", "kind", "id", "recs")


def list_elements(lists: DataFrame) -> DataFrame:
    """One row per element of each accepted list: (list_id, kind, id, pos, gid, score, support).

    score is the value as a number; for rule lists the confidence before the '-',
    and support the integer after it (null for other kinds). Repeats inside a list
    stay as separate rows; empty lists give nothing.
    """
    p = _parsed(lists).filter(F.col("_ok"))
    e = p.select("list_id", "kind", "id", F.posexplode("_arr").alias("_i", "_m"))
    key = F.map_keys("_m")[0]
    val = F.map_values("_m")[0]
    is_rule = F.col("kind") == RULE_KIND
    score = F.when(is_rule, F.substring_index(val, "-", 1)).otherwise(val).try_cast("double")
    support = F.when(is_rule, F.substring_index(val, "-", -1).try_cast("bigint"))
    return e.select("list_id", "kind", "id", (F.col("_i") + 1).cast("int").alias("pos"),
                    key.alias("gid"), score.alias("score"), support.alias("support"))


def list_lengths(lists: DataFrame) -> DataFrame:
    """Length of each list that is a JSON array, whatever its elements are (repeats counted)."""
    n = F.size("_arr").cast("int")
    return lists.withColumn("_arr", _array("string")).filter(F.col("_arr").isNotNull()).select(
        "list_id", "kind", "id", n.alias("n"), (n > 20).alias("is_long"))
