"""The action store in storage form: a binary row key per action.

Key layout: 2 bytes action code (ASCII), 8 bytes big-endian signed epoch
milliseconds, the game id, one 0x01 byte, the user id (UTF-8; may be empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "\u0001"


def decode_keys(keys: DataFrame) -> DataFrame:
    """(row_key, action, ts, gid, uid, gt, l, cl): the key split into its parts;
    uid is null when nothing follows the separator."""
    action = F.decode(F.substring("row_key", 1, 2), "UTF-8")
    millis = F.conv(F.hex(F.substring("row_key", 3, 8)), 16, -10).cast("bigint")
    rest = F.split(F.decode(F.substring("row_key", 11, 1 << 30), "UTF-8"), SEPARATOR, 2)
    uid = F.try_element_at(rest, F.lit(2))
    return keys.select("row_key", action.alias("action"), F.timestamp_millis(millis).alias("ts"),
                       F.element_at(rest, 1).alias("gid"),
                       F.when(uid != "", uid).alias("uid"), "gt", "l", "cl")


def encode_key(action, ts, gid, uid):
    """Inverse of :func:`decode_keys` for rows with a user."""
    millis = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return F.concat(F.encode(F.col(action), "UTF-8"), F.unhex(F.lpad(F.hex(millis), 16, "0")),
                    F.encode(F.col(gid), "UTF-8"), F.unhex(F.lit("01")), F.encode(F.col(uid), "UTF-8"))


def keys_containing(keys: DataFrame, needle: bytes) -> DataFrame:
    """Rows whose key contains ``needle`` as a contiguous byte sequence."""
    return keys.filter(F.contains(F.col("row_key"), F.lit(bytearray(needle))))


def rows_with(keys: DataFrame, column: str) -> DataFrame:
    """(row_key, value) of rows where ``column`` is present (an empty string counts)."""
    return keys.filter(F.col(column).isNotNull()).select("row_key", F.col(column).alias("value"))


def rows_of_type(keys: DataFrame, value: str) -> DataFrame:
    """Rows whose type equals ``value``, and rows without a type (kept, as the
    store's column filter keeps rows lacking the column)."""
    return keys.filter((F.col("gt") == value) | F.col("gt").isNull())
