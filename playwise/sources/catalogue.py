"""The game catalogue: (gid, gt) with gt ``m`` (mini game) or ``w`` (web game).

A game may be listed under both types; it then counts as mini and as web.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MINI, WEB


def games_of_type(catalogue: DataFrame, gt: str) -> DataFrame:
    """Distinct gids listed with type ``gt``: a one-column allow-list."""
    return catalogue.filter(F.col("gt") == gt).select("gid").distinct()


def mini_games(catalogue: DataFrame) -> DataFrame:
    return games_of_type(catalogue, MINI)


def web_games(catalogue: DataFrame) -> DataFrame:
    return games_of_type(catalogue, WEB)
