"""Parameters of the daily recommendation batch.

Every job takes a :class:`Params`; the defaults are the production settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from fractions import Fraction

# The 13 language codes the product serves, in their canonical order. The order
# matters: a game without tags in a player's language falls back to the first
# language of this list that has tags.
LANGS = ("ar", "de", "en", "es", "fr", "ja", "nl", "pl", "pt", "th", "tr", "tw", "zh")

# Language used for a rating line without a language field or with an empty one.
MISSING_LANG = "en"
# Language used for a rating line whose language is not one of LANGS.
UNKNOWN_LANG = "pt"
# Tag given to a game that has no tag at all.
DEFAULT_TAG = "20000"

# Action codes of the log: heartbeat (one per 5 minutes of play), thumbs-up, thumbs-down.
HEARTBEAT = "hb"
THUMB_UP = "up"
THUMB_DOWN = "do"
VALID_ACTIONS = (HEARTBEAT, THUMB_UP, THUMB_DOWN)

# Catalogue types: mini games are the only ones recommended.
MINI = "m"
WEB = "w"

# Rating of a thumbs-up / thumbs-down, in milli-rating units (rate * 1000).
THUMB_UP_MILLI = 10_000
THUMB_DOWN_MILLI = 1
MAX_MILLI = 10_000


@dataclass(frozen=True)
class Params:
    """Settings of one daily run."""

    # Minutes of play per heartbeat, and minutes that earn the full rating of 10.
    minutes_per_heartbeat: int = 5
    satisfy_minutes: int = 120
    # Days of daily ratings merged into the rating table.
    merge_days: int = 30
    # Collaborative filtering.
    cf_recommendations: int = 30
    max_prefs_per_user: int = 10
    min_points: int = 2
    max_similar_per_item: int = 100
    # Similar-games list.
    similar_items: int = 35
    similar_threshold: float = 0.10
    # Frequent items and pair rules.
    min_support: int = 10
    top_patterns: int = 50
    min_confidence: Fraction = field(default_factory=lambda: Fraction(1, 5))
    # Tags.
    tag_recommendations: int = 5
    user_top_tags: int = 5
    similar_tags: int = 5
    tag_rank_share: Fraction = field(default_factory=lambda: Fraction(3, 10))
    tag_rank_min: int = 35
    games_per_user_tag: int = 20
    # Final lists.
    user_list_size: int = 20
    item_list_size: int = 35
    # Seed of every pseudo-random choice.
    seed: int = 20140701

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()

# Reference date of a run: the run for day D rates D-1 and merges the days before D.
DEFAULT_RUN_DATE = dt.date(2026, 12, 1)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
