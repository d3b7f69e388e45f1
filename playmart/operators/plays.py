"""Plays and play counts derived from the deduplicated listening history.

Polls overlap, so the same play can be ingested many times. Plays are deduplicated on user, item
and timestamp, where the item is a track id, an artist key, or an artist and title key pair.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from playmart.functions.text import has_text, name_key
from playmart.functions.times import timestamp_ntz_literal

# Lookback in days for each chart period; "overall" has no lower bound.
PERIOD_DAYS = {
    "overall": None,
    "7day": 7,
    "1month": 30,
    "3month": 90,
    "6month": 180,
    "12month": 365,
}


def select_track_records(history: DataFrame) -> DataFrame:
    """Select user, track id and play time from complete records, keeping duplicates."""
    is_complete = isnotnull("track_id") & isnotnull("played_at")
    return history.filter(is_complete).select("user_id", "track_id", "played_at")


def select_artist_records(history: DataFrame) -> DataFrame:
    """Select user, artist key and play time from complete records, keeping duplicates."""
    complete_df = history.filter(has_text("artist_name") & isnotnull("played_at"))
    return complete_df.select(
        "user_id", name_key("artist_name").alias("artist_key"), "played_at"
    )


def get_track_plays(history: DataFrame) -> DataFrame:
    """Return deduplicated track plays."""
    return select_track_records(history).distinct()


def artist_plays(history: DataFrame) -> DataFrame:
    """Return deduplicated artist plays, including those without a track id."""
    return select_artist_records(history).distinct()


def get_title_plays(history: DataFrame) -> DataFrame:
    """Return deduplicated plays by reported artist and title, so re-releases count together."""
    is_complete = (
        has_text("artist_name") & has_text("track_name") & isnotnull("played_at")
    )
    keys = [
        name_key("artist_name").alias("artist_key"),
        name_key("track_name").alias("track_key"),
    ]
    return history.filter(is_complete).select("user_id", *keys, "played_at").distinct()


def listens(history: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, track_id)`` pairs with at least one play."""
    return select_track_records(history).select("user_id", "track_id").distinct()


def count_user_plays(plays: DataFrame, *item_keys: str) -> DataFrame:
    """Compute ``playcount`` per user and item."""
    return plays.groupBy("user_id", *item_keys).agg(count("*").alias("playcount"))


def aggregate_item_totals(user_counts: DataFrame, *item_keys: str) -> DataFrame:
    """Roll up ``count_user_plays`` output to ``playcount`` and distinct ``listeners`` per item."""
    return user_counts.groupBy(*item_keys).agg(
        F.sum("playcount").alias("playcount"), count("*").alias("listeners")
    )


def compute_play_stats(plays: DataFrame, *item_keys: str) -> DataFrame:
    """Compute ``playcount`` and distinct ``listeners`` per item."""
    return aggregate_item_totals(count_user_plays(plays, *item_keys), *item_keys)


def in_period(period: str, as_of: datetime) -> Column:
    """Check whether ``played_at`` falls in the chart period ending at ``as_of``, inclusive."""
    if period not in PERIOD_DAYS:
        raise ValueError(
            f"unknown period {period!r}; choose from {', '.join(PERIOD_DAYS)}"
        )
    played_at = col("played_at")
    days = PERIOD_DAYS[period]
    within_cutoff = played_at <= timestamp_ntz_literal(as_of)
    return (
        within_cutoff
        if days is None
        else within_cutoff
        & (played_at > timestamp_ntz_literal(as_of - timedelta(days)))
    )
