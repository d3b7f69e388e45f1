"""Track catalogue transformations: deduplication, cleaning, artist credits and albums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    nullif,
    transform,
    when,
)

from playmart.functions.numbers import finite_or_null
from playmart.functions.parsing import parse_release_date
from playmart.functions.text import (
    has_text,
    joined,
    name_key,
    name_keys,
    trimmed,
    trim_or_default,
)
from playmart.operators.ranking import latest_by
from playmart.schemas import AUDIO_COLUMNS

# Placeholders for missing source values.
UNKNOWN_ARTIST = "Unknown Artist"
UNKNOWN_TRACK = "Unknown Track"
UNKNOWN_ALBUM = "Unknown Album"
UNKNOWN_DATE = "Unknown Date"
UNKNOWN_GENRE = "unknown"


def get_latest_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Return the latest catalogue row for each non-null track id, unchanged."""
    return latest_by(raw_tracks.filter(isnotnull("track_id")), ["track_id"], ["row_id"])


def popularity_order(id_column: str = "track_id") -> list[Column]:
    """Return the sort order for resolving duplicate names: most popular first, then lowest id."""
    return [desc_nulls_last("popularity"), asc(id_column)]


def normalise_genre() -> Column:
    """Return the normalised ``genre``, defaulting to ``UNKNOWN_GENRE`` when it is missing."""
    return coalesce(name_key("genre"), lit(UNKNOWN_GENRE))


def clean_tracks(tracks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Clean the latest tracks: trim text, fill defaults, parse dates and null out invalid values.

    ``passthrough_columns`` are appended unchanged.
    """
    names = array_distinct(transform(F.filter("artists", has_text), trimmed))
    popularity = col("popularity")
    duration = col("duration_ms")
    return tracks.select(
        "track_id",
        trim_or_default("track_name", UNKNOWN_TRACK).alias("track_name"),
        coalesce(nullif(joined(names), lit("")), lit(UNKNOWN_ARTIST)).alias("artists"),
        trim_or_default("album", UNKNOWN_ALBUM).alias("album"),
        normalise_genre().alias("genre"),
        parse_release_date("release_date").alias("release_date"),
        when(popularity.between(0, 100), popularity).alias("popularity"),
        when(duration > 0, duration).alias("duration_ms"),
        "is_explicit",
        "music_key",
        "music_mode",
        *[finite_or_null(name).alias(name) for name in AUDIO_COLUMNS],
        *passthrough_columns,
    )


def explode_artist_credits(tracks: DataFrame) -> DataFrame:
    """Explode each track into one row per credited ``artist_key``, including featured artists."""
    return tracks.withColumn("artist_key", explode(name_keys("artists")))


def get_track_tags(raw_tracks: DataFrame) -> DataFrame:
    """Return the distinct ``track_id`` and genre ``tag`` pairs across all catalogue rows."""
    tagged_tracks = raw_tracks.filter(isnotnull("track_id") & has_text("genre"))
    return tagged_tracks.select("track_id", name_key("genre").alias("tag")).distinct()


def aggregate_artist_albums(tracks: DataFrame) -> DataFrame:
    """Return the earliest release date and the track count for each artist and album."""
    return (
        explode_artist_credits(tracks.filter(has_text("album")))
        .groupBy("artist_key", name_key("album").alias("album_key"))
        .agg(
            F.min(trimmed("album")).alias("album"),
            F.min(parse_release_date("release_date")).alias("release_date"),
            count("*").alias("track_count"),
        )
    )
