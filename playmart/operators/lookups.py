"""Batch lookups that resolve a whole table of requests at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    split,
)

from playmart.functions.columns import to_one_based
from playmart.functions.numbers import null_to_zero
from playmart.functions.parsing import parse_count
from playmart.functions.text import has_text, joined, name_key, trimmed
from playmart.functions.times import unix_seconds
from playmart.operators.artists import (
    get_latest_profiles_by_name,
    get_latest_records_by_id,
    tag_keys,
    with_artist_key,
)
from playmart.operators.joins import as_of_join, lookup_join
from playmart.operators.plays import compute_play_stats
from playmart.operators.ranking import first_by, running_total
from playmart.operators.tracks import popularity_order, explode_artist_credits
from playmart.session import checkpoint

# Default and maximum number of recent plays returned per request.
DEFAULT_RECENT_PLAYS = 50
MAX_RECENT_PLAYS = 200


def artist_info(
    requests: DataFrame, profiles: DataFrame, artist_plays: DataFrame
) -> DataFrame:
    """Return the latest profile and play statistics for the artist named in each request."""
    request_keys = requests.select(
        "request_id", name_key("query_text").alias("artist_key")
    )
    # Extract nested fields before aggregating, so full biographies are neither read nor shuffled.
    flat_profiles = profiles.withColumns(
        {"bio_summary": col("bio.summary"), "tags": col("tags.tag.name")}
    )
    details = get_latest_profiles_by_name(flat_profiles).select(
        "artist_key",
        "artist_name",
        "mbid",
        joined(tag_keys("tags")).alias("tags"),
        "bio_summary",
    )
    artists = details.join(
        compute_play_stats(artist_plays, "artist_key"), "artist_key", "full"
    )
    return lookup_join(request_keys, artists, ["artist_key"]).select(
        "request_id",
        *details.columns,
        null_to_zero("playcount").alias("playcount"),
        null_to_zero("listeners").alias("listeners"),
    )


def track_info(
    requests: DataFrame, tracks: DataFrame, track_plays: DataFrame
) -> DataFrame:
    """Return the most popular track for each requested title and artist, with play statistics."""
    join_keys = ["artist_key", "track_key"]
    request_keys = requests.select(
        "request_id",
        name_key("artist_name").alias("artist_key"),
        name_key("query_text").alias("track_key"),
    )
    titles = explode_artist_credits(
        tracks.withColumn("track_key", name_key("track_name"))
    )
    top_tracks = first_by(titles, join_keys, popularity_order())
    details = top_tracks.join(
        compute_play_stats(track_plays, "track_id"), "track_id", "left"
    ).select(
        *join_keys,
        "track_id",
        "track_name",
        "album",
        "popularity",
        null_to_zero("playcount").alias("playcount"),
        null_to_zero("listeners").alias("listeners"),
    )
    return lookup_join(request_keys, details, join_keys).drop(*join_keys)


def artists_by_ids(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Explode comma-separated ids, returning each id's position and full latest record, if any."""
    exploded_df = requests.select(
        "request_id", posexplode(split("query_text", ",")).alias("place", "piece")
    )
    requested_ids = exploded_df.filter(has_text("piece")).select(
        "request_id",
        to_one_based("place").alias("list_pos"),
        trimmed("piece").alias("artist_id"),
    )
    joined_df = lookup_join(
        requested_ids, get_latest_records_by_id(records), ["artist_id"]
    )
    return joined_df.withColumn("is_found", isnotnull("record_id"))


def enrich_chart_artists(
    artist_charts: DataFrame, profiles: DataFrame, top_n: int
) -> DataFrame:
    """Join the first ``top_n`` entries of each chart snapshot to the profile as of that snapshot.

    Entries with no matching profile are dropped without re-ranking the rest.
    """
    top_entries = with_artist_key(
        artist_charts.filter(col("list_pos").between(1, top_n))
    )
    entries = top_entries.select("snapshot_epoch", "list_pos", "artist_key").distinct()
    versions = with_artist_key(profiles).select(
        "artist_key",
        "fetched_at",
        "profile_id",
        "artist_name",
        parse_count("stats.listeners").alias("listeners"),
        parse_count("stats.playcount").alias("playcount"),
    )
    seconds_type = "decimal(25,6)"
    snapshot_time = col("snapshot_epoch").cast(seconds_type)
    fetch_time = unix_seconds("fetched_at").cast(seconds_type)
    matched_df = as_of_join(
        entries, versions, ["artist_key"], snapshot_time, fetch_time, "profile_id"
    )
    return matched_df.drop("artist_key", "fetched_at")


def get_recent_plays(requests: DataFrame, track_plays: DataFrame) -> DataFrame:
    """For each request, return the user's latest plays with ``from_ts <= played_at < to_ts``.

    Bounds are Unix seconds; null or 0 means unbounded. To avoid a many-to-many join for users with
    many plays and requests, both are unioned into one timeline, newest first, with a running count
    of plays. Each request is then joined to the plays that follow it by sequence number.
    """
    limit = least(
        coalesce("max_rows", lit(DEFAULT_RECENT_PLAYS)), lit(MAX_RECENT_PLAYS)
    )
    valid_requests = requests.filter(isnotnull("user_id") & (limit > 0)).select(
        "user_id",
        "request_id",
        limit.alias("limit"),
        nullif("from_ts", lit(0)).alias("from_second"),
        nullif("to_ts", lit(0)).alias("second"),
    )
    plays = lookup_join(
        track_plays,
        valid_requests.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    plays = plays.withColumn("second", floor(unix_seconds("played_at")).cast("long"))

    # A request's null played_at sorts it after plays in the same second, making to_ts exclusive.
    order = [
        desc_nulls_first("second"),
        desc_nulls_last("played_at"),
        "track_id",
        "request_id",
    ]
    is_play = isnull("request_id")
    timeline = plays.unionByName(valid_requests, allowMissingColumns=True)
    timeline = checkpoint(
        running_total(timeline, ["user_id"], order, is_play.cast("int"), "number")
    )

    requested_positions = (
        timeline.filter(~is_play)
        .withColumn("list_pos", explode(sequence(lit(1), col("limit").cast("long"))))
        .withColumn("number", col("number") + col("list_pos"))
        .select("user_id", "number", "request_id", "list_pos", "from_second")
    )
    numbered_plays = timeline.filter(is_play).select(
        "user_id", "number", "track_id", "played_at", "second"
    )
    return (
        lookup_join(requested_positions, numbered_plays, ["user_id", "number"], "inner")
        .filter(isnull("from_second") | (col("second") >= col("from_second")))
        .select("request_id", "list_pos", "user_id", "track_id", "played_at")
    )
