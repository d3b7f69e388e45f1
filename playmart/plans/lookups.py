"""Lookup and search queries. Each processes all requests of its kind in ``user_requests``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.times import to_epoch_seconds
from playmart.operators import lookups, tracks
from playmart.operators.artists import get_latest_records_by_id, with_artist_key
from playmart.operators.charts import market_chart
from playmart.operators.joins import lookup_join
from playmart.operators.plays import artist_plays, get_track_plays
from playmart.operators.search import resolve_best_match, search
from playmart.operators.tracks import get_latest_tracks
from playmart.plans.defaults import RUN_TIME, resolve_output_dir
from playmart.session import checkpoint
from playmart.sources.exports import write_snapshot
from playmart.sources.tables import InputTables


def artist_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile, tags, play count and listener count of each requested artist.

    Returns one row per request. Plays are counted even for an artist without a profile.
    """
    tables = InputTables(spark, data_dir)
    plays = artist_plays(tables["user_history"])
    return lookups.artist_info(
        tables.requests("artist_info"), tables["artist_profiles"], plays
    )


def track_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested track by artist and title, with its play statistics.

    If several tracks match, the most popular is used. Unmatched requests get a row of nulls.
    """
    tables = InputTables(spark, data_dir)
    latest_tracks = get_latest_tracks(tables["raw_tracks"])
    plays = get_track_plays(tables["user_history"])
    return lookups.track_info(tables.requests("track_info"), latest_tracks, plays)


def artists_by_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Look up artists by each request's comma-separated ids and save the matches as a snapshot.

    Returns one row per id, in the order requested; ``is_found`` is false for unknown ids.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    results = checkpoint(
        lookups.artists_by_ids(tables.requests("artist_ids"), tables["catalog_artists"])
    )
    matched_artists = results.filter("is_found").drop("is_found")
    write_snapshot(
        matched_artists, output_path, "artists_by_ids", to_epoch_seconds(run_time)
    )
    return results.select(
        "request_id",
        "list_pos",
        "artist_id",
        "is_found",
        "artist_name",
        "popularity",
        col("followers.total").alias("followers"),
    )


def artist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each artist's discography from the catalogue.

    Returns one row per artist and album, including guest appearances, with the earliest release
    date and the track count.
    """
    return tracks.aggregate_artist_albums(
        get_latest_tracks(InputTables(spark, data_dir)["raw_tracks"])
    )


def search_tracks(spark: SparkSession, data_dir: str, *, limit: int = 30) -> DataFrame:
    """Find the tracks whose titles contain each request's query text.

    Results are ranked by match type (exact, prefix, substring), then by popularity.
    """
    tables = InputTables(spark, data_dir)
    latest_tracks = get_latest_tracks(tables["raw_tracks"])
    return search(
        tables.requests("track_search"), latest_tracks, "track_id", "track_name", limit
    )


def search_artists(spark: SparkSession, data_dir: str, *, limit: int = 30) -> DataFrame:
    """Find the artists whose current names contain each request's query text.

    Results are ranked by match type (exact, prefix, substring), then by popularity.
    """
    tables = InputTables(spark, data_dir)
    latest_artists = get_latest_records_by_id(tables["catalog_artists"])
    return search(
        tables.requests("artist_search"),
        latest_artists,
        "artist_id",
        "artist_name",
        limit,
    )


def resolve_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's artist name to its id in the secondary source.

    Uses the best search match. Unmatched requests get a row of nulls.
    """
    tables = InputTables(spark, data_dir)
    requests = tables.requests("artist_search", "artist_info", "artist_recs")
    return resolve_best_match(
        requests,
        get_latest_records_by_id(tables["catalog_artists"]),
        "artist_id",
        "artist_name",
    )


def searched_artist_tracks(
    spark: SparkSession, data_dir: str, *, market: str = "VN", limit: int = 10
) -> DataFrame:
    """Return the most played tracks in ``market`` for the best match of each artist search."""
    tables = InputTables(spark, data_dir)
    latest_artists = get_latest_records_by_id(tables["catalog_artists"])
    best_matches = search(
        tables.requests("artist_search"),
        latest_artists,
        "artist_id",
        "artist_name",
        limit=1,
    )
    charts = market_chart(
        tables["user_history"], get_latest_tracks(tables["raw_tracks"]), market, limit
    )
    return lookup_join(
        with_artist_key(best_matches), charts, ["artist_key"], "inner"
    ).select(
        "request_id", "artist_id", "chart_rank", "track_id", "playcount", "listeners"
    )


def top_artist_details(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Enrich the top artists of each chart snapshot with their profiles as of the snapshot time.

    Entries without a profile at that time are dropped, and the rest keep their original ranks.
    """
    tables = InputTables(spark, data_dir)
    artist_charts = tables["chart_polls"].filter(col("dataset") == "top_artists")
    return lookups.enrich_chart_artists(
        artist_charts, tables["artist_profiles"], places
    )


def user_recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent plays of each request's user, within the requested time range.

    The per-request limit defaults to 50 plays and is capped at 200.
    """
    tables = InputTables(spark, data_dir)
    return lookups.get_recent_plays(
        tables.requests("recent"), get_track_plays(tables["user_history"])
    )
