"""Build the global, genre and per-user charts and save them as snapshots in one run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    lit,
    struct,
)

from playmart.functions.times import to_epoch_seconds
from playmart.operators.artists import get_latest_profiles_by_name, with_artist_key
from playmart.operators.charts import chart, tag_chart, user_chart
from playmart.operators.joins import union_all
from playmart.operators.plays import artist_plays, compute_play_stats, get_track_plays
from playmart.operators.ranking import top_k
from playmart.schemas import MAIN_GENRES
from playmart.session import checkpoint
from playmart.sources.exports import write_snapshot

# Maximum entries per chart, and the period that the per-user charts cover.
GLOBAL_LIMIT = 100
GENRE_LIMIT = 50
DETAILS_LIMIT = 10
RECENT_LIMIT = 100
USER_LIMIT = 50
USER_PERIOD = "1month"


def save_chart_bundle(
    history: DataFrame,
    raw_tracks: DataFrame,
    profiles: DataFrame,
    output_dir: str,
    run_time: datetime,
    as_of: datetime,
    genres: Sequence[str] = MAIN_GENRES,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Save every chart as of ``as_of`` for ``user_ids`` (default: all) and return the entries.

    With three charts per user, one directory per chart would not scale. The charts instead share
    two snapshots, ``chart_lists`` and ``artist_details``, with each chart sorted within one file.
    The ``manifest`` snapshot, written last, maps each chart to its file. Empty charts are omitted.
    All three snapshots are timestamped with ``run_time``.
    """
    epoch = to_epoch_seconds(run_time)
    track_plays_df = get_track_plays(history)
    artist_plays_df = artist_plays(history)
    track_stats = checkpoint(compute_play_stats(track_plays_df, "track_id"))
    top_artists = checkpoint(
        chart(
            compute_play_stats(artist_plays_df, "artist_key"),
            "artist_key",
            GLOBAL_LIMIT,
        )
    )
    if user_ids is not None:
        user_filter = col("user_id").isin(list(user_ids))
        track_plays_df = track_plays_df.filter(user_filter)
        artist_plays_df = artist_plays_df.filter(user_filter)

    genre_charts = tag_chart(track_stats, raw_tracks, GENRE_LIMIT, genres)
    entries = (
        _select_chart_entries(
            chart(track_stats, "track_id", GLOBAL_LIMIT), lit("top_tracks"), "track_id"
        )
        .union(_select_chart_entries(top_artists, lit("top_artists"), "artist_key"))
        .union(
            _select_chart_entries(
                genre_charts, format_string("genre_%s_tracks", "tag"), "track_id"
            )
        )
        .union(_build_user_charts(track_plays_df, artist_plays_df, as_of))
    )
    if track_stats.isEmpty() and top_artists.isEmpty():
        return entries

    partitioned_df = entries.repartition("dataset").sortWithinPartitions(
        "dataset", "chart_rank"
    )
    snapshots = [write_snapshot(partitioned_df, output_dir, "chart_lists", epoch)]
    details = checkpoint(_get_artist_details(top_artists, profiles))
    if not details.isEmpty():
        snapshots.append(write_snapshot(details, output_dir, "artist_details", epoch))
    entries_with_path = union_all(
        df.select(*entries.columns, "_metadata.file_path") for df in snapshots
    )
    manifest = entries_with_path.groupBy("dataset", "file_path").agg(
        count("*").alias("entries")
    )
    write_snapshot(manifest, output_dir, "manifest", epoch)
    return entries_with_path.drop("file_path")


def _select_chart_entries(
    ranked_df: DataFrame, dataset: Column, item_col: str, *extra_cols: str
) -> DataFrame:
    return ranked_df.select(
        dataset.alias("dataset"),
        "chart_rank",
        col(item_col).alias("item"),
        "playcount",
        *extra_cols
    )


def _build_user_charts(
    track_plays_df: DataFrame, artist_plays_df: DataFrame, as_of: datetime
) -> DataFrame:
    def build_dataset_name(chart_type: str) -> Column:
        return concat_ws("_", lit("user"), "user_id", lit(chart_type))

    def build_monthly_chart(
        plays: DataFrame, item_col: str, chart_type: str
    ) -> DataFrame:
        return _select_chart_entries(
            user_chart(plays, item_col, as_of, USER_LIMIT, [USER_PERIOD]),
            build_dataset_name(chart_type),
            item_col,
        )

    recency_order = [desc("played_at"), "track_id"]
    recent_plays = top_k(
        track_plays_df, ["user_id"], recency_order, RECENT_LIMIT, "chart_rank"
    )
    recent_plays = recent_plays.withColumn("playcount", lit(None).cast("long"))
    return (
        build_monthly_chart(track_plays_df, "track_id", "top_tracks")
        .union(build_monthly_chart(artist_plays_df, "artist_key", "top_artists"))
        .union(
            _select_chart_entries(
                recent_plays, build_dataset_name("recent_tracks"), "track_id"
            )
        )
    )


def _get_artist_details(top_artists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join the top-ranked artists to their latest profiles, preserving their chart ranks."""
    top_ranked_df = broadcast(top_artists.filter(col("chart_rank") <= DETAILS_LIMIT))
    matched_profiles = with_artist_key(profiles).join(
        top_ranked_df, "artist_key", "left_semi"
    )
    latest_profiles = get_latest_profiles_by_name(matched_profiles).select(
        "artist_key", struct(*profiles.columns).alias("profile")
    )
    details = latest_profiles.join(top_ranked_df, "artist_key")
    return _select_chart_entries(
        details, lit("artist_details"), "artist_key", "profile"
    )
