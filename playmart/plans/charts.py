"""Charts and dashboard metrics computed from the listening history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.chart_bundle import save_chart_bundle
from playmart.operators import charts, engagement
from playmart.operators.plays import (
    PERIOD_DAYS,
    artist_plays,
    select_artist_records,
    compute_play_stats,
    get_track_plays,
)
from playmart.operators.tracks import get_latest_tracks
from playmart.plans.defaults import AS_OF, RUN_TIME, resolve_output_dir
from playmart.schemas import MAIN_GENRES
from playmart.sources.tables import InputTables
from playmart.sources.versioned import publish


def top_tracks(spark: SparkSession, data_dir: str, *, limit: int = 50) -> DataFrame:
    """Rank the top tracks by all-time play count.

    Ties are broken by highest listener count, then lowest id. Tracks missing from the catalogue are
    ranked with a null title.
    """
    tables = InputTables(spark, data_dir)
    stats = compute_play_stats(get_track_plays(tables["user_history"]), "track_id")
    return charts.with_track_names(
        charts.chart(stats, "track_id", limit), tables["raw_tracks"]
    )


def top_artists(spark: SparkSession, data_dir: str, *, limit: int = 50) -> DataFrame:
    """Rank the top artists by all-time play count.

    Plays are grouped by the artist's name key, so those without a track id are included.
    """
    stats = compute_play_stats(
        artist_plays(InputTables(spark, data_dir)["user_history"]), "artist_key"
    )
    return charts.chart(stats, "artist_key", limit)


def artist_top_tracks(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank each artist's top tracks by play count.

    Tracks are grouped by name key rather than by id, so a song's re-releases are counted together.
    """
    return charts.artist_title_chart(
        InputTables(spark, data_dir)["user_history"], limit
    )


def tag_top_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 50,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Rank the top tracks by play count for each genre tag, optionally filtered to ``tags``.

    A track listed under several genres contributes its full play count to each.
    """
    tables = InputTables(spark, data_dir)
    stats = compute_play_stats(get_track_plays(tables["user_history"]), "track_id")
    ranked_tracks = charts.tag_chart(stats, tables["raw_tracks"], limit, tags)
    return charts.with_track_names(ranked_tracks, tables["raw_tracks"])


def market_top_tracks(
    spark: SparkSession, data_dir: str, *, market: str = "VN", limit: int = 10
) -> DataFrame:
    """Rank each artist's top tracks by play count within one country.

    A track counts towards every credited artist, including featured artists.
    """
    tables = InputTables(spark, data_dir)
    tracks = get_latest_tracks(tables["raw_tracks"])
    return charts.market_chart(tables["user_history"], tracks, market, limit)


def user_top_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    periods: Sequence[str] = tuple(PERIOD_DAYS),
    limit: int = 50,
) -> DataFrame:
    """Rank each user's top tracks by play count for each of the ``periods`` ending at ``as_of``.

    Raises ``ValueError`` if a period is not in ``PERIOD_DAYS``.
    """
    plays = get_track_plays(InputTables(spark, data_dir)["user_history"])
    return charts.user_chart(plays, "track_id", as_of, limit, periods)


def user_top_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    periods: Sequence[str] = tuple(PERIOD_DAYS),
    limit: int = 50,
) -> DataFrame:
    """Rank each user's top artists by play count for each of the ``periods`` ending at ``as_of``.

    Raises ``ValueError`` if a period is not in ``PERIOD_DAYS``.
    """
    plays = artist_plays(InputTables(spark, data_dir)["user_history"])
    return charts.user_chart(plays, "artist_key", as_of, limit, periods)


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each artist's play count and rank.

    Returns one row per artist and week with plays in that week or the previous one. Weeks start on
    Monday.
    """
    plays = artist_plays(InputTables(spark, data_dir)["user_history"])
    return charts.weekly_trend(plays, "artist_key")


def play_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard table of plays and listeners by day and genre.

    Distinct listener counts are not additive, so every subtotal is precomputed and labelled
    ``ALL``.
    """
    tables = InputTables(spark, data_dir)
    plays = get_track_plays(tables["user_history"])
    tracks = get_latest_tracks(tables["raw_tracks"])
    metrics = engagement.play_metrics(plays, tracks)
    return publish(metrics, f"{resolve_output_dir(spark, output_dir)}/play_metrics")


def listener_reach_approx(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct listeners per artist and across all artists for each chart period.

    Uses sketches instead of exact distinct counts, so the history is scanned only once.
    """
    records = select_artist_records(InputTables(spark, data_dir)["user_history"])
    return engagement.estimate_listener_reach(records, as_of)


def chart_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    as_of: datetime = AS_OF,
    genres: Sequence[str] = MAIN_GENRES,
    users: Sequence[int] | None = None,
) -> DataFrame:
    """Write all published charts and a manifest in a single run.

    The bundle contains the global and genre charts, the top artists' profiles, and three lists for
    each of ``users``. Returns one row per saved entry. Writing a different set of lists requires a
    new ``run_time``.
    """
    tables = InputTables(spark, data_dir)
    return save_chart_bundle(
        tables["user_history"],
        tables["raw_tracks"],
        tables["artist_profiles"],
        resolve_output_dir(spark, output_dir),
        run_time,
        as_of,
        genres,
        users,
    )
