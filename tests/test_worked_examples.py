"""Small test cases with hand-computed results, independent of the reference SQL queries."""

from datetime import date, datetime

import pytest

from playmart.plans import artists, charts, lookups, recommendations
from tests.support import collect_sorted_rows, write_tables

OLD = datetime(2024, 12, 1)
NEW = datetime(2025, 1, 20)


def _make_history(*plays: tuple[int, str, datetime]) -> list[dict]:
    return [
        {"user_id": user, "track_id": name, "artist_name": name, "played_at": played_at}
        for user, name, played_at in plays
    ]


def _make_user_histories(played_at: datetime, **tracks_by_user: str) -> list[dict]:
    """Build one play per letter: ``u1="ab"`` means user 1 plays tracks a and b once each."""
    return _make_history(
        *[
            (int(u[1:]), t, played_at)
            for u, tracks in tracks_by_user.items()
            for t in tracks
        ]
    )


def _make_chart_snapshot(
    epoch: int, *entries: tuple[str | None, str | None]
) -> list[dict]:
    return [
        {
            "dataset": "d",
            "snapshot_epoch": epoch,
            "list_pos": position,
            "artist_name": artist,
            "playcount": playcount,
        }
        for position, (artist, playcount) in enumerate(entries, 1)
    ]


@pytest.fixture
def two_sources(tmp_path) -> str:
    profiles = [
        (1, OLD, "Ann", "m1", "10", "Folk"),
        (2, NEW, " ANN", "m2", "n/a", "Pop "),
        (3, NEW, "Bo", " ", "1,000", None),
    ]
    catalog_records = [
        (1, NEW, "ann", "x", 99, ["pop", "Jazz"]),
        (2, OLD, "Cy", "y", 5, []),
    ]
    catalog_records += [(3, NEW, "Cy", "y", None, ["Ska"])]
    return write_tables(
        tmp_path,
        artist_profiles=[
            {
                "profile_id": n,
                "fetched_at": fetched_at,
                "artist_name": name,
                "mbid": mbid,
            }
            | {"stats": {"listeners": listeners}, "tags": {"tag": [{"name": tag}]}}
            for n, fetched_at, name, mbid, listeners, tag in profiles
        ],
        catalog_artists=[
            {
                "record_id": n,
                "fetched_at": fetched_at,
                "artist_name": name,
                "artist_id": artist_id,
            }
            | {"followers": {"total": followers}, "genres": genres}
            for n, fetched_at, name, artist_id, followers, genres in catalog_records
        ],
        user_history=_make_history(
            (1, "ANN", OLD), (1, "Bo", OLD), (1, "cy", OLD), (1, " ", OLD)
        ),
    )


def test_reconcile_artists(spark, two_sources):
    assert collect_sorted_rows(artists.reconcile_artists(spark, two_sources)) == [
        ("ann", "both", "m2", None, "x", 99, "jazz|pop", True),
        ("bo", "primary_only", None, None, None, None, "", False),
        ("cy", "secondary_only", None, None, "y", None, "ska", False),
    ]


def test_source_fallback(spark, two_sources):
    assert collect_sorted_rows(artists.source_fallback(spark, two_sources)) == [
        ("ann", "primary", 1, "Ann", 10),
        ("bo", "synthetic", None, "bo", None),
        ("cy", "secondary", 2, "Cy", 5),
    ]


def test_trending_artists(spark, tmp_path):
    plays = [(6, "a"), (12, "a"), (7, "b"), (13, "b"), (20, "a")]
    history = _make_history(*[(1, name, datetime(2025, 1, day)) for day, name in plays])
    data_dir = write_tables(tmp_path, user_history=history)
    assert collect_sorted_rows(charts.trending_artists(spark, data_dir)) == [
        (date(2025, 1, 6), "a", 2, 0, 2, 1, None, None),
        (date(2025, 1, 6), "b", 1, 0, 1, 2, None, None),
        (date(2025, 1, 13), "a", 0, 2, -2, None, 1, None),
        (date(2025, 1, 13), "b", 1, 1, 0, 1, 2, 1),
        (date(2025, 1, 20), "a", 1, 0, 1, 1, None, None),
        (date(2025, 1, 20), "b", 0, 1, -1, None, 1, None),
    ]


def test_play_metrics(spark, tmp_path):
    history = _make_history((1, "a", OLD), (1, "a", OLD), (2, "x", OLD), (1, "a", NEW))
    tracks = [
        {"row_id": n, "track_id": "a", "genre": g}
        for n, g in enumerate(["Rock", " POP"])
    ]
    data_dir = write_tables(tmp_path, user_history=history, raw_tracks=tracks)
    assert collect_sorted_rows(charts.play_metrics(spark, data_dir)) == [
        ("2024-12-01", "ALL", 2, 2, 1.0),
        ("2024-12-01", "pop", 1, 1, 1.0),
        ("2024-12-01", "unknown", 1, 1, 1.0),
        ("2025-01-20", "ALL", 1, 1, 1.0),
        ("2025-01-20", "pop", 1, 1, 1.0),
        ("ALL", "ALL", 3, 2, 1.5),
        ("ALL", "pop", 2, 1, 2.0),
        ("ALL", "unknown", 1, 1, 1.0),
    ]


def test_track_info(spark, tmp_path):
    tracks = [("a", "Song", None), ("c", "Song", 5), ("b", "SONG", 5), ("d", "Song", 9)]
    tracks += [("d", "Renamed", 9)]
    requests = [("song ", "BO"), ("renamed", "ann"), ("song", "Cy"), ("song", None)]
    data_dir = write_tables(
        tmp_path,
        raw_tracks=[
            {"row_id": n, "track_id": t, "track_name": name, "artists": ["Ann", "Bo"]}
            | {"popularity": popularity}
            for n, (t, name, popularity) in enumerate(tracks)
        ],
        user_requests=[
            {
                "request_id": n,
                "kind": "track_info",
                "query_text": title,
                "artist_name": artist,
            }
            for n, (title, artist) in enumerate(requests)
        ],
        user_history=_make_history(
            (1, "b", OLD), (1, "b", OLD), (1, "b", NEW), (2, "b", NEW)
        ),
    )
    rows = collect_sorted_rows(
        lookups.track_info(spark, data_dir).drop("track_name", "album", "popularity")
    )
    assert rows == [
        (0, "b", 3, 2),
        (1, "d", 0, 0),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_hybrid_recommendations(spark, tmp_path):
    """For user 9, tracks b and c tie at 0.5: b is closer to a by co-listening, c by audio features."""
    history = _make_user_histories(
        OLD, u1="ab", u2="ab", u3="ab", u4="ac", u5="ac", u9="a"
    )
    energy_by_track = {"a": 0.9, "b": 0.1, "c": 0.8}
    data_dir = write_tables(
        tmp_path,
        user_history=history,
        raw_tracks=[
            {"row_id": ord(t), "track_id": t, "energy": e}
            for t, e in energy_by_track.items()
        ],
        user_requests=[{"request_id": 1, "user_id": 10}],
    )
    assert collect_sorted_rows(
        recommendations.recommend_hybrid(spark, data_dir).filter("user_id >= 5")
    ) == [
        (5, 1, "b", 1.0, "hybrid"),
        (9, 1, "b", 0.5, "hybrid"),
        (9, 2, "c", 0.5, "hybrid"),
        (10, 1, "a", None, "popular"),
        (10, 2, "b", None, "popular"),
        (10, 3, "c", None, "popular"),
    ]


def test_evaluate_recommendations(spark, tmp_path):
    """Users 3 and 4 are evaluated: popularity scores a hit for both, co-listening only for user 3."""
    history = _make_user_histories(OLD, u1="ab", u2="ab", u3="a", u4="c")
    history += _make_user_histories(NEW, u1="a", u3="bz", u4="a", u5="a")
    tracks = [
        {"row_id": ord(t), "track_id": t, "genre": t, "artists": ["Ann"]} for t in "abc"
    ]
    data_dir = write_tables(tmp_path, user_history=history, raw_tracks=tracks)
    assert collect_sorted_rows(
        recommendations.evaluate_recommendations(spark, data_dir)
    ) == [
        ("collaborative", 2, 0.05, 0.25, 0.5, 1, 1, False),
        ("popular", 2, 0.1, 0.75, 1.0, 3, 1, False),
    ]
