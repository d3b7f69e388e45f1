"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest
from playmart.plans import charts, landing, lookups, quality, recommendations, responses
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Disable automatic broadcast joins to simulate large tables, and show full scan metadata."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")


def test_charts_prune_columns_and_push_down_period_filter(spark, small_dir):
    plan = get_executed_plan(charts.user_top_tracks(spark, small_dir, periods=["7day"]))
    assert (
        "ReadSchema: struct<user_id:bigint,track_id:string,played_at:timestamp_ntz>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(played_at,2025-01-25", plan)


def test_selecting_latest_records_preserves_column_pruning(spark, small_dir):
    plan = get_executed_plan(charts.market_top_tracks(spark, small_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,track_id:string,artists:array<string>>"
        in plan
    )


def test_artist_lookup_prunes_nested_bio_fields(spark, small_dir):
    assert "bio:struct<summary:string>" in get_executed_plan(
        lookups.artist_info(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        responses.classify_responses,
        responses.unwrap_envelopes,
        responses.extract_json_paths,
        landing.check_json_files,
        landing.read_json_landing,
        quality.api_health,
    ],
)
def test_json_is_parsed_once(spark, small_dir, query):
    assert (
        len(
            re.findall(
                "parseJson|from_json", get_executed_plan(query(spark, small_dir))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        lookups.search_tracks,
        lookups.top_artist_details,
        lookups.user_recent_tracks,
        quality.detect_anomalies,
        recommendations.recommend_by_genre,
    ],
)
def test_matching_queries_avoid_cross_joins_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(query(spark, small_dir))
    )


def test_track_pairs_are_counted_per_tile_without_reshuffling(spark, small_dir):
    plan = get_executed_plan(recommendations.recommend_collaborative(spark, small_dir))
    assert "direct_shuffle_partition_id(task" in plan
    assert not re.search(r"hashpartitioning\([^)]*second", plan)
    assert re.search(r"hashpartitioning\(user_id#\d+L, track_id#\d+L", plan)
