"""Tests for synthetic tables: row counts, value ranges, determinism and output files."""

import re
import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from playmart.operators import synthetic
from playmart.plans import landing, stand_ins
from playmart.plans.defaults import AS_OF
from playmart.schemas import AUDIO_COLUMNS, MAIN_GENRES
from playmart.sources.exports import read_csv, read_json
from playmart.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows, sql_rows


def _collect_validated_columns(df, count_sql: str, data_dir: str) -> dict[str, list]:
    """Collect columns, asserting that row numbers are complete and no column has nulls or is constant."""
    columns = df.toArrow().to_pydict()
    [(expected_count,)] = sql_rows(count_sql, data_dir)
    assert sorted(columns["row_no"]) == list(range(1, expected_count + 1))
    assert all(
        None not in values and len(set(values)) > 1 for values in columns.values()
    )
    return columns


def _all_in_range(values: list, low: object, high: object) -> bool:
    return low <= min(values) and max(values) <= high


def _are_unique_uuids(values: list[str]) -> bool:
    return len(set(values)) == len(values) and all(
        str(uuid.UUID(v, version=4)) == v for v in values
    )


def test_generates_valid_users(spark, medium_dir):
    count_sql = "SELECT count(DISTINCT user_id) FROM user_history"
    users = _collect_validated_columns(
        stand_ins.generate_users(spark, medium_dir), count_sql, medium_dir
    )
    assert _are_unique_uuids(users["user_id"])
    assert all(
        re.fullmatch(r"[a-z0-9.]+@example\.(com|net|org)", email)
        for email in users["email"]
    )
    assert all(re.fullmatch(r"[\w ]+, [\w ]+", address) for address in users["address"])
    assert _all_in_range(users["created_at"], datetime(2020, 1, 1), AS_OF)


def test_birth_dates_span_exactly_the_allowed_age_range(spark):
    dob_range_df = synthetic.users(spark, 400_000, 1, AS_OF).selectExpr(
        "min(dob)", "max(dob)"
    )
    assert collect_sorted_rows(dob_range_df) == [(date(1934, 2, 2), date(2007, 2, 1))]


def test_generates_valid_transactions(spark, small_dir):
    count_sql = "SELECT count(*) FROM user_history"
    transactions = _collect_validated_columns(
        stand_ins.generate_transactions(spark, small_dir), count_sql, small_dir
    )
    assert _are_unique_uuids(transactions["transaction_id"] + transactions["user_id"])
    assert _all_in_range(transactions["amount"], Decimal("0.01"), Decimal("999.99"))
    assert _all_in_range(transactions["paid_at"], datetime(2025, 1, 1), AS_OF)
    assert all(
        re.fullmatch("[A-Z]{3}", currency) for currency in transactions["currency"]
    )
    status_counts = Counter(transactions["status"])
    assert status_counts.keys() == {"completed", "pending", "failed"}
    assert _all_in_range(
        [count / status_counts.total() for count in status_counts.values()], 0.25, 0.42
    )


def test_transactions_can_reference_synthetic_users(spark):
    user_ids_df = synthetic.transactions(spark, 500, 1, AS_OF, user_count=10).select(
        "user_id"
    )
    assert collect_sorted_rows(user_ids_df.distinct()) == collect_sorted_rows(
        synthetic.users(spark, 10, 1, AS_OF), "user_id"
    )


def test_sensor_readings_round_trip_through_csv_and_json(spark, medium_dir, out):
    generated_df = stand_ins.generate_sensor_readings(spark, medium_dir, out)
    readings = _collect_validated_columns(
        generated_df, "SELECT count(*) FROM sensor_readings", medium_dir
    )
    assert _are_unique_uuids(readings["sensor_id"])
    assert set(readings["quality_flag"]) == {
        "good",
        "moderate",
        "unhealthy",
        "hazardous",
    }
    for name, low, high in [("pm25", 0, 500), ("co", 0, 50), ("temperature", -20, 50)]:
        values = readings[name]
        assert _all_in_range(values, low, high) and max(values) - min(values) > 0.95 * (
            high - low
        )
        assert all(round(value, 2) == value for value in values)
    expected_df = generated_df.drop("row_no").withColumnRenamed(
        "measured_at", "timestamp"
    )
    assert collect_sorted_rows(
        read_csv(spark, f"{out}/readings.csv", expected_df.schema)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        read_json(spark, f"{out}/readings.json", expected_df.schema)
    ) == collect_sorted_rows(expected_df)


def test_generated_catalog_loads_without_rejected_records(
    spark, medium_dir, out, tmp_path
):
    generated_df = stand_ins.generate_tracks(spark, medium_dir, out)
    tracks = _collect_validated_columns(
        generated_df, "SELECT count(*) FROM raw_tracks", medium_dir
    )
    assert len(set(tracks["track_id"])) == len(tracks["track_id"])
    assert all(
        re.fullmatch("[0-9A-Za-z]{22}", track_id) for track_id in tracks["track_id"]
    )
    assert (
        set(tracks["genre"]) == set(MAIN_GENRES)
        and max(tracks["release_date"]) <= AS_OF.date()
    )
    assert _all_in_range(tracks["loudness"], -60, 0) and _all_in_range(
        tracks["energy"], 0, 1
    )
    assert set(tracks["music_key"]) == set(range(12)) and _all_in_range(
        tracks["popularity"], 0, 100
    )

    output_dir = str(tmp_path / "loaded")
    loaded_df = landing.load_track_catalog(spark, "", output_dir, landing_dir=out)
    compared_columns = [
        "track_id",
        "track_name",
        "release_date",
        "is_explicit",
        "music_key",
        *AUDIO_COLUMNS,
    ]
    assert collect_sorted_rows(loaded_df, *compared_columns) == collect_sorted_rows(
        generated_df, *compared_columns
    )
    assert (
        VersionedTable(spark, f"{output_dir}/track_catalog_quarantine").read().isEmpty()
    )


@pytest.mark.parametrize(
    "generate",
    [
        synthetic.users,
        synthetic.transactions,
        synthetic.sensor_readings,
        synthetic.tracks,
    ],
)
def test_generated_rows_depend_only_on_seed_and_row_number(spark, generate):
    def generate_slice(count: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            generate(spark, count, seed, AS_OF).filter("row_no BETWEEN 14990 AND 15000")
        )

    assert (
        generate_slice(15_000, seed=1)
        == generate_slice(30_000, seed=1)
        != generate_slice(15_000, seed=2)
    )
