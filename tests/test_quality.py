"""Tests for data quality checks, including behaviour on either side of each threshold."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from playmart.errors import DataCheckError
from playmart.operators import monitoring
from playmart.plans.quality import api_latency_approx, check_contract
from playmart.sources.versioned import VersionedTable
from tests.support import make_df, collect_sorted_rows, table, write_tables


@pytest.mark.parametrize("base", [10, 10**11])
def test_flags_anomalies_strictly_beyond_three_stddevs(spark, base):
    week = [-1, -1, -1, 0, 1, 1, 1]
    series = {
        "on": [*week, 3],
        "beyond": [*week, -4],
        "flat": [0] * 8,
        "step": [0] * 7 + [1],
    }
    rows = [
        (name, date(2025, 1, day), base + delta)
        for name, deltas in series.items()
        for day, delta in enumerate(deltas, 1)
    ]
    flagged_df = monitoring.flag_anomalies(
        make_df(spark, "series string, arrival_date date, volume long", rows)
    )
    assert collect_sorted_rows(
        flagged_df.filter("is_anomaly"), "series", "trailing_mean", "trailing_stddev"
    ) == [
        ("beyond", base, 1.0),
        ("step", base, 0.0),
    ]


def test_api_health_fails_at_exactly_one_percent_error_rate(spark):
    calls = [
        (source, n)
        for source, count in [("at", 100), ("below", 101)]
        for n in range(count)
    ]
    responses = [
        {
            "response_id": response_id,
            "source_name": source,
            "fetched_at": datetime(2025, 1, 1),
            "http_status": 200 if n else 503,
            "duration_ms": n + 1,
            "payload": "{}",
        }
        for response_id, (source, n) in enumerate(calls)
    ]
    health_df = monitoring.compute_api_health(table(spark, "api_responses", responses))
    assert collect_sorted_rows(
        health_df, "source_name", "passed", "p50_ms", "p95_ms"
    ) == [
        ("at", False, 50, 95),
        ("below", True, 51, 96),
    ]


def _assert_within_half_a_percent(
    estimates: list[int], sorted_durations: list[int]
) -> None:
    count = len(sorted_durations)
    for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count), count)
        assert (
            sorted_durations[min_rank - 1] <= estimate <= sorted_durations[max_rank - 1]
        )


def test_latency_percentiles_are_within_tolerance_for_high_volume_method(spark):
    responses_df = (
        spark.range(300_000)
        .toDF("response_id")
        .withColumns(
            {
                "source_name": lit("s"),
                "api_method": lit("m"),
                "duration_ms": col("response_id"),
            }
        )
    )
    [percentiles] = collect_sorted_rows(
        monitoring.estimate_latency_percentiles(responses_df),
        "p50_ms",
        "p95_ms",
        "p99_ms",
    )
    _assert_within_half_a_percent(percentiles, range(300_000))


def test_contract_check_writes_report_and_fails_on_schema_drift(spark, tmp_path, out):
    path = Path(write_tables(tmp_path), "sensor_readings.parquet")
    pq.write_table(pq.read_table(path).rename_columns({"co": "co2"}), path)
    with pytest.raises(DataCheckError, match="sensor_readings.co is missing"):
        check_contract(spark, str(tmp_path), out)
    assert collect_sorted_rows(
        VersionedTable(spark, f"{out}/schema_report").read()
    ) == [
        ("sensor_readings", "co", "double", None),
        ("sensor_readings", "co2", None, "double"),
    ]
