"""Write JSON snapshots and JSON or CSV exports. Each job reads back and returns its output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from playmart.functions.times import to_epoch_seconds, timestamp_ntz_literal
from playmart.jobs.staging import stored_rows
from playmart.operators.artists import get_latest_records_by_id
from playmart.operators.ranking import latest_by
from playmart.plans.defaults import RUN_TIME, resolve_output_dir
from playmart.sources.exports import (
    read_snapshots,
    write_csv,
    write_json,
    write_snapshot,
)
from playmart.sources.tables import InputTables

_SNAPSHOT_TIMES = (
    datetime(2024, 11, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1),
)


def write_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    times: Sequence[datetime] = _SNAPSHOT_TIMES,
) -> DataFrame:
    """Write a point-in-time snapshot of the secondary source's artists for each of ``times``.

    Earlier snapshots are retained, and repeating a timestamp is a no-op. Returns one row per saved
    snapshot and artist.
    """
    records = InputTables(spark, data_dir)["catalog_artists"]
    export_dir = resolve_output_dir(spark, output_dir)
    for as_of in times:
        records_as_of = records.filter(
            col("fetched_at") <= timestamp_ntz_literal(as_of)
        )
        write_snapshot(
            get_latest_records_by_id(records_as_of),
            export_dir,
            "artists",
            to_epoch_seconds(as_of),
        )
    return read_snapshots(spark, export_dir, "artists", records.schema).select(
        "snapshot_epoch",
        "artist_id",
        "record_id",
        "artist_name",
        col("followers.total").alias("followers"),
        array_size("genres").cast("long").alias("genre_count"),
    )


def export_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_exports: Sequence[datetime] = (datetime(2025, 1, 1),),
) -> DataFrame:
    """Export the listening history as ``user_history.json``, overwriting the previous export.

    Rows fetched before each cutoff in ``earlier_exports`` are exported first, to the same path.
    """
    history = InputTables(spark, data_dir)["user_history"]
    export_dir = resolve_output_dir(spark, output_dir)
    for cutoff in earlier_exports:
        write_json(
            history.filter(col("fetched_at") < timestamp_ntz_literal(cutoff)),
            export_dir,
            "user_history",
        )
    return write_json(history, export_dir, "user_history")


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reruns: int = 1,
) -> DataFrame:
    """Export the staging table as ``raw_data.csv``. Each rerun overwrites the previous export."""
    staged_rows = (
        stored_rows(spark, output_dir) or InputTables(spark, data_dir)["raw_data"]
    )
    export_dir = resolve_output_dir(spark, output_dir)
    for _ in range(reruns):
        write_csv(staged_rows, export_dir, "raw_data")
    return write_csv(staged_rows, export_dir, "raw_data")


def latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a snapshot of each air-quality sensor's latest reading up to ``as_of``.

    Returns one row per location and sensor. The latest reading is kept unchanged, including invalid
    values and nulls, so that sensor failures stay visible.
    """
    measured_at = col("measured_at")
    readings = InputTables(spark, data_dir)["sensor_readings"].filter(
        measured_at <= timestamp_ntz_literal(as_of)
        if as_of
        else measured_at.isNotNull()
    )
    snapshot = latest_by(
        readings, ["location_id", "sensor_id"], ["measured_at", "reading_id"]
    )
    export_dir = resolve_output_dir(spark, output_dir)
    return write_snapshot(
        snapshot, export_dir, "latest_readings", to_epoch_seconds(run_time)
    )
