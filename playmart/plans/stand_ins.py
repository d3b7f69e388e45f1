"""Synthetic tables sized to match the real ones, for load tests and as a fallback source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.landing import export_synthetic_table, export_track_catalog
from playmart.operators import synthetic
from playmart.plans.defaults import AS_OF, SEED, resolve_output_dir
from playmart.sources.tables import InputTables


def generate_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate one synthetic user per real listener and export to ``users.json``."""
    row_count = (
        InputTables(spark, data_dir)["user_history"]
        .select("user_id")
        .distinct()
        .count()
    )
    users = synthetic.users(spark, row_count, seed, as_of)
    export_synthetic_table(users, resolve_output_dir(spark, output_dir), "users")
    return users


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Make one stand-in payment per listening record, and export them as ``transactions.csv``."""
    row_count = InputTables(spark, data_dir)["user_history"].count()
    transactions = synthetic.transactions(spark, row_count, seed, as_of)
    export_synthetic_table(
        transactions, resolve_output_dir(spark, output_dir), "transactions"
    )
    return transactions


def generate_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate one synthetic air-quality reading per real reading and export to JSON and CSV."""
    row_count = InputTables(spark, data_dir)["sensor_readings"].count()
    readings = synthetic.sensor_readings(spark, row_count, seed, as_of)
    export_synthetic_table(readings, resolve_output_dir(spark, output_dir), "readings")
    return readings


def generate_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic catalogue the same size as the real one and export to ``tracks.csv``."""
    row_count = InputTables(spark, data_dir)["raw_tracks"].count()
    tracks = synthetic.tracks(spark, row_count, seed, as_of)
    export_track_catalog(tracks, resolve_output_dir(spark, output_dir))
    return tracks
