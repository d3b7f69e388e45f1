"""Landing jobs: write collected and synthetic data to files, and load the track catalog."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, initcap, isnull, lit

from playmart.functions.times import to_epoch_seconds
from playmart.operators import synthetic
from playmart.operators.file_records import (
    CATALOG_FIELDS,
    READING_FIELDS,
    TRANSACTION_FIELDS,
    USER_FIELDS,
    to_file_schema,
    validate_csv_rows,
    get_rejected_records,
)
from playmart.operators.joins import union_all
from playmart.operators.pages import (
    PaginationSettings,
    extract_collected_records,
    failed_runs,
    select_readable_pages,
)
from playmart.session import checkpoint
from playmart.sources.exports import write_csv, write_json, write_snapshot
from playmart.sources.filesystem import FileSystem
from playmart.sources.versioned import publish

logger = logging.getLogger(__name__)

SYNTHETIC_ROW_COUNT = 100

# File fields and output formats for each synthetic table.
_SYNTHETIC_FILE_SPECS = {
    "users": (USER_FIELDS, ["json"]),
    "transactions": (TRANSACTION_FIELDS, ["csv"]),
    "readings": (READING_FIELDS, ["csv", "json"]),
    "tracks": (CATALOG_FIELDS, ["csv"]),
}
_WRITERS = {"json": write_json, "csv": write_csv}


def land_pages(
    pages: DataFrame, folder: str, epoch: int, pagination: PaginationSettings
) -> DataFrame:
    """Write the records of all completed runs as a snapshot, then read it back and return it.

    Runs with a missing page are skipped and reported in ``_reports/failed_runs``.
    """
    readable_df = checkpoint(select_readable_pages(pages, pagination))
    report_path = f"{folder}/_reports/failed_runs"
    if failed_count := publish(
        failed_runs(pages, readable_df, pagination), report_path
    ).count():
        logger.warning(
            "%d collection runs lack a page; see %s", failed_count, report_path
        )
    return write_snapshot(
        extract_collected_records(readable_df, pagination),
        folder,
        "paged_records",
        epoch,
    )


def land_all_datasets(
    pages: DataFrame,
    folder: str,
    run_time: datetime,
    pagination: PaginationSettings,
    seed: int,
    synthetic_row_count: int = SYNTHETIC_ROW_COUNT,
) -> DataFrame:
    """Land the paginated records, then synthetic users, transactions and sensor readings.

    Returns the row count read back from each output. An exception in any step aborts the job.
    """
    spark = pages.sparkSession
    FileSystem(spark, folder).make_folder(folder)
    records = land_pages(pages, folder, to_epoch_seconds(run_time), pagination)
    users = synthetic.users(spark, synthetic_row_count, seed, run_time)
    transactions = synthetic.transactions(spark, synthetic_row_count, seed, run_time)
    readings = synthetic.sensor_readings(spark, synthetic_row_count, seed, run_time)
    return _count_output_rows(
        {("paged_records", "json"): records}
        | export_synthetic_table(users, folder, "users")
        | export_synthetic_table(transactions, folder, "transactions")
        | export_synthetic_table(readings, folder, "readings")
    )


def export_synthetic_table(
    df: DataFrame, folder: str, name: str
) -> dict[tuple[str, str], DataFrame]:
    """Export a synthetic table using the schema of its real landing files.

    Returns the DataFrames read back from the exports, keyed by name and format.
    """
    fields, formats = _SYNTHETIC_FILE_SPECS[name]
    export_df = to_file_schema(df, fields)
    return {(name, fmt): _WRITERS[fmt](export_df, folder, name) for fmt in formats}


def _count_output_rows(outputs: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    return union_all(
        output_df.agg(
            lit(dataset).alias("dataset"),
            lit(file_format).alias("file_format"),
            count("*").alias("row_count"),
        )
        for (dataset, file_format), output_df in outputs.items()
    )


def load_track_catalog(records: DataFrame, folder: str) -> DataFrame:
    """Publish valid catalog CSV records as ``track_catalog`` and return that table.

    Invalid records go to ``track_catalog_quarantine`` with their source file and rejection reason.
    """
    validated_df = checkpoint(validate_csv_rows(records, CATALOG_FIELDS))
    publish(get_rejected_records(validated_df), f"{folder}/track_catalog_quarantine")
    valid_df = validated_df.filter(isnull("rejection")).drop("place", "rejection")
    return publish(valid_df, f"{folder}/track_catalog")


def export_track_catalog(tracks: DataFrame, folder: str) -> None:
    """Export typed tracks as ``tracks.csv`` in the format that ``load_track_catalog`` expects."""
    export_df = tracks.withColumn(
        "is_explicit", initcap(col("is_explicit").cast("string"))
    )
    export_synthetic_table(export_df, folder, "tracks")
