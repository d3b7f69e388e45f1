"""Queries that write, read and validate landing files.

Queries on landed files read the ``landed_files`` table, or the directory ``landing_dir`` if given.
CSV and JSON Lines files in a directory are streamed record by record.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from playmart.errors import DataCheckError
from playmart.functions.text import joined
from playmart.functions.times import to_epoch_seconds, timestamp_ntz_literal
from playmart.jobs import landing
from playmart.jobs.catalog import Catalog
from playmart.operators import file_checks, file_pieces, file_records, snapshots
from playmart.operators.file_records import (
    CATALOG_FIELDS,
    TRANSACTION_FIELDS,
    USER_FIELDS,
    Field,
)
from playmart.operators.pages import PaginationSettings
from playmart.operators.tracks import clean_tracks, get_latest_tracks
from playmart.plans.defaults import RUN_TIME, SEED, resolve_output_dir
from playmart.schemas import AUDIO_COLUMNS
from playmart.sources.landing import read_csv_records, read_landing_chunks
from playmart.sources.tables import InputTables
from playmart.sources.versioned import publish


def landing_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    page_size: int = PaginationSettings.page_size,
    max_records: int = PaginationSettings.max_records,
    max_retries: int = PaginationSettings.max_retries,
    seed: int = SEED,
) -> DataFrame:
    """Write the collected API records and synthetic datasets to a landing directory.

    The synthetic datasets give downstream stages both CSV and JSON input. Returns one row per
    output, with the row count read back from it.
    """
    return landing.land_all_datasets(
        InputTables(spark, data_dir)["api_pages"],
        resolve_output_dir(spark, output_dir),
        run_time,
        PaginationSettings(page_size, max_records, max_retries),
        seed,
    )


def paged_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    page_size: int = PaginationSettings.page_size,
    max_records: int = PaginationSettings.max_records,
    max_retries: int = PaginationSettings.max_retries,
) -> DataFrame:
    """Concatenate the API pages of each collection run and save the records as a snapshot.

    Pagination stops at a partial page or at ``max_records``. A run missing a required page is
    reported and saves nothing, so snapshots never have gaps. Returns one row per run and record.
    """
    landed_records = landing.land_pages(
        InputTables(spark, data_dir)["api_pages"],
        resolve_output_dir(spark, output_dir),
        to_epoch_seconds(run_time),
        PaginationSettings(page_size, max_records, max_retries),
    )
    return landed_records.drop("record")


def read_json_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse every landed ``users.json`` into typed rows with their source file path.

    Returns one row per object, with its position in the file. Files that are neither a JSON array
    nor an object produce no rows and are listed in ``unreadable_files``.
    """
    files = _read_landed_files(spark, data_dir, landing_dir, "/users.json")
    report_path = f"{resolve_output_dir(spark, output_dir)}/unreadable_files"
    if landing_dir:
        unreadable_files = publish(file_pieces.find_unreadable_json(files), report_path)
        return file_pieces.parse_json_rows(files, unreadable_files, USER_FIELDS)
    publish(file_records.unreadable_json(files), report_path)
    return file_records.json_rows(files, USER_FIELDS)


def read_csv_landing(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Turn every landed ``transactions.csv`` into typed rows that name their file.

    Payments must not go missing, so a short record or a bad value gives nulls and keeps its row.
    """
    records = _read_csv_records(
        spark, data_dir, landing_dir, "/transactions.csv", TRANSACTION_FIELDS
    )
    return file_records.parse_csv_rows(records, TRANSACTION_FIELDS)


def load_track_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load every 20-column ``tracks.csv`` into the typed ``track_catalog`` table.

    Records with the wrong field count, a missing id or an unparseable value are quarantined with
    the reason. In the result, the stored array of artists is joined with ``|``.
    """
    records = _read_csv_records(
        spark, data_dir, landing_dir, "/tracks.csv", CATALOG_FIELDS
    )
    return landing.load_track_catalog(
        records, resolve_output_dir(spark, output_dir)
    ).select(
        "file_path",
        "track_id",
        "track_name",
        when(isnotnull("artists"), joined("artists")).alias("artists"),
        "album",
        "release_date",
        "genre",
        "popularity",
        "duration_ms",
        "is_explicit",
        "music_key",
        "music_mode",
        *AUDIO_COLUMNS,
    )


def releases_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_loads: Sequence[datetime] = (datetime(2025, 1, 1),),
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new releases from every ``tracks.csv`` into the catalogue and publish cleaned tracks.

    Returns one row per track, with ``source_file`` set if its latest record came from a landed
    file. Pass this ``output_dir`` as the ``typed_dir`` of ``daily_elt`` to use the updated
    catalogue. Files landed before each timestamp in ``earlier_loads`` are loaded first, which does
    not affect the result.
    """
    output_path = resolve_output_dir(spark, output_dir)
    catalog = Catalog(spark, output_path).create_if_absent(
        InputTables(spark, data_dir)["raw_tracks"]
    )
    records = _read_csv_records(
        spark, data_dir, landing_dir, "/tracks.csv", CATALOG_FIELDS
    )
    for load_time in sorted(earlier_loads):
        catalog.load(
            records.filter(col("landed_at") < timestamp_ntz_literal(load_time))
        )
    catalog.load(records)
    cleaned_tracks = clean_tracks(get_latest_tracks(catalog.read()), "source_file")
    published_tracks = publish(cleaned_tracks, f"{output_path}/clean_tracks")
    return published_tracks.drop("music_key", "music_mode", *AUDIO_COLUMNS)


def snapshot_manifest(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Build a manifest of landed ``NAME_EPOCH.json`` files so readers can find the latest snapshot.

    Returns one row per file. ``is_latest`` ignores snapshots that are empty or corrupt.
    """
    return snapshots.snapshot_manifest(
        _read_landed_files(spark, data_dir, landing_dir, ".json")
    )


def check_json_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Check that each landed JSON file is a non-empty array, and report the reason for failures.

    Raises ``DataCheckError`` if there is no JSON file, as an empty report would look like success.
    """
    checks = file_pieces if landing_dir else file_checks
    return checks.check_json_files(
        _read_required_files(spark, data_dir, landing_dir, ".json")
    )


def check_csv_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Check that each landed CSV file has data rows, and count those with the wrong field count.

    Raises ``DataCheckError`` if there is no CSV file, as an empty report would look like success.
    """
    checks = file_pieces if landing_dir else file_checks
    return checks.check_csv_files(
        _read_required_files(spark, data_dir, landing_dir, ".csv")
    )


def check_landing_folders(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Check that each collection run's folder contains usable output.

    A folder passes if it has both JSON and CSV files and none of them is empty or corrupt.
    """
    checks = file_pieces if landing_dir else file_checks
    return checks.check_folders(_read_landed_files(spark, data_dir, landing_dir, ""))


def _read_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None, ending: str
) -> DataFrame:
    """Read file chunks from ``landing_dir`` if set, otherwise whole files from ``landed_files``."""
    if landing_dir:
        return read_landing_chunks(spark, landing_dir, ending)
    return InputTables(spark, data_dir).landed(ending=ending)


def _read_csv_records(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    ending: str,
    fields: Sequence[Field],
) -> DataFrame:
    if landing_dir:
        return read_csv_records(spark, landing_dir, ending, len(fields))
    return file_records.split_csv(_read_landed_files(spark, data_dir, None, ending))


def _read_required_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None, ending: str
) -> DataFrame:
    files = _read_landed_files(spark, data_dir, landing_dir, ending)
    if files.isEmpty():
        raise DataCheckError(f"no {ending} file has landed")
    return files
