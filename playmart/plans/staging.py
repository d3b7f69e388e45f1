"""Operations on the persisted staging table, which is initialised from ``raw_data`` if missing."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.jobs.staging import (
    StagingTable,
    copy_to_raw,
    mirror_to_raw,
    stage_files,
    stored_rows,
)
from playmart.operators.snapshots import multiset_changes
from playmart.operators.staging import (
    PREVIEW_LENGTH,
    get_contents_after_changes,
    scan_with_preview,
)
from playmart.plans.defaults import RUN_TIME, resolve_output_dir
from playmart.sources.exports import write_csv
from playmart.sources.jdbc import read_database_table
from playmart.sources.tables import InputTables
from playmart.sources.versioned import VersionedTable, publish


def landing_to_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load pending changes and landed files into the raw layer via the staging table.

    Applies updates and deletes, then inserts, then stages the landed files. The resulting table is
    listed in ``staging_listing``, exported as ``raw_data.csv`` unless empty, and mirrored to the
    raw layer. Returns the raw copy, reconciled against staging. Reruns and restarts are idempotent.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    table = _get_or_create_staging_table(tables, output_path)
    table.apply(tables["staging_changes"])
    table.insert(tables["staging_changes"], f"{output_path}/rejected_inserts", run_time)
    stage_files(
        table, tables.landed(landing_dir), f"{output_path}/refused_files", run_time
    )

    staged = table.read()
    publish(scan_with_preview(staged).orderBy("id"), f"{output_path}/staging_listing")
    if not staged.isEmpty():
        write_csv(staged, output_path, "raw_data")
    mirror_to_raw(staged, f"{output_path}/raw_staging")
    return VersionedTable(spark, f"{output_path}/raw_staging").read()


def staging_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contents: Sequence[str] = (),
    file_names: Sequence[str] = (),
    new_content: str = "updated",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run a CRUD cycle on the staging table: insert rows, update the lowest id, delete the highest.

    The inserted rows pair ``contents`` with ``file_names``. Returns a listing of the resulting
    table, with its row count in ``total_rows``.
    """
    schema = pa.schema(
        {"place": pa.int64(), "data_content": pa.string(), "file_name": pa.string()}
    )
    new_rows = pa.table([range(len(contents)), contents, file_names], schema=schema)
    table = _get_or_create_staging_table(
        InputTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    total_rows = table.run_cycle(
        spark.createDataFrame(new_rows), "place", new_content, run_time
    )
    return scan_with_preview(table.read()).withColumn(
        "total_rows", lit(total_rows).cast("long")
    )


def staging_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the pending inserts to the staging table, and return them with their new ids.

    Ids are assigned sequentially in change order. Rows whose file name is too long are
    quarantined. Reruns are idempotent.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    table = _get_or_create_staging_table(tables, output_path)
    return table.insert(
        tables["staging_changes"], f"{output_path}/rejected_inserts", run_time
    )


def staging_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending updates and deletes to the staging table in a single commit.

    Returns the remaining rows, with ``was_updated`` flagging those updated in this run.
    """
    tables = InputTables(spark, data_dir)
    table = _get_or_create_staging_table(tables, resolve_output_dir(spark, output_dir))
    updated = table.apply(tables["staging_changes"]).select(
        "id", lit(True).alias("was_updated")
    )
    return table.read().join(updated, "id", "left").fillna({"was_updated": False})


def staging_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staging contents before and after the pending changes, ignoring ids.

    One row per content and file name pair whose row count would change. This is a dry run: nothing
    is applied or written.
    """
    tables = InputTables(spark, data_dir)
    new_contents = get_contents_after_changes(
        tables["raw_data"], tables["staging_changes"]
    )
    return multiset_changes(
        tables["raw_data"].select(*new_contents.columns), new_contents
    )


def staging_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preview_length: int = PREVIEW_LENGTH,
) -> DataFrame:
    """List the staged rows ordered by id, each with a short preview of its content."""
    staged = stored_rows(spark, output_dir) or InputTables(spark, data_dir)["raw_data"]
    return scan_with_preview(staged, preview_length).orderBy("id")


def stage_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load landed files into the staging table, one row per file, rejecting files with no data.

    Returns every file's ``outcome``, with the id and stored size of those staged in this run.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    table = _get_or_create_staging_table(tables, output_path)
    return stage_files(
        table, tables.landed(landing_dir), f"{output_path}/refused_files", run_time
    )


def copy_staging_to_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reruns: int = 1,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Copy the staging table to the raw layer and reconcile the two. Reruns are idempotent.

    If ``jdbc_url`` is set, the source is ``staging.raw_data`` in that database. When the source is
    a staging table stored in ``output_dir``, its updates and deletes are propagated too.
    """
    if jdbc_url:
        source = read_database_table(spark, jdbc_url, "staging.raw_data")
        copy_fn = copy_to_raw
    elif staged := stored_rows(spark, output_dir):
        source, copy_fn = staged, mirror_to_raw
    else:
        source = InputTables(spark, data_dir)["raw_data"]
        copy_fn = copy_to_raw
    target_path = f"{resolve_output_dir(spark, output_dir)}/raw_staging"
    for _ in range(reruns):
        copy_fn(source, target_path)
    return copy_fn(source, target_path)


def _get_or_create_staging_table(tables: InputTables, output_path: str) -> StagingTable:
    return StagingTable.in_folder(tables.spark, output_path).create_if_absent(
        tables["raw_data"]
    )
