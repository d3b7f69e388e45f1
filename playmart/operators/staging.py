"""Set-based inserts, updates, deletes and scans on the staging table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    octet_length,
    sha2,
    substring,
    when,
)

from playmart.functions.columns import ColumnOrName
from playmart.functions.numbers import null_to_zero
from playmart.functions.times import to_calendar_date, timestamp_ntz_literal
from playmart.operators.ranking import numbered

STAGING_COLUMNS = ("id", "data_content", "file_name", "loaded_at")
MAX_FILE_NAME_LENGTH = 255
PREVIEW_LENGTH = 30


def is_name_too_long(file_name: ColumnOrName) -> Column:
    """Check whether a file name exceeds the staging table's length limit. False for null."""
    return null_to_zero(length(file_name)) > MAX_FILE_NAME_LENGTH


def with_serial_ids(
    df: DataFrame, order: Sequence[str], last_id: int, loaded_at: datetime
) -> DataFrame:
    """Add a load timestamp and sequential ids starting at ``last_id + 1``.

    Ids follow the ``order`` columns, the last of which must be unique. Contents are not sorted.
    """
    row_numbers = numbered(df.select(*order), [], order, "id").select(order[-1], "id")
    return df.join(row_numbers, order[-1]).withColumns(
        {"id": col("id") + last_id, "loaded_at": timestamp_ntz_literal(loaded_at)}
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse a batch of updates and deletes into one net change per ``id``.

    Deletes take precedence; otherwise the latest update wins, so no sequential replay is needed.
    """
    change_type = col("change_type")
    return (
        changes.filter(change_type.isin("update", "delete") & isnotnull("target_id"))
        .groupBy(col("target_id").alias("id"))
        .agg(
            bool_or(change_type == "delete").alias("is_deleted"),
            max_by("data_content", "change_id").alias("new_content"),
        )
    )


def apply_changes(staging_df: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply ``compute_net_changes`` output. Updates may write null; unknown ids are ignored."""
    is_updated = isnotnull("is_deleted")
    content = when(is_updated, col("new_content")).otherwise(col("data_content"))
    return (
        staging_df.join(net_changes, "id", "left")
        .filter(~col("is_deleted").eqNullSafe(True))
        .withColumn("data_content", content)
        .select(*staging_df.columns)
    )


def get_contents_after_changes(staging_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each row's ``data_content`` and ``file_name`` after applying ``changes``."""
    content_columns = ["data_content", "file_name"]
    inserts = changes.filter(
        (col("change_type") == "insert") & ~is_name_too_long("file_name")
    )
    deduplicated_inserts = (
        inserts.select("change_id", *content_columns).distinct().drop("change_id")
    )
    return (
        apply_changes(staging_df, compute_net_changes(changes))
        .select(*content_columns)
        .union(deduplicated_inserts)
    )


def scan_with_preview(
    staging_df: DataFrame, preview_length: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return every row with a content ``preview`` that always ends in an ellipsis."""
    preview = concat(substring("data_content", 1, preview_length), lit("..."))
    return staging_df.select("id", "file_name", "loaded_at", preview.alias("preview"))


def find_mismatched_ids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the ``id`` of each row in either staging table with no exact match in the other."""
    hashed_df = left_df.unionByName(right_df).withColumn(
        "data_content", sha2("data_content", 256)
    )
    return (
        hashed_df.groupBy(*STAGING_COLUMNS)
        .count()
        .filter(col("count") == 1)
        .select("id")
    )


def reconcile_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Report source and target row counts per load day, and whether the rows match exactly.

    Contents are compared by SHA-256 digest to avoid shuffling them.
    """

    def fingerprint_rows(df: DataFrame, is_target: bool) -> DataFrame:
        return df.select(
            "id",
            "file_name",
            "loaded_at",
            sha2("data_content", 256).alias("digest"),
            octet_length("data_content").alias("bytes"),
            lit(is_target).alias("is_target"),
        )

    is_target = col("is_target")
    target_count = col("in_target")
    fingerprint_counts = (
        fingerprint_rows(source, False)
        .unionByName(fingerprint_rows(target, True))
        .groupBy("id", "file_name", "loaded_at", "digest", "bytes")
        .agg(
            count_if(~is_target).alias("in_source"),
            count_if(is_target).alias("in_target"),
        )
    )
    load_day = coalesce(to_calendar_date("loaded_at").cast("string"), lit("unknown"))
    return fingerprint_counts.groupBy(load_day.alias("load_day")).agg(
        F.sum("in_source").alias("source_rows"),
        F.sum(target_count).alias("target_rows"),
        F.sum(when(isnull("digest"), target_count).otherwise(0)).alias("null_contents"),
        F.sum(null_to_zero("bytes") * target_count).alias("content_bytes"),
        bool_and(col("in_source") == target_count).alias("is_matched"),
    )
