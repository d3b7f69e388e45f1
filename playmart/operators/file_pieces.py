"""Validate and parse file chunks, such as those from ``sources.landing.read_landing_chunks``.

Each function returns the same result as its whole-file equivalent in ``file_checks`` or
``file_records``. Checks run in the task that reads a chunk and shuffle only a few numbers per file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playmart.functions.csv_text import csv_field_count, split_csv_records
from playmart.functions.json_values import item_count
from playmart.functions.numbers import null_to_zero, strict_sum
from playmart.operators import file_checks, file_records
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import running_total


def check_json_files(chunks: DataFrame) -> DataFrame:
    """Validate each JSON file, using a corrupt chunk's status or else the one with most records."""
    priority = struct(isnull("record_count"), "record_count")
    return (
        file_checks.check_json_files(chunks)
        .groupBy("file_path", "verdict")
        .agg(F.sum("record_count").alias("record_count"))
        .groupBy("file_path")
        .agg(
            max_by("verdict", priority).alias("verdict"),
            strict_sum("record_count").alias("record_count"),
        )
        .withColumn("passed", col("verdict") == "ok")
    )


def check_csv_files(chunks: DataFrame) -> DataFrame:
    """Validate each CSV file by aggregating its records by field count."""
    record = explode_outer(split_csv_records("content")).alias("record")
    field_counts = (
        file_records.filter_by_suffix(chunks, ".csv")
        .select("file_path", "place", record)
        .groupBy("file_path", csv_field_count("record").alias("width"))
        .agg(count("record").alias("records"), F.min("place").alias("place"))
    )
    total_records = F.sum("records")
    first_position = when(col("records") > 0, col("place"))
    return field_counts.groupBy("file_path").agg(
        null_to_zero(min_by("width", first_position))
        .cast("long")
        .alias("header_fields"),
        greatest(total_records - 1, lit(0)).alias("data_rows"),
        (total_records - null_to_zero(min_by("records", first_position))).alias(
            "ragged_rows"
        ),
        (total_records > 1).alias("passed"),
    )


def check_folders(chunks: DataFrame) -> DataFrame:
    """Validate each folder. A single corrupt chunk makes its whole file invalid."""
    chunk_counts = chunks.withColumn("records", file_checks.record_count())
    files = chunk_counts.groupBy("file_path", "logical_path").agg(
        strict_sum("records").alias("records")
    )
    return file_checks.build_folder_report(files, col("records"))


def find_unreadable_json(chunks: DataFrame) -> DataFrame:
    """Return one row with a ``reason`` for each file that has an unreadable chunk."""
    unreadable_chunks = file_records.unreadable_json(chunks)
    return unreadable_chunks.groupBy("file_path").agg(F.min("reason").alias("reason"))


def parse_json_rows(
    chunks: DataFrame, unreadable_files: DataFrame, fields: Sequence[file_records.Field]
) -> DataFrame:
    """Parse JSON objects, skipping ``unreadable_files``. Positions are file-wide across tasks."""
    is_whole_file = isnull("place")
    lines = lookup_join(
        chunks.filter(~is_whole_file), unreadable_files, ["file_path"], "left_anti"
    )
    lines = lines.withColumn("items", item_count("content"))
    lines = running_total(lines, ["file_path"], ["block", "place"], "items", "end")
    line_records = file_records.json_rows(
        lines, fields, before=col("end") - col("items")
    )
    return file_records.json_rows(chunks.filter(is_whole_file), fields).union(
        line_records
    )
