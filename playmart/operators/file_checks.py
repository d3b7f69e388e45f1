"""Validate landed files, given as rows of ``file_path``, ``logical_path`` and ``content``.

File contents are validated in the task that reads them; only the results are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)

from playmart.functions.csv_text import csv_field_count, split_csv_records
from playmart.functions.json_values import item_count, starts_with_bracket
from playmart.functions.numbers import null_to_zero
from playmart.operators.file_records import filter_by_suffix


def check_json_files(files: DataFrame) -> DataFrame:
    """Check that each JSON file is a valid, non-empty array; ``verdict`` gives the failure type."""
    status = (
        when(isnull("content"), "hidden_file")
        .when(col("content") == "", "empty_file")
        .when(isnull("items"), "invalid_json")
        .when(isnull("record_count"), "not_a_list")
        .when(col("record_count") == 0, "empty_list")
        .otherwise("ok")
    )
    return (
        filter_by_suffix(files, ".json")
        .withColumn("items", item_count("content"))
        .withColumn(
            "record_count", when(starts_with_bracket("content", "["), col("items"))
        )
        .select("file_path", status.alias("verdict"), "record_count")
        .withColumn("passed", col("verdict") == "ok")
    )


def check_csv_files(files: DataFrame) -> DataFrame:
    """Check that each CSV file has data, and count rows not matching the header's field count."""
    header_fields = null_to_zero(get("widths", 0))
    data_rows = greatest(size("widths") - 1, lit(0))
    ragged_rows = size(
        F.filter("widths", lambda field_count: field_count != header_fields)
    )
    return (
        filter_by_suffix(files, ".csv")
        .fillna({"content": ""})
        .withColumn("widths", transform(split_csv_records("content"), csv_field_count))
        .select(
            "file_path",
            header_fields.cast("long").alias("header_fields"),
            data_rows.cast("long").alias("data_rows"),
            ragged_rows.cast("long").alias("ragged_rows"),
            (data_rows > 0).alias("passed"),
        )
    )


def record_count() -> Column:
    """Count JSON array elements or CSV records (header included); return null for other files."""
    path = col("logical_path")
    is_json_array = path.endswith(".json") & starts_with_bracket("content", "[")
    return when(is_json_array, item_count("content")).when(
        path.endswith(".csv"), array_size(split_csv_records("content"))
    )


def is_empty_data_file(num_records: Column) -> Column:
    """Flag JSON or CSV files whose ``record_count`` shows no data. Other files are not flagged."""
    path = col("logical_path")
    return (
        when(path.endswith(".json"), null_to_zero(num_records) == 0)
        .when(path.endswith(".csv"), null_to_zero(num_records) < 2)
        .otherwise(False)
    )


def check_folders(files: DataFrame) -> DataFrame:
    """Check that each folder has both JSON and CSV files, and that all of them contain data."""
    return build_folder_report(files, record_count())


def build_folder_report(files: DataFrame, num_records: Column) -> DataFrame:
    """Build the ``check_folders`` report, using ``num_records`` as each file's ``record_count``."""
    path = col("logical_path")
    file_flags = files.select(
        regexp_extract(path, r"(?s)\A(.*)/", 1).alias("folder"),
        path.endswith(".json").alias("is_json"),
        path.endswith(".csv").alias("is_csv"),
        is_empty_data_file(num_records).alias("is_bad"),
    )
    counts = file_flags.groupBy("folder").agg(
        count_if("is_json").alias("json_files"),
        count_if("is_csv").alias("csv_files"),
        count_if(col("is_json") & col("is_bad")).alias("bad_json"),
        count_if(col("is_csv") & col("is_bad")).alias("bad_csv"),
    )
    has_both_formats = least("json_files", "csv_files") > 0
    return counts.withColumn(
        "passed", has_both_formats & (greatest("bad_json", "bad_csv") == 0)
    )
