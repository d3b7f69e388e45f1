"""Define the schemas of landed files and parse the files into typed records.

Files are rows of ``file_path``, ``logical_path`` and ``content``, as read by ``sources.landing``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    when,
)

from playmart.functions import parsing
from playmart.functions.columns import as_column, to_one_based
from playmart.functions.csv_text import csv_fields, split_csv_records
from playmart.functions.json_values import (
    is_object,
    item_count,
    starts_with_bracket,
    parse_items,
    string_at,
)
from playmart.operators.joins import lookup_join
from playmart.schemas import MEASURE_RANGES


@dataclass(frozen=True)
class Field:
    """A source field: its ``name`` in the file, its parser and an optional output column name."""

    name: str
    parse: Callable[[Column], Column] = as_column
    renamed: str | None = None
    required: bool = False

    @property
    def column(self) -> str:
        """The name of the typed output column."""
        return self.renamed or self.name


USER_FIELDS = (
    Field("user_id"),
    Field("name", renamed="full_name"),
    Field("email"),
    Field("address"),
    Field("phone"),
    Field("dob", parsing.parse_date),
    Field("created_at", parsing.parse_timestamp),
)

TRANSACTION_FIELDS = (
    Field("transaction_id"),
    Field("user_id"),
    Field("amount", parsing.parse_amount),
    Field("currency"),
    Field("timestamp", parsing.parse_timestamp, renamed="paid_at"),
    Field("status"),
)

READING_FIELDS = (
    Field("sensor_id"),
    Field("timestamp", parsing.parse_timestamp, renamed="measured_at"),
    *[Field(measure, parsing.parse_double) for measure in MEASURE_RANGES],
    Field("quality_flag"),
)

# The 20 columns of the track catalogue, in file order.
CATALOG_FIELDS = (
    Field("id", renamed="track_id", required=True),
    Field("name", renamed="track_name"),
    Field("artists", parsing.parse_name_list),
    Field("album"),
    Field("release_date", parsing.parse_partial_date),
    Field("genre"),
    Field("popularity", parsing.parse_int),
    Field("duration_ms", parsing.parse_long),
    Field("explicit", parsing.parse_boolean, renamed="is_explicit"),
    Field("danceability", parsing.parse_double),
    Field("energy", parsing.parse_double),
    Field("key", parsing.parse_int, renamed="music_key"),
    Field("loudness", parsing.parse_double),
    Field("mode", parsing.parse_int, renamed="music_mode"),
    Field("speechiness", parsing.parse_double),
    Field("acousticness", parsing.parse_double),
    Field("instrumentalness", parsing.parse_double),
    Field("liveness", parsing.parse_double),
    Field("valence", parsing.parse_double),
    Field("tempo", parsing.parse_double),
)


def to_file_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select the typed columns for ``fields`` in order, aliased to their names in the file."""
    return df.select(*[col(field.column).alias(field.name) for field in fields])


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return the files whose logical path ends with ``suffix`` (case-sensitive)."""
    return files.filter(col("logical_path").endswith(suffix))


def json_rows(
    files: DataFrame, fields: Sequence[Field], before: Column | int = 0
) -> DataFrame:
    """Parse JSON files holding an array or a single object into rows with their file positions.

    Missing or unparsable values become null and the record is kept. ``before`` is the position
    offset: the number of elements in the file that precede ``content``.
    """
    exploded = files.select(
        "*", posexplode(parse_items("content")).alias("at", "record")
    )
    raw_records = exploded.filter(is_object("record")).select(
        "file_path",
        (to_one_based("at") + before).alias("record_pos"),
        *[
            string_at("record", f"$['{field.name}']").alias(field.column)
            for field in fields
        ],
    )
    return raw_records.withColumns(
        {field.column: field.parse(col(field.column)) for field in fields}
    )


def unreadable_json(files: DataFrame) -> DataFrame:
    """Return the files that ``json_rows`` cannot read, with the ``reason``."""
    parse_error = when(isnull(item_count("content")), "invalid_json").otherwise(
        "record_too_large"
    )
    reason = (
        when(isnull("content"), "hidden_file")
        .when(col("content") == "", "empty_file")
        .when(isnull(parse_items("content")), parse_error)
        .when(
            ~starts_with_bracket("content", "[") & ~starts_with_bracket("content", "{"),
            "not_a_list_or_object",
        )
    )
    # Explode instead of filtering so that Catalyst does not re-parse each file for the predicate.
    reasons = explode(array_compact(array(reason))).alias("reason")
    return files.select("file_path", reasons)


def split_csv(files: DataFrame) -> DataFrame:
    """Split CSV files into rows of ``record_text`` and position (``place``), skipping headers."""
    records = posexplode(split_csv_records("content")).alias("place", "record_text")
    return files.select("file_path", "landed_at", records).filter(col("place") > 0)


def _parse_csv_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    # Repartition to avoid skew: one file may hold most of the records, and parsing a record costs
    # far more than shuffling it.
    repartitioned = records.repartition("file_path", "place")
    return repartitioned.withColumn("values", csv_fields("record_text")).withColumns(
        {
            field.column: field.parse(get("values", index))
            for index, field in enumerate(fields)
        }
    )


def parse_csv_rows(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``split_csv`` records. Missing or invalid values become null; extras are dropped."""
    return _parse_csv_fields(records, fields).select(
        "file_path", *[field.column for field in fields]
    )


def validate_csv_rows(
    records: DataFrame, fields: Sequence[Field], *passthrough: str
) -> DataFrame:
    """Parse like ``parse_csv_rows``, adding a ``rejection`` to records not matching ``fields``.

    The rejection holds the raw record text and the first validation error. Every row keeps its
    ``place`` and the ``passthrough`` columns.
    """
    field_count = size("values")
    reason = when(
        field_count != len(fields),
        format_string(f"%d fields, not {len(fields)}", field_count),
    )
    for index, field in enumerate(fields):
        is_empty = isnull(get("values", index))
        if field.required:
            reason = reason.when(is_empty, f"missing {field.name}")
        reason = reason.when(
            ~is_empty & isnull(field.column), f"unparsable {field.name}"
        )
    rejection = when(isnotnull("reason"), struct("record_text", "reason"))
    return (
        _parse_csv_fields(records, fields)
        .withColumn("reason", reason)
        .withColumn("rejection", rejection)
        .select(
            "file_path",
            *[field.column for field in fields],
            "place",
            "rejection",
            *passthrough,
        )
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records rejected by ``validate_csv_rows``, with their file path and position."""
    first_positions = validated.groupBy("file_path").agg(
        F.min("place").cast("long").alias("first")
    )
    return lookup_join(
        validated.filter(isnotnull("rejection")), first_positions, ["file_path"]
    ).select(
        "file_path",
        (col("place") - col("first") + 1).alias("record_pos"),
        "rejection.*",
    )
