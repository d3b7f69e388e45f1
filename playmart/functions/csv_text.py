"""Parse and format CSV in a string column, where Spark's file reader cannot be used.

The dialect is RFC 4180 with LF or CRLF line endings: quoted fields may contain commas, doubled
quotes and line breaks, and empty lines are skipped. An unterminated quote extends to the end of the
text. All quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from playmart.functions.columns import ColumnOrName

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*+)'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split a file's contents into records, including the header, without line endings."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def _extract_raw_fields(record: ColumnOrName) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def csv_field_count(record: ColumnOrName) -> Column:
    """Return the number of fields in a record."""
    return size(_extract_raw_fields(record))


def csv_fields(record: ColumnOrName) -> Column:
    """Parse a record into an array of unquoted values. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
        return (
            when(field.isin("", '"', '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return transform(_extract_raw_fields(record), parse_field)


def format_csv_record(values: Sequence[Column]) -> Column:
    """Format strings as a CSV record, quoting only where needed. Null becomes an empty field."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(
            coalesce(value, lit(""))
        )

    line = concat_ws(",", *map(format_field, values))
    # A single empty field must be quoted, or the record would be an empty line.
    return line if len(values) > 1 else when(line == "", '""').otherwise(line)
