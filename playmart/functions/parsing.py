"""Strict parsers for strings from external sources. Each returns null for malformed input.

Spark's casts are lenient: they trim, and accept signs, suffixes and partial values. The format is
therefore validated by a regex first, and the cast only checks that the value is valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_QUOTED_NAME = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(_matches(text, pattern), as_column(text).try_cast(data_type))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count that an API sent as 1 to 18 ASCII digits."""
    return _cast_if(text, r"\d{1,18}", "long")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if(text, r"[+-]?\d+", "int")


def parse_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return _cast_if(text, r"[+-]?\d+", "long")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent."""
    return _cast_if(text, rf"{_DECIMAL}(?:[eE][+-]?\d+)?", "double")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal number without an exponent as DECIMAL(5,2), rounding half up."""
    return _cast_if(text, _DECIMAL, "decimal(5,2)")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse exactly ``True`` or ``False``."""
    return _cast_if(text, "True|False", "boolean")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date."""
    return _cast_if(text, _DATE, "date")


def parse_partial_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd, yyyy-MM or yyyy date. A missing month or day defaults to 1."""
    return _cast_if(text, r"(?!0000)\d{4}(?:-\d\d){0,2}", "date")


def parse_release_date(text: ColumnOrName) -> Column:
    """Like ``parse_partial_date``, but years before 1000 are placeholders and return null."""
    return when(~as_column(text).startswith("0"), parse_partial_date(text))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with no time zone and optional microseconds."""
    return _cast_if(text, rf"{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?", "timestamp_ntz")


def parse_name_list(text: ColumnOrName) -> Column:
    """A literal such as ``['A', "B's C"]`` as a list. A backslash escapes a quote or itself."""
    is_list = _matches(
        text, rf"\[\s*+(?:{_QUOTED_NAME}(?:\s*+,\s*+{_QUOTED_NAME})*+)?\s*+\]"
    )

    def unquote(name: Column) -> Column:
        return regexp_replace(
            substring(name, 2, length(name) - 2), r"""\\(['"\\])""", "$1"
        )

    return when(
        is_list, transform(regexp_extract_all(text, lit(_QUOTED_NAME), 0), unquote)
    )
