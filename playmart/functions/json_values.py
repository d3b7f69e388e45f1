"""Strict JSON (RFC 8259) parsing into VARIANT values, and typed accessors without coercion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, as_column, evaluate_once
from playmart.functions.parsing import parse_count

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# No single quotes outside strings, and no raw control characters inside them.
_STRICT_QUOTING = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1F]++|\\.)*+")*+\z"""
# A VARIANT is limited to 128 MB and uses at most a few bytes per input character.
_SAFE_VARIANT_SIZE = 8 << 20


def parse_json(text: ColumnOrName) -> Column:
    """Parse ``text`` as a VARIANT, returning null unless it is exactly one valid JSON value.

    Valid JSON that is too large for a VARIANT fails the job instead of being treated as invalid.
    """
    message = (
        "a valid JSON value of %d bytes is too large to read; a VARIANT holds 128 MB"
    )
    size_error = raise_error(format_string(message, octet_length(text)))
    return coalesce(parse_json_or_null(text), when(is_large_json(text), size_error))


def parse_json_or_null(text: ColumnOrName) -> Column:
    """Like ``parse_json``, but return null for an oversized value.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect it, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if there is no trailing content.
    """
    wrapped, sentinel = _wrap_with_sentinel(text)

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == sentinel, value_at(pair, "$[0]")
        )

    return evaluate_once(try_parse_json(wrapped), unwrap)


def is_large_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is valid JSON that may not fit a VARIANT, using a streaming parser."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    is_valid = get_json_object(wrapped, "$[1]").eqNullSafe(sentinel)
    is_strict = is_valid & as_column(text).rlike(_STRICT_QUOTING)
    return when(octet_length(text) > _SAFE_VARIANT_SIZE, is_strict).otherwise(False)


def extract_json_string(text: ColumnOrName, key: str) -> Column:
    """Extract the string at ``key`` from a JSON object of any size; null for other types."""
    # A wildcard path preserves a string's quotes, which distinguishes it from a number.
    quoted = get_json_object(concat(lit("["), text, lit("]")), f"$[*].{key}")
    return when(quoted.startswith('"'), get_json_object(text, f"$.{key}"))


def _wrap_with_sentinel(text: ColumnOrName) -> tuple[Column, Column]:
    sentinel = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(","), sentinel, lit("]")), sentinel


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Check whether ``text`` starts with ``bracket``, ignoring leading JSON whitespace."""
    return as_column(text).rlike(rf"\A[ \t\r\n]*+\{bracket}")


def parse_items(text: ColumnOrName, item_type: str = "variant") -> Column:
    """Parse JSON into an array, wrapping a non-array value as one element; null for invalid JSON.

    A VARIANT is limited to 128 MB, so each element is parsed into its own VARIANT instead of one
    for the whole file. An ``item_type`` of "string" avoids VARIANT entirely. A sentinel detects
    trailing content, as in ``parse_json``.
    """
    is_array = starts_with_bracket(text, "[")
    sentinel = xxhash64(text).cast("string")
    opening, closing = (when(is_array, "").otherwise(bracket) for bracket in "[]")
    wrapped = concat(lit("["), opening, text, closing, lit(",["), sentinel, lit("]]"))

    def unwrap(pair: Column) -> Column:
        items = get(pair, 0)
        parsed_sentinel = get(get(pair, 1), 0).cast("string")
        return when(
            (parsed_sentinel == sentinel) & (is_array | (size(items) == 1)), items
        )

    return evaluate_once(
        from_json(wrapped, f"array<array<{item_type}>>", _STRICT_JSON_OPTIONS), unwrap
    )


def item_count(text: ColumnOrName) -> Column:
    """Count the elements from ``parse_items``, regardless of their size; null for invalid JSON."""
    return array_size(parse_items(text, "string")).cast("long")


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the VARIANT at ``path``, or SQL null if it is missing. JSON nulls are preserved."""
    return try_variant_get(value, path, "variant")


def is_object(value: ColumnOrName) -> Column:
    """Check whether ``value`` is an object, the only JSON type that casts to a struct."""
    return try_variant_get(value, "$", "struct<any:variant>").isNotNull()


def array_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def as_list(value: ColumnOrName) -> Column:
    """Return an array's elements, or an object as a one-element array; null for other types."""
    return when(is_object(value), array(value)).otherwise(array_elements(value))


def _get_typed_value(value: ColumnOrName, path: str, data_type: str) -> Column:
    has_type = schema_of_variant(value_at(value, path)) == data_type
    return when(has_type, try_variant_get(value, path, data_type))


def string_at(value: ColumnOrName, path: str) -> Column:
    """Return the decoded string at ``path``, or null for other types."""
    return _get_typed_value(value, path, "STRING")


def integer_at(value: ColumnOrName, path: str) -> Column:
    """Return the integer at ``path`` if it fits in 64 bits, or null for any other value."""
    return _get_typed_value(value, path, "BIGINT")


def count_at(value: ColumnOrName, path: str) -> Column:
    """Like ``integer_at``, but also accept counts that APIs send as digit strings."""
    return coalesce(integer_at(value, path), parse_count(string_at(value, path)))
