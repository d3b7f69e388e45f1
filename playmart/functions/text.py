"""String normalization and tokenization. Whitespace means ASCII space, tab, LF, VT, FF and CR."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    trim,
    upper,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column, evaluate_once

WHITE_SPACE = " \t\n\x0b\f\r"
LIST_SEPARATOR = "|"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a non-whitespace character; null for null input."""
    text = as_column(text)
    # Whitespace sorts before "!", so the comparison short-circuits the regex for most values.
    return (text >= "!") | text.rlike(r"\S")


def blank_to_null(text: ColumnOrName) -> Column:
    """Return ``text`` unchanged, or null if it is blank."""
    return when(has_text(text), as_column(text))


def trim_or_default(text: ColumnOrName, default: str) -> Column:
    """Return ``text`` trimmed, or ``default`` if it is null or blank."""
    return when(has_text(text), trimmed(text)).otherwise(default)


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name to a join key: lowercase, trim and collapse whitespace; null if blank."""
    name = as_column(name)
    needs_collapse = reduce(
        operator.or_, map(name.contains, ["  ", *WHITE_SPACE.lstrip(" ")])
    )
    collapsed = when(needs_collapse, regexp_replace(name, r"\s+", " ")).otherwise(name)
    return when(has_text(name), lower(trim(collapsed)))


def name_keys(names: ColumnOrName) -> Column:
    """Return the distinct join keys of ``names``, in order of first appearance; never null."""
    keys = transform(F.filter(names, has_text), name_key)
    return coalesce(array_distinct(keys), array())


def normalize_market_code(market: ColumnOrName) -> Column:
    """Trim and uppercase a country code; null if blank."""
    return when(has_text(market), upper(trimmed(market)))


def joined(values: ColumnOrName) -> Column:
    """Join an array into a delimited string, which is empty for a null or empty array."""
    return concat_ws(LIST_SEPARATOR, values)


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` on whitespace, without normalizing the tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def extract_sorted_terms(text: ColumnOrName) -> Column:
    """Extract sorted, lowercase tokens of Unicode letters, marks and digits, keeping duplicates."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return sort_array(transform(tokens, lambda token: lower(token)))


def term_counts(text: ColumnOrName) -> Column:
    """Return a map of term frequencies for ``text``, or null if it has no terms.

    Run-length encoding the sorted terms within each row avoids a shuffle.
    """

    def find_run_ends(terms: Column) -> Column:
        indices = sequence(lit(0), size(terms) - 1)
        return F.filter(indices, lambda i: ~get(terms, i).eqNullSafe(get(terms, i + 1)))

    def build_count_map(terms: Column, ends: Column) -> Column:
        lengths = transform(
            ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
        )
        return map_from_arrays(transform(ends, lambda end: get(terms, end)), lengths)

    def count_terms(terms: Column) -> Column:
        return when(
            size(terms) > 0,
            evaluate_once(
                find_run_ends(terms), lambda ends: build_count_map(terms, ends)
            ),
        )

    return evaluate_once(extract_sorted_terms(text), count_terms)
