"""Numeric helpers for non-finite values, score rounding and vector math."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    count,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column

SCORE_DECIMALS = 9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity; null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_score(score: ColumnOrName, decimals: int = SCORE_DECIMALS) -> Column:
    """Round ``score`` so that floating-point error from summation order does not break ties.

    Avoids ``F.round``, which would allocate a BigDecimal for every row.
    """
    scale = 10.0**decimals
    return floor(as_column(score) * scale + 0.5) / scale


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the dot product of two vectors of columns as a single generated expression."""
    return reduce(operator.add, (a * b for a, b in zip(left, right, strict=True)))


def cosine_similarity(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the cosine similarity of two vectors of columns; null if either is null or zero."""
    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def norm(vector: ColumnOrName) -> Column:
    """Compute the L2 norm of a numeric array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def has_direction(vector: ColumnOrName) -> Column:
    """Check whether an array is a nonzero vector with only finite elements."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # With no match, array_contains returns null instead of false if the array contains a null.
    return is_finite(max_abs) & (max_abs > 0) & ~array_contains(vector, float("nan"))


def strict_sum(value: ColumnOrName) -> Column:
    """Return the sum over a group, or null if any of its values is null."""
    return when(count(value) == count("*"), F.sum(value))
