"""Small helpers for composing column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return transform(array(value), lambda x: func(x))[0]


def hash_bucket(value: ColumnOrName, num_buckets: ColumnOrName) -> Column:
    """Return a deterministic, uniformly distributed bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(value), as_column(num_buckets)).cast("int")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns`` that, unlike ``xxhash64``, reflects null positions."""
    return xxhash64(lit(seed), *map(isnull, columns), *columns)


def explode_buckets(num_buckets: ColumnOrName) -> Column:
    """Generate one row per possible ``hash_bucket`` id. ``num_buckets`` must be positive."""
    return explode(sequence(lit(0), as_column(num_buckets).cast("int") - 1))


def to_one_based(position: ColumnOrName) -> Column:
    """Convert a zero-based ``posexplode`` position to a one-based BIGINT."""
    return as_column(position).cast("long") + 1
