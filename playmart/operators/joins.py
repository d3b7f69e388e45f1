"""Union helpers and skew-resistant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from playmart.functions.columns import ColumnOrName, as_column
from playmart.functions.numbers import null_to_zero
from playmart.operators.ranking import running_max_before

# Maximum number of 64-bit words in the ``split_by_key_bitmap`` bitmap. Must be a power of two.
SIEVE_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution broadcasts a side that is small enough, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, which
    Spark skips for a side that was just grouped by the join key. An extra join column forces that
    shuffle. The column is placed before the key and is always zero, so it compresses well.
    """

    def add_dummy_key(side: DataFrame) -> DataFrame:
        # A literal would be removed by constant folding.
        zero = F.hash(keys[0]).bitwiseAND(0).alias("_zero")
        key_index = side.columns.index(keys[0])
        return side.select(*side.columns[:key_index], zero, *side.columns[key_index:])

    return (
        add_dummy_key(df)
        .join(add_dummy_key(lookup_df), [*keys, "_zero"], how)
        .drop("_zero")
    )


def split_by_key_bitmap(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``lookup_df`` and rows that cannot.

    Broadcasts a bounded-size bitmap with a bit set for each lookup key, so ``df`` is not shuffled.
    Only the first result, which may contain false positives, needs an exact join.
    """
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    word_index = shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = null_to_zero("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_time: ColumnOrName,
    version_time: ColumnOrName,
    version_id: str,
) -> DataFrame:
    """Join each row to its key's latest version at or before its time, dropping unmatched rows.

    Both time columns must have the same type, and ``version_id`` breaks ties. Rows and versions are
    unioned into one timeline per key and the latest version is forward-filled, which avoids a
    many-to-many join on hot keys.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    time = as_column(version_time)
    version = struct(time.alias("_time"), col(version_id).alias("_id"), *value_columns)
    timeline = versions.select(
        *keys, time.alias("_time"), version.alias("_version")
    ).unionByName(df.withColumn("_time", as_column(row_time)), allowMissingColumns=True)
    # The trailing hash lets range partitioning split rows that share the same key and time.
    order = ["_time", isnull("_version"), xxhash64("_version._id", *df.columns)]
    timeline = timeline.dropna(subset=[*keys, "_time"])
    filled_df = running_max_before(timeline, keys, order, "_version", "_match")
    matched_df = filled_df.filter(isnull("_version") & isnotnull("_match"))
    return matched_df.select(*df.columns, *[f"_match.{name}" for name in value_columns])
