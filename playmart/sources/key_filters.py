"""Point lookups in large Parquet files using Bloom filters and predicate pushdown.

Files are sorted by key and split into small row groups, each with a Bloom filter on the key. Given
an IN predicate, the reader skips every row group whose filter matches none of the keys, even when
the keys are too scattered for min/max statistics to prune anything.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

ROW_GROUP_ROWS = 1 << 16
MOST_LISTED_KEYS = 10_000

# A false positive on any lookup key causes an unnecessary row group read, so keep the rate low.
_BLOOM_FILTER_FPP = 1e-7
_BLOOM_FILTER_BYTES_PER_ROW = 16
# Parquet cannot size a Bloom filter if the byte limit is below this.
_MIN_BLOOM_FILTER_BYTES = 8 << 10


def bloom_filter_options(
    key: str, row_group_rows: int = ROW_GROUP_ROWS
) -> dict[str, object]:
    """Return Parquet options for row groups with a Bloom filter on ``key``, sized by row count."""
    return {
        "parquet.block.row.count.limit": row_group_rows,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": max(
            _BLOOM_FILTER_BYTES_PER_ROW * row_group_rows, _MIN_BLOOM_FILTER_BYTES
        ),
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
        f"parquet.enable.dictionary#{key}": False,
    }


@dataclass(frozen=True)
class KeyFilter:
    """A pushdown ``predicate`` matching a set of keys, with the ``xxhash64`` of each key."""

    predicate: Column
    hashes: list[int]


def build_key_filter(df: DataFrame, key: str) -> KeyFilter | None:
    """Build a filter for the distinct string or numeric keys in ``df``.

    Return None if there are more than ``MOST_LISTED_KEYS``.
    """
    keys_df = df.select(key).dropna().distinct().limit(MOST_LISTED_KEYS + 1)
    hex_keys, hashes = keys_df.select(
        F.hex(col(key).cast("string")), xxhash64(key)
    ).toArrow()
    if len(hashes) > MOST_LISTED_KEYS:
        return None
    # One SQL expression is much faster to build than a literal per key, and hex needs no escaping.
    key_type = df.schema[key].dataType.simpleString()
    template = (
        "string(X'{}')"
        if key_type == "string"
        else f"CAST(string(X'{{}}') AS {key_type})"
    )
    in_list = ", ".join(map(template.format, hex_keys.to_pylist()))
    return KeyFilter(
        expr(f"`{key}` IN ({in_list})" if in_list else "false"), hashes.to_pylist()
    )
