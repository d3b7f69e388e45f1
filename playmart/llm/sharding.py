"""Shuffle a table into training shards with a seeded two-pass external shuffle.

The first pass distributes records into small buckets by a seeded hash. The second applies a
Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniform permutation of the
table, which is assigned to shards round-robin. Only built-in functions run on executors.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import union_all
from playmart.operators.ranking import numbered, running_total
from playmart.session import checkpoint_to_parquet

# Each record replays the swaps of its own bucket, so this also sets the cost per record.
BUCKET_ROWS = 256


def shuffle_into_shards(
    docs: DataFrame, num_shards: int = 16, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. A bucket averages at most ``bucket_bytes`` of text and
    ``BUCKET_ROWS`` rows. The order depends on ``seed``, ``doc_id`` and ``text``, not on the input
    partitioning. Either column may be null, and rows that match on both still get distinct
    positions.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = docs.drop("shard", "slot").select(
        struct("*").alias("record"), xxhash64(lit(seed), "doc_id", "text").alias("key")
    )
    bucketed, bucket_sizes = _assign_buckets(records, bucket_bytes)
    bucket_offsets = running_total(bucket_sizes, [], ["bucket"], "size", "end")
    initial_index = row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    indexed = bucketed.withColumn("arrival", initial_index.cast("long")).join(
        bucket_offsets, "bucket"
    )
    shuffled_index = fisher_yates_position(
        col("arrival"), col("size"), xxhash64(lit(seed), "bucket")
    )
    with_positions = indexed.select(
        "record", (col("end") - col("size") + shuffled_index).alias("position")
    )
    return with_positions.select(
        "record.*",
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position DIV {num_shards}").alias("slot"),
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet and return the written data.

    ``output_dir`` must not exist yet. It is partitioned as ``shard=<n>``, and each file is sorted
    by slot.

    Duplicate rows are preserved, as are other columns unless they share a name with an output
    column. Empty input returns no rows.
    """
    sharded_docs = shuffle_into_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_docs.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_dir)


def fisher_yates_position(index: Column, size: Column, seed: Column) -> Column:
    """Return the final position of item ``index`` when ``size`` items are shuffled with ``seed``.

    Step ``i`` of the shuffle swaps position ``i`` with a random position from 0 to ``i``. An item
    first moves at its own step, and again whenever its position is drawn. Tracing each item
    independently avoids collecting the bucket's records into an array.
    """

    def swap(position: Column, step: Column) -> Column:
        target = pmod(xxhash64(seed, step), step + 1)
        return (
            when(position == step, target)
            .when(position == target, step)
            .otherwise(position)
        )

    return aggregate(sequence(index, size - 1), index, swap)


def _assign_buckets(
    records: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``records`` with a ``bucket`` column, and the ``size`` of each bucket.

    One aggregation by key gives both the number of buckets and their sizes, so the texts are read
    once before the shuffle, and again only if some key has too many duplicates for one bucket.
    """
    text_bytes = F.sum(octet_length("record.text")).alias("bytes")
    key_stats = checkpoint_to_parquet(
        records.groupBy("key").agg(count("*").alias("copies"), text_bytes)
    )
    total_rows, total_bytes, max_copies = key_stats.agg(
        F.sum("copies"), F.sum("bytes"), F.max("copies")
    ).first()
    if total_rows and max_copies > BUCKET_ROWS:
        is_skewed = col("copies") > BUCKET_ROWS
        skewed_keys = checkpoint_to_parquet(key_stats.filter(is_skewed).select("key"))
        salted = _salt_duplicate_keys(records.join(skewed_keys, "key", "semi"))
        records = records.join(skewed_keys, "key", "anti").unionByName(salted)
        salted_stats = salted.select("key", lit(1).alias("copies"))
        key_stats = union_all([key_stats.filter(~is_skewed), salted_stats])
    num_buckets = math.ceil(
        max(1, (total_rows or 0) / BUCKET_ROWS, (total_bytes or 0) / bucket_bytes)
    )
    bucket = pmod("key", lit(num_buckets)).alias("bucket")
    bucket_sizes = key_stats.groupBy(bucket).agg(F.sum("copies").alias("size"))
    return records.select("*", bucket), checkpoint_to_parquet(bucket_sizes)


def _salt_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Salt duplicate keys so that each record gets its own key."""
    with_row_ids = duplicates.withColumn("row", monotonically_increasing_id())
    ranked = numbered(with_row_ids, ["key"], ["row"], "copy")
    return ranked.select("record", xxhash64("key", "copy").alias("key"))
