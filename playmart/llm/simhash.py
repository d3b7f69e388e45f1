"""Near-duplicate detection using SimHash and an exact Hamming distance search.

Identical fingerprints are deduplicated first. Two fingerprints within the radius differ in at most
that many of their bit blocks, so they share a bucket keyed by the other blocks (Manku et al., 2007).
Oversized buckets are split again in the same way. Buckets are scanned in bit-sliced form, and each
task emits only enough edges to connect the matches it found.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.bit_slices import find_spanning_edges
from playmart.llm.blocks import Batches, map_blocks, rebatch_by_group
from playmart.llm.texts import Texts, Words, xxh64
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup_join, union_all
from playmart.session import checkpoint_to_parquet, get_task_count

SEED = 42

# The target mean bucket size, which sets the initial key length, and the largest bucket to scan.
_MEAN_BUCKET_SIZE = 256
MAX_BUCKET_SIZE = 4096

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in over half of its shingle hashes."""
    words = Words(texts)
    starts = words.windows(shingle_words)
    num_windows = max(len(words) - shingle_words + 1, 0)
    space = pa.scalar(b" ", pa.large_binary())
    columns = [
        words.strings.slice(min(i, len(words)), num_windows)
        for i in range(shingle_words)
    ]
    hashes = xxh64(pc.binary_join_element_wise(*columns, space), SEED)[starts]

    bin_offsets = words.owners[starts] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    shingle_counts = np.maximum(words.counts - shingle_words + 1, 0)
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    fingerprints = (
        np.packbits(majority_bits, axis=1, bitorder="little").view("<u8").ravel()
    )

    short_text_indices = np.flatnonzero((words.counts > 0) & (shingle_counts == 0))
    word_lists = arrays.list_array(words.strings, words.offsets).take(
        short_text_indices
    )
    fingerprints[short_text_indices] = xxh64(pc.binary_join(word_lists, space), SEED)
    return fingerprints.view(np.int64)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit ``fingerprint`` that ignores spacing and ASCII case to ``docs``.

    A text with fewer than ``shingle_words`` words is one shingle. A text with no words gets zero.
    """

    def fingerprint_block(strings: pa.Array) -> list[np.ndarray]:
        return [compute_fingerprints(Texts(strings, lower=True), shingle_words)]

    return map_blocks(docs, ["text"], fingerprint_block, "fingerprint BIGINT")


def build_key_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    More bit blocks mean more masks but longer keys, which keeps buckets small as
    ``num_fingerprints`` grows.
    """
    num_blocks = radius + 1
    while num_fingerprints > _MEAN_BUCKET_SIZE * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block_index, 64, num_blocks))
        for block_index in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _extend_mask(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each extending ``mask`` with a block of its unset bits.

    Fingerprints within ``radius`` that match under ``mask`` also match under at least one of them.
    """
    bits = lit(np.left_shift(1, np.arange(64)).tolist()).cast("array<bigint>")
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def add_block(block_index: Column) -> Column:
        block_bits = F.filter(unset_bits, lambda _, i: i % (radius + 1) == block_index)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(radius)), add_block)


def buckets(
    distinct_fingerprints: DataFrame, radius: int, largest: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Assign each ``fingerprint`` to buckets so that any two within ``radius`` share a ``bucket``.

    Buckets with more than ``largest`` entries are rekeyed on more bits until none is oversized.
    """
    if radius < 0 or 2**radius > largest:
        raise ValueError(f"buckets of {largest} do not suit a radius of {radius}")

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
            "bucket", key
        )

    final_entries = []
    entries = assign_buckets(
        distinct_fingerprints,
        lit(build_key_masks(distinct_fingerprints.count(), radius)).cast(
            "array<bigint>"
        ),
    )
    while True:
        oversized_buckets = checkpoint_to_parquet(
            entries.groupBy("bucket").count().filter(col("count") > largest)
        )
        if oversized_buckets.isEmpty():
            return union_all([*final_entries, entries]).select("bucket", "fingerprint")
        final_entries.append(
            lookup_join(entries, oversized_buckets, ["bucket"], "left_anti")
        )
        entries_to_rekey = lookup_join(
            entries, oversized_buckets, ["bucket"], "left_semi"
        )
        entries = checkpoint_to_parquet(
            assign_buckets(
                entries_to_rekey, _extend_mask(col("mask"), radius)
            ).distinct()
        )


def find_fingerprint_edges(entries: DataFrame, radius: int) -> DataFrame:
    """Return edges connecting all fingerprints within ``radius`` bits in each of ``buckets``."""

    def scan_buckets(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches):
            endpoints = find_spanning_edges(
                *(column.to_numpy() for column in batch.columns), radius
            )
            yield pa.record_batch(list(endpoints), ["one", "other"])

    partitioned = entries.repartition(get_task_count(entries.sparkSession), "bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        scan_buckets, "one BIGINT, other BIGINT"
    )


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add the connected component's ``root`` to each row of a checkpointed fingerprint table."""
    distinct_fingerprints = checkpoint_to_parquet(
        fingerprints.select("fingerprint").distinct()
    )
    roots = find_connected_components(
        find_fingerprint_edges(buckets(distinct_fingerprints, radius), radius)
    )
    with_roots = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words form one group. Rows with a null id
    are linked like any other; a group of only such rows has a null ``component_id``.

    Duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    clustered = _cluster_fingerprints(checkpoint_to_parquet(fingerprints), radius)
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(clustered, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``.

    Document ids may be null or duplicated, so rows are checkpointed once with a unique row id. Only
    the ids of the rows to drop are joined back to the texts.
    """
    records = docs.select(
        "text", struct("*").withField("text", lit("")).alias("record")
    )
    records = with_fingerprints(records, shingle_words).withColumn(
        "row", monotonically_increasing_id()
    )
    records = checkpoint_to_parquet(records)
    clustered = _cluster_fingerprints(
        records.select("row", "record.doc_id", "fingerprint"), radius
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "fingerprint", "row")
    representatives = clustered.groupBy("root").agg(
        min_by("row", sort_key).alias("keeper")
    )
    duplicates = lookup_join(clustered, representatives, ["root"]).filter(
        col("row") != col("keeper")
    )
    deduplicated = records.join(
        checkpoint_to_parquet(duplicates.select("row")), "row", "anti"
    )
    restored_record = col("record").withField("text", col("text"))
    return deduplicated.select(restored_record.alias("record")).select("record.*")
