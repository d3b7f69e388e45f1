"""Tests for the external shuffle: valid permutation, balanced shards and partitioning invariance."""

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit, pmod, xxhash64

from playmart.llm import queries, sharding
from tests.llm.corpus import documents, stored
from tests.support import get_executed_plan, collect_sorted_rows


def assert_shards_balanced(assignments, num_shards):
    assert sorted(assignments) == sorted(
        divmod(i, num_shards)[::-1] for i in range(len(assignments))
    )


def test_positions_match_in_memory_fisher_yates(spark):
    index, seed = col("id"), lit(7).cast("long")
    position = sharding.fisher_yates_position(index, lit(60), seed)
    rows = collect_sorted_rows(
        spark.range(60).select(index, pmod(xxhash64(seed, index), index + 1), position)
    )
    items = list(range(60))
    for i, swap_index, _ in rows:
        items[i], items[swap_index] = items[swap_index], items[i]
    assert [row[2] for row in rows] == [items.index(item) for item in range(60)]


def test_bucket_permutations_are_uniformly_distributed(spark):
    indexes = [lit(i).cast("long") for i in range(3)]
    positions = [
        sharding.fisher_yates_position(index, lit(3), col("id")) for index in indexes
    ]
    permutation_counts = Counter(
        collect_sorted_rows(spark.range(6000).select(*positions).toDF("a", "b", "c"))
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(3000)])
    shuffled_df = sharding.shuffle_into_shards(docs, 7)
    rows = collect_sorted_rows(shuffled_df, "doc_id", "shard", "slot")
    assert_shards_balanced([row[1:] for row in rows], 7)
    assert abs(np.corrcoef(np.array(rows).T)[0, 2]) < 0.06
    assert rows == collect_sorted_rows(
        sharding.shuffle_into_shards(docs.repartition(5), 7), "doc_id", "shard", "slot"
    )
    assert rows != collect_sorted_rows(
        sharding.shuffle_into_shards(docs, 7, seed=1), "doc_id", "shard", "slot"
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(shuffled_df))


def test_duplicate_rows_are_evenly_distributed(spark):
    docs = documents(spark, [(i, "text") for i in range(2000)] + [(None, None)] * 1000)
    rows = collect_sorted_rows(
        sharding.shuffle_into_shards(docs, 4), "doc_id", "shard", "slot"
    )
    assert_shards_balanced([row[1:] for row in rows], 4)
    quintile_counts = Counter(slot // 150 for doc_id, _, slot in rows if doc_id is None)
    assert len(quintile_counts) == 5 and max(quintile_counts.values()) < 260


def test_output_files_preserve_all_documents_and_columns(spark, mixed_dir, out):
    actual = collect_sorted_rows(queries.training_shards(spark, mixed_dir, out))
    rows = stored(mixed_dir, "documents", "doc_id", "text")
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in contents
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert_shards_balanced([row[4:6] for row in actual], 16)
    written_rows = collect_sorted_rows(
        spark.read.parquet(out), "doc_id", "text", "key", "`a.b`"
    )
    assert Counter(written_rows) == Counter((*row, "key", "a.b") for row in rows)
