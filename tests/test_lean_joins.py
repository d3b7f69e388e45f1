"""Tests for joins that minimize shuffled data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from playmart.operators import joins
from tests.support import collect_sorted_rows, sum_shuffle_metric


@pytest.mark.parametrize("words", [1, 1024])
def test_bitmap_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(2000).select(nullif(col("id") % 1000, lit(7)).alias("key"))
    keys_df = spark.range(0, 1000, 20).select(col("id").cast("int").alias("key"))
    candidates_df, unmatched_df = joins.split_by_key_bitmap(df, keys_df, ["key"])
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.join(keys_df, "key").isEmpty() and not unmatched_df.isEmpty()


def test_lookup_join_has_low_shuffle_overhead(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df, lookup_df = (
        spark.range(size).select(F.hash("id").alias("key")) for size in (50_000, 100)
    )
    baseline_bytes = sum_shuffle_metric(df.join(lookup_df, "key", "left"), unit="Bytes")
    assert (
        sum_shuffle_metric(joins.lookup_join(df, lookup_df, ["key"]), unit="Bytes")
        < 1.2 * baseline_bytes
    )
