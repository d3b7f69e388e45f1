"""Tests for skew-resistant ranking, join and graph operators against plain Python references."""

import itertools
import random

from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from playmart.operators.components import find_connected_components
from playmart.operators.joins import as_of_join, lookup_join
from playmart.operators.ranking import running_max_before, latest_by, numbered, top_k
from tests.support import make_df, get_executed_plan, collect_sorted_rows


def _skewed_rows() -> list[tuple]:
    """Return (group, value) rows with distinct values, about half of them in the null group."""
    rng = random.Random(1)
    return [
        (rng.choice([None, None, None, "a", "b", "c"]), v)
        for v in rng.sample(range(9000), 900)
    ]


def _values_by_group(rows: list[tuple]) -> dict:
    return {group: sorted(v for g, v in rows if g == group) for group, _ in rows}


def test_latest_by_returns_entire_row_including_nulls(spark):
    versions = [(1, 1, 9, "old"), (1, 2, 1, "tie"), (1, 2, 2, None)]
    df = make_df(spark, "k int, t int, id int, v string", versions)
    assert collect_sorted_rows(latest_by(df, ["k"], ["t", "id"], count("*"))) == [
        (1, 2, 2, None, 3)
    ]


def test_row_numbers_continue_across_range_partitions(spark):
    rows = _skewed_rows()
    result = numbered(make_df(spark, "g string, v int", rows), ["g"], [desc("v")], "n")
    expected = {
        (g, v, n)
        for g, values in _values_by_group(rows).items()
        for n, v in enumerate(values[::-1], 1)
    }
    assert set(collect_sorted_rows(result)) == expected


def test_row_numbering_distributes_single_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = numbered(spark.range(4000), [], ["id"], "n").withColumn(
        "task", spark_partition_id()
    )
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [(n, n + 1) for n in range(4000)]
    assert len({partition_id for *_, partition_id in rows}) > 3


def test_running_max_before_carries_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = _skewed_rows()
    result = running_max_before(
        make_df(spark, "g string, v int", rows), ["g"], ["v"], "v", "before"
    )
    expected = {
        (group, value, previous_max)
        for group, values in _values_by_group(rows).items()
        for previous_max, value in itertools.pairwise([None, *values])
    }
    assert set(collect_sorted_rows(result)) == expected


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") > 10)
    assert (
        "Partial" in get_executed_plan(top_k(df, ["g"], ["id"], 3)).split("Exchange")[1]
    )


def test_top_k_supports_k_above_optimiser_threshold(spark):
    assert collect_sorted_rows(top_k(spark.range(3000), [], ["id"], 1500)) == [
        (n, n + 1) for n in range(1500)
    ]


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") > 5000, 0).otherwise(col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup_join(df, counts_df, ["key"]))


def test_lookup_join_matches_int_and_long_keys(spark):
    df = make_df(spark, "k int", [(1,), (None,)])
    lookup_df = make_df(spark, "k long, v string", [(1, "a")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "a"),
    ]


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["a", "a", "b", "c", None]), rng.randint(0, 9))
        for n in range(200)
    ]
    versions = [
        (n, rng.choice(["a", "a", "b", None]), rng.randint(2, 9)) for n in range(200)
    ]
    result = as_of_join(
        make_df(spark, "row int, k string, at int", rows),
        make_df(spark, "id int, k string, since int", versions),
        ["k"],
        "at",
        "since",
        "id",
    )
    candidates = {
        row_id: [
            (valid_from, n)
            for n, version_key, valid_from in versions
            if key and version_key == key and valid_from <= event_time
        ]
        for row_id, key, event_time in rows
    }
    assert dict(collect_sorted_rows(result, "row", "id")) == {
        row_id: max(v)[1] for row_id, v in candidates.items() if v
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*itertools.pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (1, 2), (7, 7)]
    roots = dict(
        collect_sorted_rows(
            find_connected_components(make_df(spark, "a int, b int", edges))
        )
    )
    star_roots = dict.fromkeys([*range(501, 600), 999], 500)
    assert roots == {**dict.fromkeys(range(101, 400), 100), **star_roots, 2: 1, 3: 1}
