"""Tests for incremental loads with late-arriving, replayed and interrupted batches."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5

from playmart.jobs.incremental import PlayLoader
from playmart.sources import key_filters
from playmart.sources.filesystem import FileSystem
from playmart.sources.upserts import UpsertTable
from playmart.sources.versioned import VersionedTable
from tests.support import (
    SimulatedCrash,
    make_df,
    get_output_row_counts,
    collect_sorted_rows,
    stop,
    table,
)

VERSIONS_SCHEMA = "k string, version int, v string, seen int"


def _make_history(spark, *days: int):
    plays = [
        {"user_id": 1, "track_id": "t", "played_at": datetime(2025, 1, day)}
        for day in days
    ]
    return table(spark, "user_history", plays)


def test_upsert_replaces_row_only_with_strictly_newer_version(spark, out):
    target = UpsertTable(spark, out, "k", ["version"], earliest=["seen"])
    target.merge(
        make_df(spark, VERSIONS_SCHEMA, [(key, 5, "stored", 5) for key in "abc"])
    )
    batch = [
        ("a", 4, "older", 4),
        ("b", 5, "tie", 6),
        ("c", 6, None, 6),
        ("d", 1, "new", 6),
    ]
    for _ in range(2):
        target.merge(make_df(spark, VERSIONS_SCHEMA, batch))
        assert collect_sorted_rows(target.read()) == [
            ("a", 5, "stored", 4),
            ("b", 5, "stored", 5),
            ("c", 6, None, 5),
            ("d", 1, "new", 6),
        ]


def test_merge_appends_only_changed_rows_until_compaction(spark, out, monkeypatch):
    def get_data_files() -> set[str]:
        return set(target.read().inputFiles())

    target = UpsertTable(spark, out, "k", ["version"], cycle_merges=3)
    initial_df = make_df(
        spark, VERSIONS_SCHEMA, [(str(key), 1, "old", 1) for key in range(40)]
    )
    target.merge(initial_df)
    files_before = get_data_files()
    update_df = make_df(spark, VERSIONS_SCHEMA, [("7", 2, "new", 2)])
    target.merge(initial_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        target.merge(update_df)
    assert get_data_files() == files_before

    target.merge(update_df.union(initial_df))
    assert (
        files_before < get_data_files()
        and spark.read.parquet(*get_data_files() - files_before).count() == 1
    )
    assert collect_sorted_rows(target.read().groupBy("v").count()) == [
        ("new", 1),
        ("old", 39),
    ]
    target.merge(make_df(spark, VERSIONS_SCHEMA, [("8", 2, "new", 2)]))
    assert spark.read.parquet(*get_data_files()).count() == 40
    target.merge(make_df(spark, VERSIONS_SCHEMA, [("7", 3, "newer", 3)]))
    assert collect_sorted_rows(target.read().groupBy("v").count()) == [
        ("new", 1),
        ("newer", 1),
        ("old", 38),
    ]


def test_small_batch_prunes_most_row_groups_of_large_table(spark, out, monkeypatch):
    def make_versioned_df(ids_df, version: int):
        key = md5(col("id").cast("string")).alias("k")
        return ids_df.select(key, lit(version).alias("version"), "id")

    target = UpsertTable(
        spark, out, "k", ["version"], part_rows=100_000, row_group_rows=500
    )
    target.merge(make_versioned_df(spark.range(200_000), 1))
    for path in target.read().inputFiles():
        keys = pq.read_table(path.removeprefix("file://"), columns=["k"])[
            "k"
        ].to_pylist()
        assert keys == sorted(keys)

    batch_df = make_versioned_df(spark.range(0, 240_000, 6000), 2)
    assert sum(get_output_row_counts(target.find(batch_df), "FileScan")) < 200_000 / 10
    target.merge(batch_df)
    assert collect_sorted_rows(target.read().groupBy("version").count()) == [
        (1, 199_966),
        (2, 40),
    ]
    assert collect_sorted_rows(target.find(batch_df)) == collect_sorted_rows(batch_df)
    monkeypatch.setattr(key_filters, "MOST_LISTED_KEYS", 39)
    assert collect_sorted_rows(target.find(batch_df)) == collect_sorted_rows(batch_df)
    assert sum(get_output_row_counts(target.find(batch_df), "FileScan")) > 200_000


def test_partitions_compact_in_rotation_and_split_as_table_grows(spark, out):
    rng, expected = random.Random(1), {}
    keys = ["", "it's", "\\", "${x}", "🎶", *map(str, range(60))]
    table_options = {"cycle_merges": 4, "part_rows": 12, "row_group_rows": 8}
    target = UpsertTable(spark, out, "k", ["version"], **table_options)
    for batch_no in range(10):
        batch = [
            (key, rng.randrange(9), str(batch_no), 0) for key in rng.sample(keys, 14)
        ]
        files_before = set(target.read().inputFiles()) if batch_no else set()
        target.merge(make_df(spark, VERSIONS_SCHEMA, batch))
        expected |= {
            row[0]: row for row in batch if row[1] > expected.get(row[0], (0, -1))[1]
        }
        assert collect_sorted_rows(target.read()) == sorted(expected.values())
        base_files = {path for path in files_before if "=-" not in path}
        assert len(base_files - set(target.read().inputFiles())) <= len(base_files) / 2
    partition_ids = [int(partition) for partition in VersionedTable(spark, out).parts()]
    assert max(partition_ids) > 2 and not {-2, -3, -4, -5} & set(partition_ids)


def test_reloading_batch_with_new_plays_appends_them_and_updates_counts(spark, out):
    loader = PlayLoader(spark, out)
    loader.load(_make_history(spark, 5), 1)
    loader.load(_make_history(spark, 5).withColumn("track_id", lit("other")), 2)
    loader.load(_make_history(spark, 5, 6), 1)
    assert loader.plays.read().count() == 3
    assert collect_sorted_rows(loader.progress()) == [
        (1, date(2025, 1, 5), 1, 1, 1),
        (1, date(2025, 1, 6), 1, 1, 1),
        (2, date(2025, 1, 5), 1, 1, 2),
    ]


def test_play_load_resumes_after_crash_with_correct_counts(spark, out, monkeypatch):
    PlayLoader(spark, out).load(_make_history(spark, 5, 5, 6), 1)
    existing_partition = Path(out, "plays", "play_date=2025-01-05")
    files_before = set(existing_partition.iterdir())
    late_plays_df = _make_history(spark, 2, 5)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        PlayLoader(spark, out).load(late_plays_df, 2)

    loader = PlayLoader(spark, out)
    assert loader.finished_batches() == [1]
    loader.load(late_plays_df, 2)
    assert collect_sorted_rows(loader.progress().filter("batch_no = 2")) == [
        (2, date(2025, 1, 2), 1, 1, 1),
        (2, date(2025, 1, 5), 1, 0, 1),
    ]
    assert loader.plays.read().count() == 3
    assert set(existing_partition.iterdir()) == files_before
