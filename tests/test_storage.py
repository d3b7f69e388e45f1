"""Tests for versioned tables, exports, snapshots and the shared checkpoint directory."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from playmart.errors import DataCheckError
from playmart.session import (
    checkpoint,
    passing_steps,
    checkpoint_to_parquet,
    get_shared_dir,
)
from playmart.sources import exports
from playmart.sources.filesystem import FileSystem
from playmart.sources.jdbc import MAX_CONNECTIONS, jdbc_partition_options
from playmart.sources.versioned import VersionedTable
from tests.support import SimulatedCrash, make_df, collect_sorted_rows, stop


def _make_ids_df(spark, *values: int):
    return make_df(spark, "id long", [(value,) for value in values])


def test_new_version_can_be_derived_from_current_version(spark, out):
    table = VersionedTable(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(_make_ids_df(spark, 1, 2), owner="a", step=1)
    first_version_df = table.read()
    table.replace(first_version_df.withColumn("id", col("id") * 10), step=2)
    table.append(_make_ids_df(spark, 7))
    assert collect_sorted_rows(table.read()) == [(7,), (10,), (20,)]
    assert collect_sorted_rows(first_version_df) == [(1,), (2,)]
    assert table.properties() == {"owner": "a", "step": 2}
    [unused_dir] = table.unused_folders()
    assert all(unused_dir in path for path in first_version_df.inputFiles())


def test_crash_before_commit_preserves_previous_version(spark, out, monkeypatch):
    table = VersionedTable(spark, out)
    table.replace(_make_ids_df(spark, 1), step=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        table.replace(_make_ids_df(spark, 2), step=2)
    assert (collect_sorted_rows(table.read()), table.properties()) == (
        [(1,)],
        {"step": 1},
    )
    table.replace(_make_ids_df(spark, 3))
    assert collect_sorted_rows(table.read()) == [(3,)]


def test_partitions_can_be_read_and_replaced_individually(spark, out):
    VersionedTable(spark, out, "id div 10").replace(_make_ids_df(spark, 1, 11, 12, 21))
    table = VersionedTable(spark, out)
    untouched_files = table.read(["0"]).inputFiles()
    assert table.parts_of(_make_ids_df(spark, 15, 25)) == {"1", "2"}
    table.replace(_make_ids_df(spark, 15), parts={"1", "2"})
    assert collect_sorted_rows(table.read()) == [(1,), (15,)]
    assert table.read(["0"]).inputFiles() == untouched_files
    assert collect_sorted_rows(table.read(["2"])) == []
    with pytest.raises(ValueError, match="columns"):
        table.append(make_df(spark, "id int", [(3,)]))


def test_csv_export_round_trips_through_standard_csv_reader(spark, out):
    texts = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        ' "q", \\ ',
        "null",
        "#",
        "Đà 🎧",
        "id,text,at",
    ]
    rows = [
        (n, text, datetime(2025, 1, 2, 3, 4, 5, n * 1000))
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, "id int, text string, at timestamp_ntz", rows).repartition(3)
    assert collect_sorted_rows(exports.write_csv(df, out, "notes")) == rows

    records = []
    for part_file in Path(out, "notes.csv").glob("part-*"):
        assert (
            part_file.read_bytes().startswith(b"id,text,at\r\n")
            and part_file.read_bytes()[-2:] == b"\r\n"
        )
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert (
        sorted(
            (int(r["id"]), r["text"], datetime.fromisoformat(r["at"])) for r in records
        )
        == rows
    )


def test_csv_export_writes_nulls_and_empty_strings_identically(spark, out):
    exported_df = exports.write_csv(
        make_df(spark, "text string", [("",), (None,), ("a",)]), out, "notes"
    )
    assert collect_sorted_rows(exported_df) == [(None,), (None,), ("a",)]


def test_csv_export_rejects_empty_input_and_preserves_previous_export(spark, out):
    exports.write_csv(_make_ids_df(spark, 1), out, "ids")
    with pytest.raises(ValueError, match="without rows"):
        exports.write_csv(_make_ids_df(spark), out, "ids")
    assert collect_sorted_rows(
        exports.read_csv(spark, f"{out}/ids.csv", "id long")
    ) == [(1,)]
    assert collect_sorted_rows(
        exports.write_csv(_make_ids_df(spark, 2), out, "ids")
    ) == [(2,)]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "ids.json").write_text("someone's file")
    with pytest.raises(FileExistsError):
        exports.write_json(_make_ids_df(spark, 1), str(tmp_path), "ids")
    with pytest.raises(ValueError, match="plain"):
        exports.write_json(_make_ids_df(spark, 1), str(tmp_path), "../ids")
    assert (tmp_path / "ids.json").read_text() == "someone's file"


def test_snapshots_preserve_nulls_unicode_and_earlier_epochs(spark, out):
    schema = "name string, href string"
    first_snapshot_df = make_df(spark, schema, [("Sơn 🎶", None)])
    exports.write_snapshot(first_snapshot_df, out, "artists", 10)
    exports.write_snapshot(make_df(spark, schema, [("", "x")]), out, "artists", 20)
    exports.write_snapshot(first_snapshot_df.repartition(2), out, "artists", 10)
    with pytest.raises(DataCheckError, match="other rows"):
        exports.write_snapshot(
            make_df(spark, schema, [("again", "x")]), out, "artists", 20
        )

    snapshots_df = exports.read_snapshots(
        spark, out, "artists", first_snapshot_df.schema
    )
    assert collect_sorted_rows(snapshots_df) == [("", "x", 20), ("Sơn 🎶", None, 10)]
    part_files = Path(exports.snapshot_path(out, "artists", 10)).glob("*.json")
    text = "".join(part_file.read_text(encoding="utf-8") for part_file in part_files)
    assert "Sơn 🎶" in text and json.loads(text) == {"name": "Sơn 🎶", "href": None}


def test_read_snapshots_ignores_uncommitted_snapshot(spark, out, monkeypatch):
    df = _make_ids_df(spark, 1)
    exports.write_snapshot(df, out, "ids", 10)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        exports.write_snapshot(df, out, "ids", 20)
    assert collect_sorted_rows(
        exports.read_snapshots(spark, out, "ids", df.schema)
    ) == [(1, 10)]


def test_checkpoints_are_written_to_shared_dir(spark):
    assert collect_sorted_rows(checkpoint(_make_ids_df(spark, 1))) == [(1,)]
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        shared_dir in path
        for path in checkpoint_to_parquet(_make_ids_df(spark, 1)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_jdbc_partition_count_scales_up_to_connection_limit():
    partition_counts = [
        jdbc_partition_options("id", 1, upper_bound)["numPartitions"]
        for upper_bound in (1, 2_500_000, 10**12)
    ]
    assert partition_counts == [1, 3, MAX_CONNECTIONS]


def test_passing_steps_cleans_up_only_its_own_temporary_tables(spark):
    fs = FileSystem(spark, get_shared_dir(spark))
    with pytest.raises(SimulatedCrash), passing_steps(spark) as temp_checkpoint:
        temp_df = temp_checkpoint(_make_ids_df(spark, 1, 2))
        temp_files = temp_df.inputFiles()
        retained_df = checkpoint_to_parquet(temp_df)
        assert temp_files and all(map(fs.exists, temp_files))
        raise SimulatedCrash
    assert not any(map(fs.exists, temp_files))
    assert collect_sorted_rows(retained_df, "id") == [(1,), (2,)]
