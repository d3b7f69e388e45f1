"""Tests for the persisted staging table, file ingestion and the copy to the raw layer."""

from datetime import datetime

import pytest
from pyspark.sql.functions import upper

from playmart.errors import DataCheckError
from playmart.jobs.staging import StagingTable, copy_to_raw
from playmart.operators.staging import scan_with_preview
from playmart.plans import exports, landing, staging
from playmart.sources.filesystem import FileSystem
from playmart.sources.versioned import VersionedTable
from tests.support import (
    SimulatedCrash,
    make_df,
    collect_sorted_rows,
    stop,
    table,
    write_tables,
)

NOW = datetime(2025, 2, 3)


def _make_staging_rows(spark, *contents: str, file_name: str = "f"):
    rows = [(position, content, file_name) for position, content in enumerate(contents)]
    return make_df(spark, "place int, data_content string, file_name string", rows)


def _stored(spark, *ids: int):
    return table(
        spark, "raw_data", [{"id": n, "data_content": f"old {n}"} for n in ids]
    )


def test_consecutive_cycles_from_empty_table_do_not_reuse_ids(spark, out):
    for expected_count in (2, 4):
        staging_table = StagingTable(spark, out, ids_per_part=2).create_if_absent()
        assert (
            staging_table.run_cycle(
                _make_staging_rows(spark, *"abc"), "place", "changed", NOW
            )
            == expected_count
        )
    previews = collect_sorted_rows(
        scan_with_preview(staging_table.read()), "id", "preview"
    )
    assert previews == [(1, "changed..."), (2, "b..."), (4, "a..."), (5, "b...")]
    assert staging_table.last_id() == 6


def test_interrupted_cycle_commits_nothing(spark, out, monkeypatch):
    staging_table = StagingTable(spark, out).create_if_absent(_stored(spark, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        staging_table.run_cycle(
            _make_staging_rows(spark, *"ab"), "place", "changed", NOW
        )
    assert (
        collect_sorted_rows(staging_table.read(), "id", "data_content"),
        staging_table.last_id(),
    ) == ([(3, "old 3")], 3)


def test_file_name_over_length_limit_fails_entire_append(spark, out):
    staging_table = StagingTable(spark, out).create_if_absent()
    with pytest.raises(DataCheckError, match="255"):
        staging_table.append(
            _make_staging_rows(spark, "a", file_name="n" * 256), ["place"], NOW
        )
    assert (staging_table.count(), staging_table.last_id()) == (0, 0)


def test_append_is_idempotent_and_rejected_inserts_consume_no_ids(spark, tmp_path, out):
    file_names = ["n" * 256, "🎧" * 255]
    inserts = [
        {"change_id": n, "change_type": "insert", "file_name": f}
        for n, f in enumerate(file_names)
    ]
    data_dir = write_tables(tmp_path, staging_changes=inserts)
    assert collect_sorted_rows(
        staging.staging_append(spark, data_dir, out), "change_id", "id"
    ) == [(1, 1)]
    assert collect_sorted_rows(staging.staging_append(spark, data_dir, out)) == []
    assert StagingTable(spark, f"{out}/staging").count() == 1
    rejected_df = VersionedTable(spark, f"{out}/rejected_inserts").read()
    assert collect_sorted_rows(rejected_df, "change_id", "reason") == [(0, "long_name")]


def test_apply_is_idempotent_and_rewrites_only_affected_partitions(spark, out):
    staging_table = StagingTable(spark, out, ids_per_part=10).create_if_absent(
        _stored(spark, 1, 2, 11, 21)
    )
    original_files = set(staging_table.read().inputFiles())
    operations = [
        ("update", 1, "x"),
        ("update", 1, None),
        ("delete", 11, None),
        ("update", 11, "late"),
    ]
    changes_df = make_df(
        spark,
        "change_id int, change_type string, target_id long, data_content string",
        [
            (n, *operation)
            for n, operation in enumerate([*operations, ("update", 99, "nobody")])
        ],
    )
    for _ in range(2):
        staging_table.apply(changes_df)
        assert collect_sorted_rows(staging_table.read(), "id", "data_content") == [
            (1, None),
            (2, "old 2"),
            (21, "old 21"),
        ]
    assert len(original_files & set(staging_table.read().inputFiles())) == 1


def test_stage_landed_files_is_idempotent(spark, tmp_path, out):
    files = {"r/a.json": '["é"]', "r/b.json": "[]", "r/c.log": ""}
    landed_files = [
        {"file_path": path, "content": text} for path, text in files.items()
    ]
    data_dir = write_tables(tmp_path, landed_files=landed_files)
    assert collect_sorted_rows(staging.stage_landed_files(spark, data_dir, out)) == [
        ("r/a.json", "staged", 1, 6),
        ("r/b.json", "invalid", None, None),
        ("r/c.log", "staged", 2, 0),
    ]
    rerun_outcomes = collect_sorted_rows(
        staging.stage_landed_files(spark, data_dir, out), "outcome"
    )
    assert rerun_outcomes == [("already_staged",), ("already_staged",), ("invalid",)]
    assert StagingTable(spark, f"{out}/staging").count() == 2
    rejected_df = VersionedTable(spark, f"{out}/refused_files").read()
    assert collect_sorted_rows(rejected_df) == [("r/b.json", "[]", "invalid")]


def test_copy_to_raw_appends_new_rows_and_fails_on_modified_rows(spark, out):
    copy_to_raw(_stored(spark, 1), out)
    assert collect_sorted_rows(copy_to_raw(_stored(spark, 1, 2), out)) == [
        ("unknown", 2, 2, 0, 10, True)
    ]
    with pytest.raises(DataCheckError, match="differs"):
        copy_to_raw(
            _stored(spark, 1, 2).withColumn("data_content", upper("data_content")), out
        )


def _changes(*operations: tuple[int, str, int | None]) -> list[dict]:
    return [
        {
            "change_id": n,
            "change_type": change_type,
            "target_id": target_id,
            "data_content": f"change {n}",
        }
        for n, change_type, target_id in operations
    ]


def test_late_insert_is_appended_and_stale_update_is_ignored(spark, tmp_path, out):
    initial_changes = _changes(
        (1, "insert", None), (3, "insert", None), (6, "update", 1)
    )
    late_changes = _changes((2, "insert", None), (4, "insert", None), (5, "update", 1))
    runs = [
        ("a", initial_changes, [(1, 1), (3, 2)]),
        ("b", initial_changes + late_changes, [(2, 3), (4, 4)]),
    ]
    for name, changes, expected_inserts in runs:
        data_dir = write_tables(tmp_path / name, staging_changes=changes)
        assert (
            collect_sorted_rows(
                staging.staging_append(spark, data_dir, out), "change_id", "id"
            )
            == expected_inserts
        )
        updated_df = staging.staging_apply_changes(spark, data_dir, out)
        assert collect_sorted_rows(updated_df.filter("id = 1"), "data_content") == [
            ("change 6",)
        ]


def test_landed_files_load_into_raw_layer_via_staging_table(spark, tmp_path, out):
    landing_dir = str(tmp_path / "landing")
    data_dir = write_tables(tmp_path / "a", staging_changes=_changes((1, "delete", 2)))
    landing.landing_job(spark, data_dir, landing_dir)
    raw_rows = collect_sorted_rows(
        staging.landing_to_raw(spark, data_dir, out, landing_dir=landing_dir)
    )
    output_names = sorted(name.split("/")[-2] for _, _, name, _ in raw_rows)
    assert output_names == [
        "readings.csv",
        "readings.json",
        "transactions.csv",
        "users.json",
    ]
    previews = [(row[0], row[1][:30] + "...") for row in raw_rows]
    assert (
        collect_sorted_rows(staging.staging_scan(spark, data_dir, out), "id", "preview")
        == previews
    )
    assert (
        collect_sorted_rows(exports.export_csv(spark, data_dir, out, reruns=0))
        == raw_rows
    )

    changes = _changes((1, "delete", 2), (2, "delete", 3), (3, "update", 4))
    data_dir = write_tables(tmp_path / "b", staging_changes=changes)
    rerun_rows = collect_sorted_rows(
        staging.landing_to_raw(spark, data_dir, out, landing_dir=landing_dir)
    )
    # The deleted row's source file is still in the landing directory, so it is staged again.
    assert rerun_rows == [
        *raw_rows[:2],
        (4, "change 3", *raw_rows[3][2:]),
        (5, *raw_rows[2][1:]),
    ]
    report_df = staging.copy_staging_to_raw(spark, data_dir, out, reruns=0)
    assert collect_sorted_rows(report_df, "target_rows", "is_matched") == [(4, True)]
