"""Tests for paginated ingestion, the landing job, and reading and validating landing folders."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    format_string,
    length,
    lit,
    repeat,
)

from playmart.errors import DataCheckError
from playmart.functions.json_values import item_count
from playmart.jobs import catalog
from playmart.jobs import landing as landing_jobs
from playmart.operators import file_checks, synthetic
from playmart.operators.file_records import (
    CATALOG_FIELDS,
    TRANSACTION_FIELDS,
    Field,
    json_rows,
)
from playmart.operators.pages import PaginationSettings
from playmart.plans import landing
from playmart.plans.defaults import RUN_TIME, SEED
from playmart.sources import exports
from playmart.sources.landing import read_landing_chunks
from playmart.sources.tables import InputTables
from playmart.sources.versioned import VersionedTable
from tests.support import (
    SimulatedCrash,
    evaluate_expression,
    collect_sorted_rows,
    stop,
    write_tables,
)

CATALOG_HEADER = ",".join(field.name for field in CATALOG_FIELDS)


def _make_page(
    run_id: int, offset: int, size: int, attempt: int = 1, status: int = 200
) -> dict:
    records = [
        {"id": offset + i, "title": f"try {attempt}", "artist": "Zoë"}
        for i in range(size)
    ]
    return {
        "page_id": run_id * 10_000 + offset * 10 + attempt,
        "run_id": run_id,
        "page_start": offset,
        "attempt": attempt,
        "http_status": status,
        "payload": json.dumps(records),
    }


def _make_run_pages(run_id: int, *page_sizes: int) -> list[dict]:
    return [_make_page(run_id, 10 * i, size) for i, size in enumerate(page_sizes)]


def _write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8", newline="")
    return str(base_dir)


def test_pagination_stops_at_short_page_or_limit_and_fails_on_missing_page(
    spark, tmp_path, out
):
    pages = [
        *_make_run_pages(1, 10, 10, 3, 10),
        *_make_run_pages(2, 10, 0, 10),
        *_make_run_pages(3, 10, 10, 10),
        *_make_run_pages(4, 30),
        *_make_run_pages(5, 10),
        _make_page(5, 20, 1),
        _make_page(6, 0, 2, attempt=5),
    ]
    data_dir = write_tables(tmp_path, api_pages=pages)
    records_df = landing.paged_collection(spark, data_dir, out, max_records=25)
    assert collect_sorted_rows(records_df.groupBy("run_id").count()) == [
        (1, 23),
        (2, 10),
        (3, 25),
        (4, 25),
    ]
    assert collect_sorted_rows(
        records_df.filter("run_id = 3"), "record_pos", "record_id"
    ) == [(n + 1, n) for n in range(25)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{out}/_reports/failed_runs").read()
    ) == [(5, 10), (6, 0)]


def test_first_successful_attempt_is_saved_with_all_fields(spark, tmp_path, out):
    non_array_page = {**_make_page(1, 0, 1, attempt=2), "payload": '{"id": 1}'}
    pages = [
        _make_page(1, 0, 1, status=500),
        non_array_page,
        _make_page(1, 0, 1, 3),
        _make_page(1, 0, 1, 4),
    ]
    landing.paged_collection(spark, write_tables(tmp_path, api_pages=pages), out)
    text = "".join(
        part_file.read_text("utf-8")
        for part_file in Path(out, "paged_records").rglob("*.json")
    )
    assert json.loads(text)["record"] == {"id": 0, "title": "try 3", "artist": "Zoë"}


def test_invalid_pagination_settings_are_rejected():
    with pytest.raises(ValueError, match="paging"):
        PaginationSettings(page_size=0)


def test_landing_rerun_keeps_snapshots_overwrites_exports_and_passes_validation(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path, api_pages=_make_run_pages(1, 4))
    landing.landing_job(spark, data_dir, out, run_time=datetime(2025, 2, 2))
    counts_df = landing.landing_job(spark, data_dir, out, run_time=datetime(2025, 2, 3))
    assert sorted(count for *_, count in collect_sorted_rows(counts_df)) == [
        4,
        100,
        100,
        100,
        100,
    ]

    checks_df = landing.check_landing_folders(spark, data_dir, landing_dir=out)
    assert collect_sorted_rows(checks_df.drop("folder")) == [(4, 2, 0, 0, True)]
    manifest_df = landing.snapshot_manifest(spark, data_dir, landing_dir=out)
    assert collect_sorted_rows(manifest_df.drop("file_path")) == [
        ("paged_records", 1738454400, 4, False),
        ("paged_records", 1738540800, 4, True),
    ]


def test_empty_snapshot_fails_validation(spark, empty_dir, out):
    landing.paged_collection(spark, empty_dir, out)
    assert collect_sorted_rows(
        landing.check_json_files(spark, "", landing_dir=out), "passed"
    ) == [(False,)]


def test_page_ingestion_failure_aborts_landing_job(spark, empty_dir, out, monkeypatch):
    monkeypatch.setattr(landing_jobs, "land_pages", stop)
    with pytest.raises(SimulatedCrash):
        landing.landing_job(spark, empty_dir, out)
    assert list(Path(out).iterdir()) == []


def test_folder_validation_includes_zero_byte_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    files = {
        "good 1+1%/a.json": "[\n  1\n]",
        "good 1+1%/a.csv": 'h\r\n"x\ny"\r\n',
        "bad/zero.json": "",
        "bad/none.json": "[]",
        "bad/object.json": "{}",
        "bad/cut.json": "[1,",
        "bad/header.csv": "h\n\n",
        "logs/run.log": "",
    }
    landing_dir = _write_files(tmp_path, files)
    report = collect_sorted_rows(
        landing.check_landing_folders(spark, "", landing_dir=landing_dir)
    )
    assert [(Path(row[0]).name, *row[1:]) for row in report] == [
        ("bad", 4, 1, 4, 1, False),
        ("good 1+1%", 1, 1, 0, 0, True),
        ("logs", 0, 0, 0, 0, False),
    ]
    verdicts = collect_sorted_rows(
        landing.check_json_files(spark, "", landing_dir=landing_dir), "verdict"
    )
    assert verdicts == [
        ("empty_file",),
        ("empty_list",),
        ("invalid_json",),
        ("not_a_list",),
        ("ok",),
    ]
    with pytest.raises(DataCheckError, match="no .csv file"):
        landing.check_csv_files(spark, "", landing_dir=f"{landing_dir}/logs")


def test_json_reader_parses_arrays_and_objects_and_reports_unreadable_files(
    spark, tmp_path, out
):
    # The users are synthetic test data.
    files = {
        "1/users.json": '[{"name": "Zoë", "dob": "1990-02-30"}, 7, {"name": "An", "extra": 1}]',
        "2/users.json": '{"name": "Bo", "dob": "1990-02-03"}',
        "3/users.json": '[{"name": "Cut"}, {"na',
        "4/users.json": "null",
    }
    landing_dir = _write_files(tmp_path / "in", files)
    users_df = landing.read_json_landing(spark, "", out, landing_dir=landing_dir)
    assert collect_sorted_rows(users_df, "full_name", "record_pos", "dob") == [
        ("An", 3, None),
        ("Bo", 1, date(1990, 2, 3)),
        ("Zoë", 1, None),
    ]
    report_df = VersionedTable(spark, f"{out}/unreadable_files").read()
    assert collect_sorted_rows(report_df, "reason") == [
        ("invalid_json",),
        ("not_a_list_or_object",),
    ]


def test_csv_reader_keeps_short_long_and_unparsable_records(spark, tmp_path):
    # The payments are synthetic test data.
    records = [
        "header",
        "a,u,1.005",
        'b,u,"1,5",EUR,soon,"two\nlines",surplus',
        "",
        "c",
    ]
    landing_dir = _write_files(tmp_path, {"run/transactions.csv": "\r\n".join(records)})
    payments_df = landing.read_csv_landing(spark, "", landing_dir=landing_dir)
    assert collect_sorted_rows(
        payments_df, "transaction_id", "amount", "paid_at", "status"
    ) == [
        ("a", Decimal("1.01"), None, None),
        ("b", None, None, "two\nlines"),
        ("c", None, None, None),
    ]


def test_catalog_records_are_parsed_or_quarantined_with_reason(spark, tmp_path, out):
    valid = 'x, Song ,"[\'A\', ""B\'s C""]",,2002,Pop,5,1000,False' + ",1" * 11
    records = [
        valid,
        valid[1:],
        valid + ",1",
        valid.replace("2002", "2002-13"),
        valid[:-1] + "fast",
    ]
    landing_dir = _write_files(
        tmp_path / "in", {"tracks.csv": "\r\n".join([CATALOG_HEADER, *records])}
    )
    landing.load_track_catalog(spark, "", out, landing_dir=landing_dir)

    catalog_df = VersionedTable(spark, f"{out}/track_catalog").read()
    assert collect_sorted_rows(
        catalog_df, "track_name", "artists", "album", "release_date", "is_explicit"
    ) == [(" Song ", ["A", "B's C"], None, date(2002, 1, 1), False)]
    quarantine_df = VersionedTable(spark, f"{out}/track_catalog_quarantine").read()
    assert collect_sorted_rows(
        quarantine_df, "record_pos", "reason", "record_text"
    ) == [
        (2, "missing id", records[1]),
        (3, "21 fields, not 20", records[2]),
        (4, "unparsable release_date", records[3]),
        (5, "unparsable tempo", records[4]),
    ]


def test_repeated_header_is_read_as_record_from_both_folder_and_table(spark, tmp_path):
    # The records are synthetic test data.
    header = ",".join(field.name for field in TRANSACTION_FIELDS)
    files = {
        "r/transactions.csv": "\r\n".join(["", header, "a,u,1", header, "b,u,2"]),
        "r/tracks.csv": "\n".join([CATALOG_HEADER, "x" + "," * 19, CATALOG_HEADER]),
    }
    landed_files = [
        {"file_path": path, "content": text} for path, text in files.items()
    ]
    data_dir = write_tables(tmp_path / "tables", landed_files=landed_files)
    for name, landing_dir in [
        ("held", None),
        ("streamed", _write_files(tmp_path / "in", files)),
    ]:
        payments_df = landing.read_csv_landing(spark, data_dir, landing_dir=landing_dir)
        assert collect_sorted_rows(payments_df, "transaction_id") == [
            ("a",),
            ("b",),
            ("transaction_id",),
        ]
        tracks_df = landing.load_track_catalog(
            spark, data_dir, f"{tmp_path}/{name}", landing_dir=landing_dir
        )
        quarantine_df = VersionedTable(
            spark, f"{tmp_path}/{name}/track_catalog_quarantine"
        ).read()
        assert collect_sorted_rows(tracks_df, "track_id") == [("x",)]
        assert collect_sorted_rows(quarantine_df, "record_pos", "record_text") == [
            (2, CATALOG_HEADER)
        ]


def test_release_files_are_loaded_exactly_once_after_crash(
    spark, tmp_path, out, monkeypatch
):
    def write_releases(run: str, *records: str) -> str:
        lines = [CATALOG_HEADER, *[record + "," * 18 for record in records]]
        return _write_files(tmp_path / "in", {f"{run}/tracks.csv": "\n".join(lines)})

    def load_releases(landing_dir: str) -> list[tuple]:
        tracks_df = landing.releases_to_catalog(
            spark, data_dir, out, earlier_loads=[], landing_dir=landing_dir
        )
        return collect_sorted_rows(tracks_df, "track_id", "track_name")

    existing_tracks = [
        {"row_id": row_id, "track_id": track_id, "track_name": "old"}
        for row_id, track_id in [(7, "a"), (9, "b")]
    ]
    data_dir = write_tables(tmp_path / "tables", raw_tracks=existing_tracks)
    landing_dir = write_releases("1", "b,1st", ",no id", "b,2nd")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catalog, "numbered", stop)
        load_releases(landing_dir)
    assert load_releases(landing_dir) == [("a", "old"), ("b", "2nd")]
    assert load_releases(write_releases("0", "b,3rd", "c,new")) == [
        ("a", "old"),
        ("b", "3rd"),
        ("c", "new"),
    ]
    raw_tracks = collect_sorted_rows(
        InputTables(spark, data_dir, out)["raw_tracks"], "row_id", "track_name"
    )
    assert raw_tracks == [
        (7, "old"),
        (9, "old"),
        (10, "1st"),
        (11, "2nd"),
        (12, "3rd"),
        (13, "new"),
    ]
    quarantine_df = VersionedTable(spark, f"{out}/release_quarantine").read()
    assert collect_sorted_rows(quarantine_df, "record_pos", "reason") == [
        (2, "missing id")
    ]


def test_landing_job_output_round_trips(spark, empty_dir, out):
    landing.landing_job(spark, empty_dir, out)
    users_df = landing.read_json_landing(spark, "", landing_dir=out).drop(
        "file_path", "record_pos"
    )
    payments_df = landing.read_csv_landing(spark, "", landing_dir=out).drop("file_path")
    for actual_df, generate in [
        (users_df, synthetic.users),
        (payments_df, synthetic.transactions),
    ]:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            generate(spark, 100, SEED, RUN_TIME).drop("row_no")
        )


def test_landing_different_pages_requires_new_run_time(spark, tmp_path, out):
    first_dir, second_dir = (
        write_tables(tmp_path / f"{n}", api_pages=_make_run_pages(1, n)) for n in (4, 7)
    )
    landing.landing_job(spark, first_dir, out)
    assert landing.paged_collection(spark, first_dir, out).count() == 4
    with pytest.raises(DataCheckError, match="other rows"):
        landing.landing_job(spark, second_dir, out)
    assert (
        landing.paged_collection(
            spark, second_dir, out, run_time=datetime(2025, 3, 1)
        ).count()
        == 7
    )


def test_part_files_keep_distinct_paths_and_form_one_snapshot(spark, out):
    df = spark.range(90, numPartitions=3).select(col("id").cast("string").alias("name"))
    exports.write_snapshot(df, out, "names", 5)
    exports.write_json(df, out, "users")
    assert collect_sorted_rows(
        landing.snapshot_manifest(spark, "", landing_dir=out)
    ) == [(f"file:{out}/names/snapshot_epoch=5", "names", 5, 90, True)]
    users_df = landing.read_json_landing(spark, "", landing_dir=out)
    assert len(set(collect_sorted_rows(users_df, "file_path", "record_pos"))) == 90
    assert (
        len(
            set(
                collect_sorted_rows(
                    landing.check_json_files(spark, "", landing_dir=out)
                )
            )
        )
        == 6
    )


def test_hidden_data_files_fail_folder_validation(spark, tmp_path):
    files = {"r/a.json": "[1]", "r/a.csv": "h\n1", "r/_x.json": "[", "r/.y.csv": ""}
    landing_dir = _write_files(tmp_path, files | {"_own/_z.csv": ""})
    folder_checks_df = landing.check_landing_folders(spark, "", landing_dir=landing_dir)
    assert collect_sorted_rows(folder_checks_df.drop("folder")) == [(2, 2, 1, 1, False)]
    json_checks_df = landing.check_json_files(spark, "", landing_dir=landing_dir)
    assert collect_sorted_rows(json_checks_df, "verdict") == [("hidden_file",), ("ok",)]


def test_elementwise_json_parsing_is_strict(spark):
    valid = {
        ' [1, null, "a", {"k": [], "k": 2}]\n': 4,
        "[]": 0,
        "{}": 1,
        "null": 1,
        '"["': 1,
    }
    # The malformed JSON is synthetic test data.
    invalid = ["", " ", "[1] x", "[1],[2]", "1,2", "1],[2", "[1]]", "[1,]", "['a']"]
    invalid += ["[NaN]", "[01]", '["a\nb"]', '[{"k": "\\q"}]', '[{"k": 1]', "[{k: 1}]"]
    counts = evaluate_expression(spark, item_count, [*valid, *invalid])
    assert counts == [*valid.values(), *[None] * len(invalid)]


def test_150_mb_json_array_passes_validation_and_is_parsed(spark):
    record = format_string('{"name": "%s"}', repeat(lit("x"), 10_000))
    content = concat(lit("["), repeat(concat(record, lit(",")), "id"), record, lit("]"))
    path_columns = [
        lit("big.json").alias(name) for name in ("file_path", "logical_path")
    ]
    files_df = spark.range(14_999, 15_000, numPartitions=1).select(
        *path_columns, content.alias("content")
    )
    assert collect_sorted_rows(file_checks.check_json_files(files_df)) == [
        ("big.json", "ok", 15_000, True)
    ]
    assert (
        json_rows(files_df, [Field("name")]).filter(length("name") == 10_000).count()
        == 15_000
    )


def test_part_file_split_across_tasks_has_consecutive_record_positions(
    spark, tmp_path, out, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4000")
    lines = "".join(f'{{"name": "{i}"}}\n' for i in range(1, 1001))
    # The malformed JSON is synthetic test data.
    part_files = {"users.json/part-0": lines, "users.json/part-1": f"{{\n{lines}{{"}
    landing_dir = _write_files(tmp_path / "in", part_files)
    chunks_df = read_landing_chunks(spark, landing_dir, ".json")
    max_chunk_length, n_blocks = chunks_df.agg(
        F.max(length("content")), count_distinct("block")
    ).first()
    assert max_chunk_length < 20 and n_blocks > 3

    users_df = landing.read_json_landing(spark, "", out, landing_dir=landing_dir)
    assert collect_sorted_rows(users_df, "record_pos", "full_name") == [
        (i, str(i)) for i in range(1, 1001)
    ]
    report_df = VersionedTable(spark, f"{out}/unreadable_files").read()
    assert collect_sorted_rows(report_df) == [
        (f"file:{landing_dir}/users.json/part-1", "invalid_json")
    ]
