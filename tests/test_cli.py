"""Tests for the CLI: options, saved results, exit codes and live jobs."""

import pytest

from playmart import cli
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)


def test_options_are_passed_to_query(spark, small_dir, out):
    options = ["--periods", "7day", "overall", "--as-of", "2024-12-01", "--limit", "2"]
    assert (
        cli.main(["user_top_tracks", "--data-dir", small_dir, "--save", out, *options])
        == 0
    )
    max_ranks_df = spark.read.parquet(out).groupBy("time_period").max("chart_rank")
    assert collect_sorted_rows(max_ranks_df) == [("7day", 2), ("overall", 2)]


def test_landing_check_exits_nonzero_on_failure(tmp_path, caplog):
    command = ["check_landing_folders", "--landing-dir", str(tmp_path)]
    assert cli.main(command) == 1 and "nothing to check" in caplog.text
    (tmp_path / "a.json").write_text("[1]")
    (tmp_path / "a.csv").write_text("h\n1")
    assert cli.main(command) == 0
    (tmp_path / "b.csv").touch()
    assert cli.main(command) == 1 and "1 of 1 failed" in caplog.text


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*cli.QUERIES, "watch"])
