"""Tests for the command-line interface."""

import pytest

from creditloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_runs_with_options_and_saves_result(spark, odd_data, tmp_path):
    job_args = ["--output-dir", str(tmp_path), "--history-end", "2025-01-01"]
    save_args = ["--save-result", f"{tmp_path}/encoded"]
    assert cli.main(["encode_new_transactions", odd_data, *job_args, *save_args]) == 0
    assert (tmp_path / "encoder" / "statistics.json").exists()
    assert spark.read.parquet(f"{tmp_path}/encoded").count() == 1


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert cli.main(["build_proxy_labels", str(tmp_path)]) == 1
    assert "no table raw_transactions" in capsys.readouterr().err
