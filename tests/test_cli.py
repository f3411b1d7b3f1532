"""Tests for the command-line interface."""

import pytest

from factorloom.catalog import jobs
from factorloom.cli import main
from tests.support import assert_same_rows, run_sql


def test_jobs_command_lists_every_job_with_summary(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert all(job.name in stdout and job.summary in stdout for job in jobs().values())


def test_run_command_writes_job_output(spark, market, tmp_path):
    output_path = str(tmp_path / "calendar")
    main(["run", "trading_calendar", "--data", market.folder, "--output", output_path])
    expected = run_sql(jobs()["trading_calendar"].sql, market.folder)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_backtest_command_runs_on_ingested_warehouse(market, tmp_path, capsys):
    common_args = ["--warehouse", str(tmp_path), "--frequency", "monthly"]
    main(["ingest", "--data", market.folder, "--refresh-universe", *common_args])
    main(["backtest", "reversal", *common_args])
    stdout = capsys.readouterr().out
    assert "added" in stdout and "Last portfolio" in stdout and "2025-02-01" in stdout


def test_live_command_processes_available_landing_files(market, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    market.feed().filter("symbol = 'QQX.B'").write.parquet(landing_dir)
    main(
        [
            "live",
            "latest-bars",
            "--landing",
            landing_dir,
            "--state",
            str(tmp_path / "state"),
        ]
    )
    assert capsys.readouterr().out.count("QQX.B") == 1


def test_run_command_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "get_rich", "--data", "anywhere"])
