"""Tests for the command-line interface."""

import pytest

from barloom.cli import jobs, main
from tests.support import collect_rows, settings


@pytest.fixture(autouse=True)
def keep_the_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "latest_observation",
                awkward_dir,
                "--cutoff",
                "2024-05-01",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert (
        "2024-04-06"
        <= str(max(collect_rows(spark.read.parquet(result_path), "date"))[0])
        <= "2024-05-01"
    )


def test_failed_strict_check_returns_nonzero_exit_code(awkward_dir, capsys):
    assert main(["manifest_check", awkward_dir]) == 0
    assert "no_entry" in capsys.readouterr().out
    assert main(["manifest_check", awkward_dir, "--strict"]) == 1


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
