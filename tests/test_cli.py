"""Tests for the command-line interface."""

from datetime import date

import pytest

from loafcast import cli
from loafcast.jobs import discover_jobs


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert all(
        parser.parse_args([name, "data"]).job is job
        for name, job in discover_jobs().items()
    )


def test_applies_rule_overrides_and_saves_result(spark, patterned_dir, tmp_path):
    cli.main(
        [
            "series_frequency",
            patterned_dir,
            "--rules",
            '{"more_dates_than": 200}',
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").where("frequent").count() == 6


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["daily_surplus", str(tmp_path)])
