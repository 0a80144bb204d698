import re
from datetime import datetime
from pathlib import Path

import pytest

from canvass import cli
from canvass.plans.contacts.sql import VALID_USER_COUNT
from tests.support.compare import assert_matches_sql


def test_runs_job_with_options_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "count")
    cli.main(
        [
            "valid_user_count_partial",
            awkward_dir,
            "--last-run",
            "none",
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), awkward_dir, VALID_USER_COUNT)


def test_parses_option_types_and_converts_timestamps_to_utc():
    command = "inactive_subscribers data --as-of 2022-03-01T01:00+02:00 --months 6"
    options = cli.build_parser().parse_args(command.split())
    assert (options.as_of, options.months) == (datetime(2022, 2, 28, 23), 6)


def test_rejects_missing_required_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["stream_hourly_opens", "landing"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert set(cli.JOBS) <= set(re.findall(r"`(\w+)`", readme))
