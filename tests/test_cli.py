"""Tests for the command-line interface."""

from datetime import date

import pytest

from dockcast import cli
from tests.compare import to_sorted_rows


def test_passes_options_to_job_and_saves_result(spark, inputs, out_dir, tmp_path):
    data_dir = inputs(weather_sites=[("Cove", 37.0, -122.0)])
    options = [
        "--first-date",
        "2014-01-01",
        "--last-date",
        "2014-01-02",
        "--budget",
        "1",
        "--out-dir",
        out_dir,
    ]
    cli.main(
        [
            "weather_backfill_plan",
            "--data-dir",
            data_dir,
            *options,
            "--save",
            f"{tmp_path}/plan",
        ]
    )
    plan_df = spark.read.parquet(f"{tmp_path}/plan")
    assert to_sorted_rows(plan_df) == [
        (date(2014, 1, 1), 1, 1, True),
        (date(2014, 1, 2), 1, 2, False),
    ]


def test_prints_result_by_default(spark, tiny_dir, capsys):
    cli.main(["city_centroids", "--data-dir", tiny_dir])
    assert "version_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job"],
        ["city_centroids"],
        ["city_centroids", "--data-dir", "x", "--conf", "no-value"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "-dir" in capsys.readouterr().out
