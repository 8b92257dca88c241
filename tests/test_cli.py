"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

from rxtide import cli
from rxtide.sources.reports import read_report
from tests.helpers import values


def test_cli_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        ["forecast_range", "in", "--start", "2025-01-02", "--drugs", "A", "B"]
    )
    assert (options.source, options.start) == ("in", date(2025, 1, 2))
    assert (options.drugs, options.pharmacy) == (["A", "B"], None)
    assert (
        cli.build_parser().parse_args(["forecast_requests", "in", "--no-adjust"]).adjust
        is False
    )


def test_job_prints_or_publishes_result(spark, small_source, tmp_path, capsys):
    cli.main(["outbreak_impact", small_source])
    assert "pct_over_none" in capsys.readouterr().out
    cli.main(
        [
            "seasonal_variation",
            small_source,
            "--top",
            "2",
            "--result",
            str(tmp_path),
            "--format",
            "parquet",
        ]
    )
    assert values(
        read_report(spark, tmp_path, "seasonal_variation"),
        "variation_rank",
        by="variation_rank",
    ) == [1, 2]


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in cli.jobs()
        if f"`{name}`" not in readme or name not in help_text
    ] == []
