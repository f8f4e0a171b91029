"""Tests for the command-line interface. The uploaded booking is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from bookloom import cli
from bookloom.sources.store import Store
from tests.support import collect_sorted_rows, build_workbook

EXAMPLE_MAPPING_PATH = str(
    Path(__file__).parents[1] / "examples" / "column_mapping.yaml"
)


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_options_are_parsed_as_job_parameter_types():
    args = cli.build_parser().parse_args(
        ["renewal-labels", "data", "--cutoff", "2024-01-01", "--horizon-days", "30"]
    )
    assert (args.cutoff, args.horizon_days) == (date(2024, 1, 1), 30)
    staging_args = ["stage-booking-batches", "data", "--out", "x"]
    flags = [[], ["--no-rehearse"], ["--rehearse"]]
    assert [
        cli.build_parser().parse_args(staging_args + flag).rehearse for flag in flags
    ] == [False, False, True]


def test_write_job_requires_out_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["export-merged-bookings", "data"])
    assert "--out" in capsys.readouterr().err


def test_load_export_and_report_end_to_end(spark, empty_dir, tmp_path, capsys):
    inbox_dir = tmp_path / "inbox"
    warehouse_dir = f"{tmp_path}/warehouse"
    reports_dir = tmp_path / "reports"
    inbox_dir.mkdir()
    rows = [
        ["Ref", "Name", "Date", "Package", "Total"],
        [1, "cruz, ana", "1/5/2026", "Solo", "$90"],
    ]
    (inbox_dir / "week 1.xlsx").write_bytes(build_workbook({"Bookings": rows}))

    cli.main(
        [
            "run-booking-etl",
            empty_dir,
            "--inbox",
            str(inbox_dir),
            "--mapping",
            EXAMPLE_MAPPING_PATH,
            "--out",
            warehouse_dir,
        ]
    )
    cli.main(["export-merged-bookings", warehouse_dir, "--out", str(reports_dir)])
    cli.main(["top-packages-by-month", warehouse_dir, "--result", str(reports_dir)])

    stdout = capsys.readouterr().out
    assert "week 1.xlsx" in stdout and f"{reports_dir}/merged_bookings/write=" in stdout
    lines = {
        line
        for part_file in reports_dir.rglob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert '1,1,solo,2026-01-05,90.00,,"Cruz, Ana",,,,,' in lines
    assert collect_sorted_rows(
        Store(spark, str(reports_dir)).read("top_packages_by_month")
    ) == [("2026-01", 1, "solo", 1)]
