"""Tests for workbooks, the inbox, column mapping and extract files. All test data, valid or corrupt, is synthetic."""

import random
from pathlib import Path

import pytest

from bookloom.plans import exports, exports_sql, spreadsheets
from bookloom.sources.store import Store
from tests.support import (
    RECEIVED_AT,
    assert_matches_sql,
    make_booking_row,
    create_df,
    collect_sorted_rows,
    session_settings,
    build_workbook,
    write_tables,
)


def test_workbook_extraction_returns_cells_and_reports_corrupt_files(spark, tmp_path):
    rng = random.Random(4)
    cell_values = [None, None, "", " \n", " Ana ", "<é&>", 12, 46027.5]
    workbooks = {
        f"branch {n}/b.xlsx": {
            f"tab {sheet_idx}": [
                [rng.choice(cell_values) for _ in range(5)] for _ in range(n_rows)
            ]
            for sheet_idx, n_rows in enumerate(row_counts)
        }
        for n, row_counts in enumerate([(0, 1, 20), (6_000,), ()])
    }
    workbooks["copy.xlsx"] = workbooks["branch 0/b.xlsx"]
    corrupt_files = {
        "empty.xlsx": b"",
        "text.xlsx": b"Ref,Name\n1,Ana\n",
        "cut.xlsx": build_workbook(workbooks["copy.xlsx"])[:-40],
        "second sheet damaged.xlsx": build_workbook(
            {"good": [["Ref"], [1]], "bad": "<row><c>"}
        ),
        "missing string.xlsx": build_workbook(
            {"S": '<row r="2"><c t="s"><v>5</v></c></row>'}
        ),
    }
    uploads = {
        name: build_workbook(sheets) for name, sheets in workbooks.items()
    } | corrupt_files
    data_dir = write_tables(
        tmp_path,
        workbooks=[
            (name, 1, RECEIVED_AT, content) for name, content in uploads.items()
        ],
    )

    cells = spreadsheets.extract_workbooks(spark, data_dir, out=f"{tmp_path}/out")

    assert collect_sorted_rows(cells) == sorted(
        (
            name,
            sheet_name,
            row_no,
            col_no,
            None if header is None else str(header),
            str(value),
        )
        for name, sheets in workbooks.items()
        for sheet_name, rows in sheets.items()
        for row_no, row in enumerate(rows[1:], start=2)
        for col_no, (header, value) in enumerate(zip(rows[0], row), start=1)
        if value is not None and str(value).strip()
    )
    unreadable_files = (
        Store(spark, f"{tmp_path}/out").read("unreadable_files").collect()
    )
    assert sorted(row.source_file for row in unreadable_files if row.problem) == sorted(
        corrupt_files
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1g"])
def test_export_keeps_rows_with_null_or_duplicate_keys_regardless_of_join_strategy(
    spark, tmp_path, broadcast_limit
):
    duplicate_row = make_booking_row(1, 7, "solo", "2025-01-05")
    data_dir = write_tables(
        tmp_path,
        bookings=[
            duplicate_row,
            duplicate_row,
            make_booking_row(None, None, None, "2025-01-06"),
            make_booking_row(2, 8, "solo", "2025-01-07"),
        ],
        customers=[
            (n, name, None, None, None)
            for n, name in [(7, ""), (8, "Ana"), (8, None), (None, "Ben")]
        ],
        booking_addons=[
            (1, "frame", 1, None),
            (1, "frame", 1, None),
            (None, "frame", 5, None),
            (2, None, 3, None),
        ],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        exported = exports.export_merged_bookings(spark, data_dir)
    assert collect_sorted_rows(
        exported.select("booking_id", "full_name", "addon_id", "quantity")
    ) == [
        (None, None, None, None),
        (1, "", "frame", 2),
        (1, "", "frame", 2),
        (2, None, None, 3),
        (2, "Ana", None, 3),
    ]


def test_parsing_fuzzed_csv_lines_matches_reference_sql(spark, tmp_path):
    rng = random.Random(9)
    lines = []
    for line_no in range(6_000):
        chars = list('12,3,solo,2024-02-29,-10.5,,"Cruz, ""A""", x ,"",frame,2,"1.25"')
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *'",\\ \t\r\0#-.9é', '""']
            )
        lines.append(("made up.csv", line_no, "".join(chars)))
    data_dir = write_tables(tmp_path, extract_lines=lines)
    assert_matches_sql(
        exports.read_merged_extract(spark, data_dir), exports_sql.PARSED_LINES, data_dir
    )
