"""Tests for recurring jobs that share a store. All customers and bookings are synthetic."""

import re
from datetime import datetime

import pytest

from bookloom.plans import exports, loads, streams
from bookloom.sources.store import Replace, Store
from tests import awkward
from tests.support import (
    make_booking_row,
    connect_duckdb,
    collect_sorted_rows,
    make_staging_row,
    build_workbook,
    write_tables,
)

AUDIT_TABLES = ("staging_bookings", "rejected_rows", "unreadable_files")


def make_upload_row(file_name, batch_id, day, *rows):
    content = (
        build_workbook({"S": [["Ref", "Name", "Date", "Package", "Total"], *rows]})
        if rows
        else b"not a workbook"
    )
    return file_name, batch_id, datetime(2026, 1, day), content


def test_streaming_ingestion_and_batch_load_share_a_store(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        column_aliases=awkward.COLUMN_ALIASES,
        workbooks=[
            make_upload_row("streamed.xlsx", 1, 1, [9, "Cy", "soon", "solo", 1])
        ],
        staging_bookings=[make_staging_row(2, 1), make_staging_row(3, None)],
    )
    streams.stream_workbook_intake(spark, data_dir, n_deliveries=1, out=store.root)
    assert loads.load_staged_bookings(spark, data_dir, out=store.root).count() == 1
    rejected_df = (
        Store(spark, store.root).read("rejected_rows").select("source_file", "errors")
    )
    assert collect_sorted_rows(rejected_df) == [
        ("a.xlsx", ["no_id"]),
        ("streamed.xlsx", ["bad_date"]),
    ]


@pytest.mark.filterwarnings("ignore:The bookings end")
def test_readers_see_only_latest_committed_export(spark, tmp_path, store):
    all_bookings = [
        make_booking_row(1, 1, "solo", "2025-01-05"),
        make_booking_row(2, 2, "duo", "2025-01-05"),
    ]
    for dir_name, bookings in (("both", all_bookings), ("one", all_bookings[:1])):
        data_dir = write_tables(tmp_path / dir_name, bookings=bookings)
        exports.export_merged_bookings(spark, data_dir, out=store.root)
    previous_df = Store(spark, store.root, version=1).read("merged_bookings")
    assert previous_df.count() == 2
    Store(spark, store.root).prepare(
        Replace("merged_bookings", previous_df, file_format="csv")
    )

    export_dir = f"{store.root}/merged_bookings"
    assert spark.read.csv(export_dir, header=True).count() == 1
    assert exports.read_merged_extract(spark, data_dir, files=store.root).count() == 1
    assert collect_sorted_rows(
        exports.build_ratings_file(spark, data_dir, files=export_dir)
    ) == [(1, "package", "solo", 1.0)]
    assert exports.prepare_renewal_table(spark, data_dir, files=export_dir).count() == 1
    assert (
        exports.build_popularity_artifacts(spark, data_dir, files=export_dir).count()
        == 2
    )
