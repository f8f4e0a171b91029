"""Streaming tests for late-arriving data, restarts and duplicate input. All bookings are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from bookloom.plans import streams, streams_sql
from bookloom.sources.store import Store, Upsert
from bookloom.sources.tables import SCHEMAS
from bookloom.streaming import deliveries, pairings
from tests.support import (
    assert_matches_sql,
    make_booking_row,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    make_staging_row,
)

ADDITIVE_STREAMS = {
    streams.stream_package_popularity: streams_sql.PACKAGE_SALES,
    streams.stream_addon_cooccurrence: streams_sql.PAIRINGS,
    streams.stream_customer_lapses: streams_sql.ACTIVITY_PERIODS,
}


def fail_on_second_batch(patch, after_commit):
    """Make a stream fail just before or after its second micro-batch is committed to the store."""
    original_commit = Store.commit

    def failing_commit(self, prepared, notes=None):
        is_second_batch = list((notes or {}).values()) == [1]
        if after_commit or not is_second_batch:
            original_commit(self, prepared, notes)
        if is_second_batch:
            raise InterruptedError("stopped by the test")

    patch.setattr(Store, "commit", failing_commit)


@pytest.mark.parametrize("job", ADDITIVE_STREAMS, ids=lambda job: job.__name__)
def test_failure_before_or_after_commit_does_not_double_count(
    spark, awkward_dir, store, monkeypatch, job
):
    for after_commit in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            fail_on_second_batch(patch, after_commit)
            job(spark, awkward_dir, out=store.root)
    assert_matches_sql(
        job(spark, awkward_dir, out=store.root), ADDITIVE_STREAMS[job], awkward_dir
    )


def test_upsert_ignores_late_older_version_and_deduplicates_rejected_rows(
    spark, empty_dir, tmp_path, store
):
    invalid_row = make_staging_row(9, 1, batch=3, day=None)
    for batch_rows in (
        [make_staging_row(2, 1, batch=2, price="7", package=None), invalid_row],
        [make_staging_row(2, 1), invalid_row],
    ):
        create_df(spark, batch_rows, "staging_bookings").write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        current_df = streams.stream_booking_upserts(
            spark, empty_dir, landing=f"{tmp_path}/landing", out=store.root
        )
        assert collect_sorted_rows(
            current_df.select("booking_id", "batch_id", "package_id", "total_price")
        ) == [(1, 2, None, 7)]
    assert collect_sorted_rows(
        Store(spark, store.root).read("rejected_rows").select("row_no", "errors")
    ) == [(9, ["bad_date"])]


def test_late_booking_merges_two_activity_periods(spark, empty_dir, tmp_path, store):
    def process_batch(*days):
        rows = [
            make_booking_row(date.fromisoformat(day).toordinal(), 1, None, day)
            for day in days
        ]
        create_df(spark, rows, "bookings").write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        periods_df = streams.stream_customer_lapses(
            spark, empty_dir, landing=f"{tmp_path}/landing", out=store.root
        )
        return collect_sorted_rows(
            periods_df.selectExpr("string(first_date)", "n_bookings", "lapsed")
        )

    assert process_batch("2025-01-01", "2025-06-30") == [
        ("2025-01-01", 1, True),
        ("2025-06-30", 1, False),
    ]
    assert process_batch("2025-06-29") == [("2025-01-01", 3, False)]


def test_activity_periods_are_not_recomputed_when_reused(
    spark, awkward_dir, monkeypatch
):
    query_plans, original_write = [], Upsert.write

    def record_plan_and_write(self, store):
        query_plans.append(get_query_plan(self.rows))
        return original_write(self, store)

    monkeypatch.setattr(Upsert, "write", record_plan_and_write)
    lapses_df = streams.stream_customer_lapses(spark, awkward_dir)
    assert ["Window" in plan for plan in query_plans] == [False, True, True]
    assert not any("session_date" in plan for plan in query_plans)
    assert "Scan parquet" not in get_query_plan(lapses_df)


def test_activity_periods_handle_empty_batches_duplicates_and_nulls(
    spark, empty_dir, tmp_path, store
):
    def process_batch(*rows):
        create_df(spark, rows, "bookings").write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        periods_df = streams.stream_customer_lapses(
            spark, empty_dir, landing=f"{tmp_path}/landing", out=store.root
        )
        return collect_sorted_rows(
            periods_df.selectExpr(
                "customer_id", "string(first_date)", "n_bookings", "spend", "lapsed"
            )
        )

    duplicate_row = make_booking_row(1, 1, None, "2025-01-01")
    null_date_row = (2, 2, *[None] * 6)
    assert process_batch() == []
    assert process_batch(duplicate_row, duplicate_row, null_date_row) == [
        (1, "2025-01-01", 2, 200, False),
        (2, None, 1, 0, None),
    ]
    assert process_batch(
        duplicate_row, make_booking_row(3, None, None, "2025-12-01")
    ) == [
        (None, "2025-12-01", 1, 100, False),
        (1, "2025-01-01", 3, 300, True),
        (2, None, 1, 0, None),
    ]


def test_running_stream_processes_new_files_and_quarantines_unmatched_sales(
    spark, tmp_path, store
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sales_stream = deliveries.read_landing_stream(
        spark, str(landing_dir), SCHEMAS["booking_addons"]
    )
    bookings_df = create_df(
        spark, [make_booking_row(1, 1, "solo", "2025-01-01")], "bookings"
    )
    query = pairings.start_pairings(
        sales_stream, bookings_df, store, interval="200 milliseconds"
    )
    try:
        for n_sales in (1, 2):
            batch_df = create_df(
                spark, [(1, "frame", 3, None), (9, "frame", 1, None)], "booking_addons"
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
            expected = [("solo", "frame", n_sales, 1, 3 * n_sales, date(2025, 1, 1))]
            assert (
                collect_sorted_rows(pairings.read_current_pairings(store)) == expected
            )
    finally:
        query.stop()
    assert (
        collect_sorted_rows(store.read(pairings.UNMATCHED_SALES_TABLE))
        == [(9, "frame", 1, 1, None)] * 2
    )


def test_backlog_is_processed_in_bounded_micro_batches_without_data_loss(
    spark, tmp_path, store
):
    for quantity in (1, 2, 4):
        sale_df = create_df(spark, [(1, "frame", quantity, None)], "booking_addons")
        sale_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    sales_stream = deliveries.read_landing_stream(
        spark, f"{tmp_path}/landing", SCHEMAS["booking_addons"], max_bytes=1
    )
    bookings_df = create_df(
        spark, [make_booking_row(1, 1, "solo", "2025-01-01")], "bookings"
    )
    pairings.start_pairings(sales_stream, bookings_df, store).awaitTermination()
    assert store.version == 3
    assert collect_sorted_rows(pairings.read_current_pairings(store)) == [
        ("solo", "frame", 3, 1, 7, date(2025, 1, 1))
    ]
