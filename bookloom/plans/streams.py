"""Incremental streaming jobs. Each processes the available data, stops, and resumes when rerun with the same `out`.

A job reads from its `inbox` or `landing` directory. If none is given, it is backfilled from the corresponding
table in `n_deliveries` batches, restarting the query between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookloom.analytics.retention import with_lapsed_flag
from bookloom.plans import inputs
from bookloom.runtime import materialize
from bookloom.sources.inbox import restore_archive
from bookloom.sources.store import Store
from bookloom.sources.tables import SCHEMAS, read_table
from bookloom.streaming import bookings, deliveries, intake, pairings, spells

N_DELIVERIES = 3


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    mapping: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Stage workbooks as they arrive in the inbox, and maintain daily counts of files, rows and rejections."""
    store = Store(spark, out)
    column_mapping = inputs.column_mapping(spark, data_dir, mapping)
    if inbox:
        intake.start_intake(inbox, column_mapping, store).awaitTermination()
    else:
        inbox = f"{store.root}/_landing/workbooks"
        for delivery in deliveries.split_deliveries(
            read_table(spark, data_dir, "workbooks"), n_deliveries
        ):
            restore_archive(delivery, inbox)
            intake.start_intake(inbox, column_mapping, store).awaitTermination()
    return intake.read_daily_intake(store)


def stream_booking_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Upsert a stream of new, corrected, duplicate and out-of-order rows into the current bookings table."""
    store = Store(spark, out)
    _run_stream(
        store,
        data_dir,
        "staging_bookings",
        landing,
        n_deliveries,
        lambda stream_df: bookings.start_booking_upserts(stream_df, store),
    )
    return bookings.read_current_bookings(store)


def stream_package_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Maintain monthly bookings and revenue per package, retracting the old values when a booking is corrected."""
    store = Store(spark, out)
    bookings_df = read_table(spark, data_dir, "bookings")
    _run_stream(
        store,
        data_dir,
        "staging_bookings",
        landing,
        n_deliveries,
        lambda stream_df: bookings.start_package_sales(stream_df, bookings_df, store),
    )
    return store.read(bookings.PACKAGE_SALES_TABLE)


def stream_addon_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Maintain the package and add-on co-occurrence table from a stream of add-on sales."""
    store = Store(spark, out)
    bookings_df = read_table(spark, data_dir, "bookings")
    _run_stream(
        store,
        data_dir,
        "booking_addons",
        landing,
        n_deliveries,
        lambda stream_df: pairings.start_pairings(stream_df, bookings_df, store),
    )
    return pairings.read_current_pairings(store)


def stream_customer_lapses(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Sessionize a stream of bookings into activity periods per customer, and flag the lapsed periods."""
    store = Store(spark, out)
    _run_stream(
        store,
        data_dir,
        "bookings",
        landing,
        n_deliveries,
        lambda stream_df: spells.start_activity_periods(stream_df, store),
    )
    # Materialize first: the flag scans the activity periods twice, and each scan would reapply the pending upserts.
    return with_lapsed_flag(materialize(spells.read_activity_periods(store)))


def _run_stream(
    store: Store,
    data_dir: str,
    table_name: str,
    landing: str | None,
    n_deliveries: int,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    if landing:
        start(
            deliveries.read_landing_stream(store.spark, landing, SCHEMAS[table_name])
        ).awaitTermination()
    else:
        deliveries.backfill(
            read_table(store.spark, data_dir, table_name),
            f"{store.root}/_landing/{table_name}",
            start,
            n_deliveries,
        )
