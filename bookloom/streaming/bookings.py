"""Maintain current bookings and monthly package sales from a stream of new, corrected and duplicate rows.

Booking versions are ordered by source position rather than arrival time, so late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from bookloom.analytics.popularity import with_month
from bookloom.etl.sheets import POSITION_COLUMNS, deduplicate_by_position
from bookloom.etl.staging import (
    BOOKING_VALUE_COLUMNS,
    IS_REJECTED,
    REJECTED_TABLE,
    get_latest_versions,
    with_validation_errors,
)
from bookloom.functions.measures import money_sum
from bookloom.operators.joins import build_key_range_filter
from bookloom.runtime import materialize
from bookloom.sources.store import Append, Change, Replace, Store, Upsert
from bookloom.streaming.runner import start_stream

CURRENT_BOOKINGS_TABLE = "current_bookings"
COUNTED_VERSIONS_TABLE = "counted_versions"
PACKAGE_SALES_TABLE = "month_package_sales"

VERSION_FIELDS = ["booking_id", *POSITION_COLUMNS, *BOOKING_VALUE_COLUMNS]
VERSION_SCHEMA = (
    "booking_id bigint, batch_id bigint, source_file string, sheet string, row_no bigint, "
    "package_id string, session_date date, total_price decimal(18,2), status string"
)


def read_current_bookings(store: Store) -> DataFrame:
    """Return the latest valid version of each booking, with its source position."""
    return store.read_or_empty(CURRENT_BOOKINGS_TABLE, VERSION_SCHEMA)


def start_booking_upserts(
    staged_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest valid version of each booking and quarantines each invalid row once."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        rejected_df = with_validation_errors(
            deduplicate_by_position(batch_df.filter(IS_REJECTED))
        )
        if REJECTED_TABLE in store:
            existing_df = store.read(REJECTED_TABLE).filter(
                build_key_range_filter(batch_df, "batch_id")
            )
            rejected_df = rejected_df.join(existing_df, POSITION_COLUMNS, "left_anti")
        updates_df = _get_newer_versions(
            batch_df,
            read_current_bookings(store).filter(
                build_key_range_filter(batch_df, "booking_id")
            ),
        )
        return [
            Upsert(
                CURRENT_BOOKINGS_TABLE, updates_df.select(VERSION_FIELDS), "booking_id"
            ),
            Append(REJECTED_TABLE, rejected_df, "batch_id"),
        ]

    return start_stream(staged_df, store, "booking_upserts", build_changes, interval)


def start_package_sales(
    staged_df: DataFrame,
    bookings_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains booking counts and revenue per month and package, seeded from `bookings_df`.

    Each new version adds its own values and retracts those of the version or stored booking that it
    replaces. The stored bookings are aggregated only once, on the first start.
    """
    if PACKAGE_SALES_TABLE not in store:
        store.publish(
            Replace(
                PACKAGE_SALES_TABLE, _sum_sales_deltas(_to_sales_deltas(bookings_df, 1))
            )
        )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        in_key_range = build_key_range_filter(batch_df, "booking_id")
        counted_df = store.read_or_empty(COUNTED_VERSIONS_TABLE, VERSION_SCHEMA).filter(
            in_key_range
        )
        updates_df = materialize(_get_newer_versions(batch_df, counted_df))
        replaced_versions_df = updates_df.filter("replaced IS NOT NULL").select(
            "replaced.*"
        )
        replaced_bookings_df = bookings_df.filter(in_key_range).join(
            updates_df.filter("replaced IS NULL"), "booking_id", "left_semi"
        )
        deltas_df = (
            _to_sales_deltas(updates_df, 1)
            .union(_to_sales_deltas(replaced_versions_df, -1))
            .union(_to_sales_deltas(replaced_bookings_df, -1))
        )
        return [
            Upsert(
                COUNTED_VERSIONS_TABLE, updates_df.select(VERSION_FIELDS), "booking_id"
            ),
            Replace(
                PACKAGE_SALES_TABLE,
                _sum_sales_deltas(
                    store.read(PACKAGE_SALES_TABLE).unionByName(deltas_df)
                ),
            ),
        ]

    return start_stream(staged_df, store, "package_sales", build_changes, interval)


def _get_newer_versions(batch_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the micro-batch's latest version of each booking that is new or supersedes its row in `versions_df`.

    The superseded row, if any, is included as `replaced`.
    """
    latest_df = get_latest_versions(batch_df, VERSION_FIELDS).select(VERSION_FIELDS)
    existing_df = versions_df.join(latest_df, "booking_id", "left_semi")
    joined_df = latest_df.join(
        existing_df.select("booking_id", struct(*VERSION_FIELDS).alias("replaced")),
        "booking_id",
        "left",
    )
    stored_position = struct(*(f"replaced.{name}" for name in POSITION_COLUMNS))
    return joined_df.filter(
        col("replaced").isNull() | (struct(*POSITION_COLUMNS) > stored_position)
    )


def _to_sales_deltas(bookings_df: DataFrame, sign: int) -> DataFrame:
    package_bookings_df = with_month(bookings_df.filter("package_id IS NOT NULL"))
    return package_bookings_df.selectExpr(
        "month",
        "package_id",
        f"{sign} AS n_bookings",
        f"{sign} * total_price AS revenue",
    )


def _sum_sales_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy("month", "package_id").agg(
        F.sum("n_bookings").alias("n_bookings"), money_sum("revenue").alias("revenue")
    )
    return totals_df.filter("n_bookings > 0")
