"""Sessionize out-of-order bookings into customer activity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookloom.analytics.retention import merge_spells, build_partial_spells
from bookloom.operators.joins import build_key_range_filter
from bookloom.runtime import materialize
from bookloom.sources.store import Change, Store, Upsert
from bookloom.streaming.runner import start_stream

ACTIVITY_PERIODS_TABLE = "customer_spells"
ACTIVITY_PERIOD_SCHEMA = "customer_id bigint, first_date date, last_date date, n_bookings bigint, spend decimal(28,2)"


def read_activity_periods(store: Store) -> DataFrame:
    """Return one row per activity period, including periods that are still open."""
    return store.read_or_empty(ACTIVITY_PERIODS_TABLE, ACTIVITY_PERIOD_SCHEMA)


def start_activity_periods(
    bookings_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains activity periods, upserting only the customers in each micro-batch.

    A session window would finalize periods once the watermark passes and drop late bookings. Here the stored
    periods are the only state, so a late booking can still extend a period or merge two.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        if ACTIVITY_PERIODS_TABLE not in store:
            # Materialize because a new table is sorted by key, and that sort reads its input twice.
            return [
                Upsert(
                    ACTIVITY_PERIODS_TABLE,
                    materialize(merge_spells(build_partial_spells(batch_df))),
                    "customer_id",
                )
            ]
        existing_df = read_activity_periods(store).filter(
            build_key_range_filter(batch_df, "customer_id")
        )
        partial_periods_df = materialize(build_partial_spells(batch_df))
        existing_df = existing_df.join(partial_periods_df, "customer_id", "left_semi")
        return [
            Upsert(
                ACTIVITY_PERIODS_TABLE,
                merge_spells(existing_df.unionByName(partial_periods_df)),
                "customer_id",
            )
        ]

    return start_stream(
        bookings_df.select("customer_id", "session_date", "total_price"),
        store,
        "spells",
        build_changes,
        interval,
    )
