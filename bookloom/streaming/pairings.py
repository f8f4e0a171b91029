"""Aggregate a stream of add-on sales by package and add-on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from bookloom.operators.joins import build_key_range_filter
from bookloom.runtime import materialize
from bookloom.sources.store import Append, Change, Replace, Store
from bookloom.streaming.runner import start_stream

PAIRINGS_TABLE = "package_addon_pairings"
COUNTED_SALES_TABLE = "counted_sales"
UNMATCHED_SALES_TABLE = "sales_without_booking"

SALE_KEY = ["booking_id", "addon_id"]
PAIRING_SCHEMA = "package_id string, addon_id string, n_sales bigint, n_bookings bigint, quantity bigint, last_date date"


def read_current_pairings(store: Store) -> DataFrame:
    """Return one row per package and add-on pair sold together so far."""
    return store.read_or_empty(PAIRINGS_TABLE, PAIRING_SCHEMA)


def start_pairings(
    sales_df: DataFrame,
    bookings_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains sales, distinct bookings, units and the latest session per package and add-on.

    A state table tracks each (booking, add-on) key, so a booking counts once however far apart its sales arrive.
    Streaming deduplication would also work, but shuffles all duplicates of a key to one task. Sales with no
    matching booking go to a separate table, aggregated by booking and add-on.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        batch_sales_df = batch_df.groupBy(*SALE_KEY).agg(
            count("*").alias("n_sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
        # Filter the stored tables to the micro-batch's keys first, so a small batch avoids a full scan and shuffle.
        in_key_range = build_key_range_filter(batch_df, "booking_id")
        batch_bookings_df = bookings_df.filter(in_key_range).join(
            batch_sales_df, "booking_id", "left_semi"
        )
        counted_df = store.read_or_empty(
            COUNTED_SALES_TABLE, batch_sales_df.select(SALE_KEY).schema
        ).filter(in_key_range)
        counted_df = counted_df.join(batch_sales_df, SALE_KEY, "left_semi")
        enriched_df = materialize(
            batch_sales_df.join(
                counted_df.withColumn("n_bookings", lit(0)), SALE_KEY, "left"
            )
            .fillna({"n_bookings": 1})
            .join(
                batch_bookings_df.selectExpr(
                    "booking_id", "package_id", "session_date AS last_date"
                ),
                "booking_id",
                "left",
            )
        )
        package_sales_df = enriched_df.filter("package_id IS NOT NULL")
        combined_df = read_current_pairings(store).unionByName(
            package_sales_df.drop("booking_id", "amount")
        )
        pairings_df = combined_df.groupBy("package_id", "addon_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_sales", "n_bookings", "quantity")
            ),
            F.max("last_date").alias("last_date"),
        )
        return [
            Replace(PAIRINGS_TABLE, pairings_df),
            Append(
                COUNTED_SALES_TABLE,
                package_sales_df.filter("n_bookings = 1")
                .select(SALE_KEY)
                .orderBy("booking_id"),
            ),
            Append(
                UNMATCHED_SALES_TABLE,
                enriched_df.filter("last_date IS NULL").select(
                    *SALE_KEY, "n_sales", "quantity", "amount"
                ),
            ),
        ]

    return start_stream(sales_df, store, "pairings", build_changes, interval)
