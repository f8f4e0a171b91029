"""Apply staged batches to the bookings table one at a time, so that an interrupted load can resume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    struct,
)

from bookloom.etl.changes import note_changed_months
from bookloom.etl.customers import CONTACT, resolve_in_store
from bookloom.etl.loading import as_bookings
from bookloom.etl.sheets import POSITION_COLUMNS
from bookloom.etl.staging import (
    BOOKING_VALUE_COLUMNS,
    STAGING_TABLE,
    get_latest_versions,
)
from bookloom.functions.measures import money_sum, month_of
from bookloom.operators.joins import build_key_range_filter
from bookloom.runtime import create_local_df, materialize
from bookloom.sources.store import Append, Store, Upsert

BATCH_LOG_TABLE = "batch_log"
BATCH_LOG_SCHEMA = "batch_id bigint, n_inserted bigint, n_updated bigint, n_bookings bigint, revenue decimal(28,2)"


def read_batch_log(store: Store) -> DataFrame:
    """Return the batch log, which has one row per committed batch."""
    return store.read_or_empty(BATCH_LOG_TABLE, BATCH_LOG_SCHEMA)


def apply_batches(
    store: Store, should_stop: Callable[[int], bool] = lambda batch_id: False
) -> list[int]:
    """Upsert staged batches not yet in the batch log into `bookings`, oldest first, and return the committed ids.

    Each batch is committed atomically with its new customers and its log entry, so it is never partially
    applied or applied twice. `should_stop` is called after a batch's files are written; if it returns true,
    the load stops without committing that batch, as if the job had been killed at that point.
    """
    committed_ids = [row.batch_id for row in read_batch_log(store).collect()]
    pending_df = store.read(STAGING_TABLE).filter(~col("batch_id").isin(committed_ids))
    batch_ids = sorted(
        row.batch_id for row in pending_df.select("batch_id").distinct().collect()
    )
    if not batch_ids:
        return []
    bookings_df = store.read("bookings")
    n_bookings, revenue, max_customer_id = bookings_df.agg(
        count("*"), money_sum("total_price"), F.max("customer_id")
    ).first()

    key_columns = ["batch_id", "booking_id"]
    value_columns = [*BOOKING_VALUE_COLUMNS, "received_at"]
    latest_df = materialize(
        get_latest_versions(
            pending_df, [*POSITION_COLUMNS, *CONTACT, *value_columns], per=key_columns
        )
    )
    resolution = resolve_in_store(
        latest_df,
        store,
        create_local_df(store.spark, [(max_customer_id,)], "customer_id bigint"),
    )
    resolved_df = materialize(
        resolution.bookings.select(*key_columns, "customer_id", *value_columns)
    )
    in_key_range = build_key_range_filter(pending_df, "booking_id")
    upserts_df = _with_previous_values(resolved_df, bookings_df.filter(in_key_range))
    first_batches_df = upserts_df.groupBy("customer_id").agg(
        F.min("batch_id").alias("batch_id")
    )
    new_customers_df = materialize(
        resolution.new_customers.join(first_batches_df, "customer_id")
    )

    for n_committed, batch_id in enumerate(batch_ids):
        in_batch = col("batch_id") == batch_id
        prepared = store.prepare(
            Upsert("bookings", as_bookings(upserts_df.filter(in_batch)), "booking_id"),
            Append("customers", new_customers_df.filter(in_batch).drop("batch_id")),
        )
        if should_stop(batch_id):
            return batch_ids[:n_committed]
        new_files = prepared["bookings"].added_since(store.tables["bookings"])
        written_df = store.read("bookings", {"bookings": new_files}).filter(
            in_key_range
        )
        n_written, n_updated, revenue_delta, changed_months = _compute_batch_stats(
            written_df, upserts_df.filter(in_batch)
        )
        n_bookings = n_bookings + n_written - n_updated
        revenue = revenue + revenue_delta
        log_entry_df = create_local_df(
            store.spark,
            [(batch_id, n_written - n_updated, n_updated, n_bookings, revenue)],
            BATCH_LOG_SCHEMA,
        )
        store.commit(
            prepared | store.prepare(Append(BATCH_LOG_TABLE, log_entry_df)),
            note_changed_months(store, changed_months),
        )
    return batch_ids


def _with_previous_values(upserts_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Add `replaced`: each booking's previous price and date, from an earlier batch or else the stored row."""
    price_and_date = struct("total_price", "session_date")
    stored_df = bookings_df.join(upserts_df, "booking_id", "left_semi").select(
        "booking_id", price_and_date.alias("stored")
    )
    previous_values = lag(price_and_date).over(
        Window.partitionBy("booking_id").orderBy("batch_id")
    )
    return materialize(
        upserts_df.join(stored_df, "booking_id", "left").withColumn(
            "replaced", coalesce(previous_values, "stored")
        )
    )


def _compute_batch_stats(written_df: DataFrame, batch_df: DataFrame) -> Row:
    """Compute a batch's row count, update count, revenue delta and affected months from its written files."""
    matched_df = written_df.join(
        batch_df.select("booking_id", "replaced"), "booking_id"
    )
    return matched_df.agg(
        count("*"),
        count("replaced"),
        money_sum("total_price") - money_sum("replaced.total_price"),
        array_union(
            collect_set(month_of("session_date")),
            collect_set(month_of("replaced.session_date")),
        ),
    ).first()
