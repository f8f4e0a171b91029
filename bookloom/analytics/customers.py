"""Customer lists and booking histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    contains,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    lower,
    negative,
    posexplode,
    sort_array,
    struct,
)

from bookloom.functions.measures import money_or_zero
from bookloom.operators.ordering import with_window_columns

CHRONOLOGICAL_ORDER = ["session_date", "booking_id"]


def build_customer_overview(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return every customer with their booking count, spend, and first and last session dates."""
    totals = bookings.groupBy("customer_id").agg(
        count("*").alias("n_bookings"),
        F.sum("total_price").alias("spend"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )
    overview = customers.select("customer_id", "full_name", "segment").join(
        totals, "customer_id", "left"
    )
    return overview.fillna(0, ["n_bookings"]).withColumn(
        "spend", money_or_zero("spend")
    )


def search(
    customers: DataFrame,
    bookings: DataFrame,
    query: str,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of customers whose name contains `query` (case-insensitive), by descending spend.

    Each task keeps only the top `page * page_size` rows, which avoids a global sort of the matches.
    """
    if page < 1 or page_size < 1:
        raise ValueError("Pages are numbered from 1 and hold at least one row.")
    matches = customers.filter(contains(lower("full_name"), lower(lit(query))))
    top_matches = (
        build_customer_overview(matches, bookings)
        .orderBy(desc("spend"), "customer_id")
        .limit(page * page_size)
    )
    entry = struct(negative("spend"), "customer_id", "full_name", "n_bookings", "spend")
    ranked = top_matches.select(
        posexplode(sort_array(collect_list(entry))).alias("index", "entry")
    )
    return ranked.filter(col("index") >= (page - 1) * page_size).select(
        (col("index") + 1).cast("bigint").alias("position"),
        "entry.customer_id",
        "entry.full_name",
        "entry.n_bookings",
        "entry.spend",
        matches.agg(count("*")).scalar().alias("n_matches"),
    )


def get_latest_package(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return every customer with their latest booking that has a package, if any."""
    package_bookings = bookings.filter("package_id IS NOT NULL")
    latest = package_bookings.groupBy("customer_id").agg(
        F.max(struct(*CHRONOLOGICAL_ORDER, "package_id")).alias("latest")
    )
    return customers.join(latest, "customer_id", "left").select(
        "customer_id", "latest.package_id", "latest.session_date", "latest.booking_id"
    )


def build_booking_history(bookings: DataFrame) -> DataFrame:
    """Return each booking's sequence number, days since the previous booking and running spend, per customer."""
    history = with_window_columns(
        bookings.select("customer_id", *CHRONOLOGICAL_ORDER, "total_price"),
        ["customer_id"],
        CHRONOLOGICAL_ORDER,
        number="seq_no",
        totals={"running_spend": "total_price"},
        previous={"previous_date": "session_date"},
    )
    gap_days = (
        datediff("session_date", "previous_date").cast("bigint").alias("gap_days")
    )
    return history.select(
        "booking_id", "customer_id", "session_date", "seq_no", gap_days, "running_spend"
    )


def compute_package_transitions(bookings: DataFrame) -> DataFrame:
    """Compute the count, share and mean gap in days of transitions between customers' consecutive packages."""
    transitions = with_window_columns(
        bookings.filter("package_id IS NOT NULL").select(
            "customer_id", *CHRONOLOGICAL_ORDER, "package_id"
        ),
        ["customer_id"],
        CHRONOLOGICAL_ORDER,
        previous={"from_package": "package_id", "from_date": "session_date"},
    )
    counts = (
        transitions.filter("from_package IS NOT NULL")
        .groupBy("from_package", col("package_id").alias("to_package"))
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("customer_id").alias("n_customers"),
            avg(datediff("session_date", "from_date")).alias("mean_gap_days"),
        )
    )
    share = col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_package")
    )
    return counts.select(
        "from_package",
        "to_package",
        "n_transitions",
        "n_customers",
        share.alias("share"),
        "mean_gap_days",
    )
