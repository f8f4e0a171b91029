"""Jobs for customer listings, booking history, segmentation and account deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookloom.analytics import customers, duplicates, segments
from bookloom.etl import merges
from bookloom.etl.customers import normalize_contacts
from bookloom.plans import inputs
from bookloom.plans.dates import TODAY
from bookloom.sources.tables import read_table, read_tables


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's booking count, total spend, and first and last session dates."""
    return customers.build_customer_overview(
        *read_tables(spark, data_dir, "customers", "bookings")
    )


def search_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "an",
    page: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of customers whose name contains `text`, ordered by descending spend."""
    return customers.search(
        *read_tables(spark, data_dir, "customers", "bookings"), text, page, page_size
    )


def customer_latest_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their most recently booked package."""
    return customers.get_latest_package(
        *read_tables(spark, data_dir, "customers", "bookings")
    )


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's bookings with a sequence number, days since the previous booking and running spend."""
    return customers.build_booking_history(read_table(spark, data_dir, "bookings"))


def package_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and average gaps between consecutively booked packages."""
    return customers.compute_package_transitions(
        read_table(spark, data_dir, "bookings")
    )


def segment_customers(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, n_clusters: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM) for targeting."""
    return segments.segment_customers(
        read_table(spark, data_dir, "bookings"), today, n_clusters
    )


def normalize_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the manually entered names, emails and phones of stored customers using the loader's rules."""
    return normalize_contacts(read_table(spark, data_dir, "customers"))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by a shared email or phone, for review as potential duplicates."""
    return duplicates.link_accounts(read_table(spark, data_dir, "customers"))


def match_customers_fuzzy(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5
) -> DataFrame:
    """Propose merges of likely duplicate accounts, tolerating misspelt names and widely shared contact details."""
    return duplicates.propose_merges(
        *read_tables(spark, data_dir, "customers", "bookings"), min_score
    )


def merge_customer_accounts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Apply reviewed merges, reassign bookings to the surviving account, and report what each id resolves to.

    The latest review of each pair takes precedence. Merged accounts are retained in `merged_accounts` so that later
    loads can look up their contacts. Reviews with no effect are listed in `ignored_reviews` and `overruled_reviews`.
    """
    reviews, accounts, bookings = read_tables(
        spark, data_dir, "account_reviews", "customers", "bookings"
    )
    store = inputs.seeded_store(spark, data_dir, out, ["customers", "bookings"])
    merges.apply_reviews(store, reviews)
    return merges.build_merge_report(store, accounts, bookings)
