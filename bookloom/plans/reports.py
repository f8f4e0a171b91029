"""Dashboards, retention reports and audits.

For reports that accept them, `first` and `last` bound the session date range, and `without` is a comma-separated
list of statuses to exclude.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookloom.analytics import audits, dashboard, estimates, retention
from bookloom.plans.dates import REPORT_PERIOD
from bookloom.runtime import run_concurrently
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables


def package_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    without: str = "",
) -> DataFrame:
    """Aggregate bookings, distinct customers and revenue per catalog package, including unsold packages."""
    packages, bookings = read_tables(spark, data_dir, "packages", "bookings")
    return dashboard.build_package_overview(
        packages, dashboard.filter_bookings(bookings, first, last, without.split(","))
    )


def addon_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    without: str = "",
) -> DataFrame:
    """Aggregate bookings, distinct customers, units and revenue per catalog add-on, including unsold add-ons."""
    addons, sales, bookings = read_tables(
        spark, data_dir, "addons", "booking_addons", "bookings"
    )
    return dashboard.build_addon_overview(
        addons,
        sales,
        dashboard.filter_bookings(bookings, first, last, without.split(",")),
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    without: str = "",
) -> DataFrame:
    """Aggregate bookings, customers, revenue and mean booking value by month, by year and overall."""
    return dashboard.compute_kpis(
        dashboard.filter_bookings(
            read_table(spark, data_dir, "bookings"), first, last, without.split(",")
        )
    )


def period_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = REPORT_PERIOD[0],
    last: date = REPORT_PERIOD[1],
    lost: str = "cancelled,no show",
) -> DataFrame:
    """Roll up a period's sales by category and package, with year-over-year growth and separate lost-booking totals."""
    return dashboard.compute_period_sales(
        *read_tables(spark, data_dir, "bookings", "packages"),
        first,
        last,
        lost.split(","),
    )


def dashboard_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series with rolling revenue, rolling active customers and prior-year revenue."""
    return dashboard.compute_daily_trends(read_table(spark, data_dir, "bookings"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and revenue for each monthly cohort, by months since the first booking."""
    return retention.compute_cohort_retention(read_table(spark, data_dir, "bookings"))


def time_to_rebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new customers' time to rebook, accounting for right-censoring, to help choose a renewal horizon."""
    return retention.estimate_time_to_rebook(
        *read_tables(spark, data_dir, "bookings", "customers")
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write monthly sketches and merge them to estimate distinct customers per package and period."""
    sketches = estimates.build_reach_sketches(read_table(spark, data_dir, "bookings"))
    return estimates.estimate_customer_reach(
        Store(spark, out).save("reach_sketches", sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of booking value per package category and year."""
    return estimates.estimate_price_quantiles(
        *read_tables(spark, data_dir, "bookings", "packages")
    )


def audit_table_integrity(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate referential integrity, uniqueness and value constraints on the stored tables.

    Failing rows are written to the `offending_bookings` and `offending_sales` tables with the rule they violate.
    """
    bookings, sales, customers, packages, addons = read_tables(
        spark, data_dir, "bookings", "booking_addons", "customers", "packages", "addons"
    )
    store = Store(spark, out)
    store.publish(
        *run_concurrently(
            spark,
            lambda: Replace(
                "offending_bookings",
                audits.offending_bookings(bookings, customers, packages),
            ),
            lambda: Replace(
                "offending_sales", audits.offending_sales(sales, bookings, addons)
            ),
        )
    )
    booking_summary = audits.summarize_violations(
        bookings, store.read("offending_bookings"), audits.BOOKING_VALIDATION_RULES
    )
    return booking_summary.union(
        audits.summarize_violations(
            sales, store.read("offending_sales"), audits.ADDON_SALE_VALIDATION_RULES
        )
    )


def reconcile_booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose total differs from the list price plus add-ons, e.g. due to discounts or entry errors."""
    return audits.reconcile_totals(
        *read_tables(
            spark, data_dir, "bookings", "booking_addons", "packages", "addons"
        )
    )
