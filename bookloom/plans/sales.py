"""Sales analytics jobs: package and add-on popularity, seasonality and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookloom.analytics import bundles, popularity
from bookloom.etl.changes import months_changed_since
from bookloom.etl.loading import not_outdated
from bookloom.etl.sheets import POSITION_COLUMNS
from bookloom.etl.staging import STAGING_TABLE, get_latest_versions
from bookloom.runtime import materialize
from bookloom.sources import files
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import SCHEMAS, read_table, read_tables


def month_package_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's monthly booking count and share of the month's bookings."""
    return popularity.compute_package_popularity(
        read_table(spark, data_dir, "bookings")
    )


def month_addon_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and units sold per add-on and month."""
    return popularity.compute_addon_popularity(
        *read_tables(spark, data_dir, "bookings", "booking_addons")
    )


def month_package_addon_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly co-occurrence counts for each package and add-on pair."""
    return popularity.compute_cooccurrence(
        *read_tables(spark, data_dir, "bookings", "booking_addons")
    )


def user_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, distinct packages, add-on units and spend per customer and month."""
    return popularity.compute_user_summary(
        *read_tables(spark, data_dir, "bookings", "booking_addons")
    )


def top_packages_by_month(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top `k` packages by booking count for each month."""
    return popularity.get_top_packages(month_package_popularity(spark, data_dir), k)


def top_addons_by_package(
    spark: SparkSession, data_dir: str, *, k: int = 2
) -> DataFrame:
    """Return the top `k` add-ons by booking count for each package and month."""
    return popularity.get_top_addons(
        month_package_addon_cooccurrence(spark, data_dir), k
    )


def seasonal_package_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's seasonal index: its share in a calendar month relative to its overall share."""
    return popularity.compute_seasonality(read_table(spark, data_dir, "bookings"))


def backtest_monthly_popularity(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Compare the monthly hit rates of the prior-month and prior-year top `k` packages, to choose the fallback."""
    return popularity.backtest_top_packages(
        month_package_popularity(spark, data_dir), k
    )


def frequent_addon_sets(
    spark: SparkSession, data_dir: str, *, min_bookings: int = 5, one_in: int = 200
) -> DataFrame:
    """Find frequent itemsets of add-ons as candidates for new bundles."""
    return bundles.find_frequent_addon_sets(
        read_table(spark, data_dir, "booking_addons"), min_bookings, one_in
    )


def refresh_changed_months(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally refresh the package popularity table, overwriting only the changed month partitions.

    A month has changed if it is affected by any load into `data_dir` since the last refresh, or by staged rows
    there that have not been loaded yet. If the table does not exist, it is first built in full from the bookings.
    """
    source_store = Store(spark, data_dir)
    target_store = Store(spark, out)
    table_name = popularity.PACKAGE_POPULARITY_TABLE
    bookings = read_table(spark, data_dir, "bookings")
    watermark_key = f"{table_name}:{source_store.root}"
    if table_name not in target_store:
        full_refresh = Replace(
            table_name, popularity.compute_package_popularity(bookings), "month"
        )
        target_store.publish(full_refresh, notes={watermark_key: source_store.version})
    if source_store.version and not files.exists(
        spark, f"{source_store.root}/{STAGING_TABLE}.parquet"
    ):
        staged = source_store.read_or_empty(STAGING_TABLE, SCHEMAS[STAGING_TABLE])
    else:
        staged = read_table(spark, data_dir, STAGING_TABLE)
    latest_versions = materialize(
        get_latest_versions(staged, [*POSITION_COLUMNS, "package_id", "session_date"])
    )
    stale_months = months_changed_since(
        source_store, target_store.notes.get(watermark_key, 0)
    )
    refresh_plan = popularity.plan_package_popularity_refresh(
        bookings,
        not_outdated(latest_versions, source_store, keep_loaded=False),
        stale_months,
    )
    target_store.publish(refresh_plan, notes={watermark_key: source_store.version})
    return target_store.read(table_name).withColumn(
        "refreshed", col("month").isin(refresh_plan.also_clear)
    )
