"""Jobs that export bookings for downstream use or consume the merged CSV extract."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookloom.analytics import audits, popularity
from bookloom.operators.joins import union_all
from bookloom.plans import inputs, models
from bookloom.plans.dates import RENEWAL_CUTOFF
from bookloom.recommender import ratings
from bookloom.runtime import run_concurrently, materialize
from bookloom.sources import extract
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables


def export_merged_bookings(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of bookings joined with customers, packages and add-ons, and read it back."""
    packages, *tables = read_tables(
        spark, data_dir, "packages", "bookings", "customers", "booking_addons"
    )
    merged = extract.merge_bookings(extract.booking_details(*tables), packages)
    return Store(spark, out).save(extract.EXPORT_TABLE, merged, file_format="csv")


def publish_bookings_by_month(
    spark: SparkSession, data_dir: str, *, rehearse: bool = True, out: str | None = None
) -> DataFrame:
    """Write bookings partitioned by month and return the output's control totals for source reconciliation.

    If `rehearse` is set, the write runs twice so that the totals also verify it is idempotent.
    """
    monthly_write = Replace(
        "bookings_by_month",
        popularity.with_month(read_table(spark, data_dir, "bookings")),
        "month",
    )
    store = Store(spark, out)
    store.publish(monthly_write)
    if rehearse:
        store.publish(monthly_write)
    return audits.compute_monthly_control_totals(store.read(monthly_write.table))


def read_merged_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Parse the extract into typed rows. Malformed lines keep their raw text and are also written to `malformed_lines`."""
    parsed = inputs.parsed_extract(spark, data_dir, files)
    Store(spark, out).publish(extract.quarantine(parsed))
    return parsed


def build_popularity_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish the recommender's four monthly tables from the extract and return their union, tagged by `artifact`."""
    parsed = inputs.parsed_extract(spark, data_dir, files)
    sales = popularity.with_addon_sales(
        extract.extract_bookings(parsed), extract.extract_addons(parsed)
    )
    tables = popularity.build_monthly_tables(materialize(sales))
    store = Store(spark, out)
    store.publish(
        extract.quarantine(parsed), *popularity.plan_monthly_table_writes(tables)
    )

    stored_dfs = run_concurrently(
        spark, *(partial(store.read, name) for name in tables)
    )
    tagged_dfs = (
        df.withColumn("artifact", lit(name)) for name, df in zip(tables, stored_dfs)
    )
    key_columns = ["artifact", "month", "customer_id", "package_id", "addon_id"]
    metric_columns = [
        "n_bookings",
        "share",
        "quantity",
        "attach_rate",
        "n_packages",
        "addon_quantity",
        "spend",
    ]
    return union_all(tagged_dfs).select(*key_columns, *metric_columns)


def build_ratings_file(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Build package and add-on ratings from the extract, write them as CSV and read them back."""
    parsed = inputs.parsed_extract(spark, data_dir, files)
    bookings = materialize(extract.extract_bookings(parsed))
    package_ratings = ratings.build_package_ratings(bookings).selectExpr(
        "user_id", "'package' AS item_type", "item_id", "rating"
    )
    addon_ratings = ratings.build_addon_ratings(
        bookings, parsed.filter("addon_id IS NOT NULL")
    ).withColumn("item_type", lit("addon"))
    store = Store(spark, out)
    store.publish(
        extract.quarantine(parsed),
        Replace(
            "ratings", package_ratings.unionByName(addon_ratings), file_format="csv"
        ),
    )
    return store.read("ratings")


def prepare_renewal_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RENEWAL_CUTOFF,
    files: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Build the renewal model's labelled training table from the extract, write it as CSV and read it back."""
    store = Store(spark, out)
    models.prepare_renewal_file(
        inputs.parsed_extract(spark, data_dir, files), cutoff, store
    )
    return store.read(models.RENEWAL_FILE)
