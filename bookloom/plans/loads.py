"""Jobs that load staged bookings into the target tables, either end to end or as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from bookloom.etl import batches, catalogs, customers, loading, staging
from bookloom.etl.sheets import POSITION_COLUMNS, deduplicate_by_position
from bookloom.operators.joins import upsert_by_key
from bookloom.plans import inputs
from bookloom.runtime import run_concurrently, materialize
from bookloom.sources.extract import addon_totals
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables


def run_booking_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    mapping: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load uploaded workbooks into the target tables and return a row count reconciliation for each file.

    Previously ingested files are skipped and keep the counts from their original load. The staging table,
    the quarantine tables and the five target tables are committed atomically in one version, so an interrupted
    run is safe to retry.
    """
    known_uploads = loading.known_uploads(Store(spark, out))
    store, uploads, column_mapping = run_concurrently(
        spark,
        lambda: inputs.seeded_store(spark, data_dir, out),
        lambda: inputs.uploads(spark, data_dir, inbox, known_uploads),
        lambda: inputs.column_mapping(spark, data_dir, mapping),
    )
    return loading.load_workbooks(store, uploads, column_mapping).drop("received_at")


def load_staged_bookings(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge staged rows into the five target tables and return all bookings with the action applied to each.

    Invalid rows are written to `rejected_rows` and row counts to `load_report`.
    """
    staged = read_table(spark, data_dir, "staging_bookings")
    store, deduplicated = run_concurrently(
        spark,
        lambda: inputs.seeded_store(spark, data_dir, out),
        lambda: materialize(deduplicate_by_position(staged)),
    )
    loading.load_rows(store, deduplicated)
    return loading.bookings_after_load(store)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, *, rehearse: bool = True, out: str | None = None
) -> DataFrame:
    """Apply pending staged batches sequentially to a copy of the bookings and return the batch log.

    If `rehearse` is set, an initial run is interrupted during the last batch. The next run recovers from
    persisted state alone, skipping logged batches and retrying the incomplete one.
    """
    staged = read_table(spark, data_dir, "staging_bookings")
    store = inputs.seeded_store(spark, data_dir, out, ["bookings", "customers"])
    store.publish(
        *staging.plan_file_replacement(
            store,
            staged,
            {staging.STAGING_TABLE: staging.with_validation_errors(staged)},
        )
    )
    if rehearse:
        last_batch_id = staged.agg(F.max("batch_id")).first()[0]
        batches.apply_batches(
            store, should_stop=lambda batch_id: batch_id == last_batch_id
        )
    reopened_store = Store(spark, store.root)
    batches.apply_batches(reopened_store)
    return batches.read_batch_log(reopened_store)


def validate_staged_bookings(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return each staged row's validation errors. Write full invalid rows to `rejected_rows`, the rest to `valid_rows`."""
    validated = materialize(
        staging.with_validation_errors(
            deduplicate_by_position(read_table(spark, data_dir, "staging_bookings"))
        )
    )
    is_valid = size("errors") == 0
    Store(spark, out).publish(
        Replace(staging.REJECTED_TABLE, validated.filter(~is_valid), "batch_id"),
        Replace("valid_rows", validated.filter(is_valid).drop("errors")),
    )
    return validated.select(
        *POSITION_COLUMNS, "booking_id", "errors", is_valid.alias("is_valid")
    )


def dedupe_staged_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's latest valid version across batches, files and sheets, with a count of superseded versions."""
    staged = read_table(spark, data_dir, "staging_bookings")
    return staging.get_latest_versions(
        deduplicate_by_position(staged.drop("received_at").filter(staging.IS_VALID))
    )


def explode_addon_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged row's free-text add-on list into one row per add-on with its quantity."""
    addon_lists = (
        read_table(spark, data_dir, "staging_bookings")
        .select(*POSITION_COLUMNS, "addons_text")
        .dropna()
    )
    return staging.explode_addons(
        deduplicate_by_position(addon_lists), POSITION_COLUMNS
    )


def resolve_customers(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Match incoming bookings to customers on the first available of email, phone and name, and insert new customers."""
    store = Store(spark, out)
    staged = read_table(spark, data_dir, "staging_bookings")
    existing_customers = _read_current_table(store, data_dir, "customers")
    latest_bookings = materialize(
        staging.get_latest_versions(staged, [*POSITION_COLUMNS, *customers.CONTACT])
    )
    resolution = customers.resolve_customers(latest_bookings, existing_customers)
    store.publish(
        Replace("customers", existing_customers.unionByName(resolution.new_customers))
    )
    return resolution.bookings.select(
        "booking_id", *customers.MATCH_KEY, "known_customer_id", "customer_id"
    )


def extend_catalogs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Add new packages and add-ons from incoming bookings to the catalogs and return all items with an `is_new` flag."""
    store = Store(spark, out)
    packages = _read_current_table(store, data_dir, "packages")
    addons = _read_current_table(store, data_dir, "addons")
    staged = read_table(spark, data_dir, "staging_bookings")
    latest_bookings = materialize(
        staging.get_latest_versions(staged, ["package_id", "addons_text"])
    )
    store.publish(
        Replace(
            "packages",
            packages.union(
                catalogs.unseen_items(latest_bookings, packages, "package_id")
            ),
        ),
        Replace(
            "addons",
            addons.union(
                catalogs.unseen_items(
                    loading.incoming_addons(latest_bookings), addons, "addon_id"
                )
            ),
        ),
    )
    existing_items = catalogs.catalog_items(packages, addons).selectExpr(
        "item_type", "item_id", "false AS is_new"
    )
    all_items = catalogs.catalog_items(store.read("packages"), store.read("addons"))
    return all_items.join(existing_items, ["item_type", "item_id"], "left").fillna(
        {"is_new": True}
    )


def upsert_booking_addons(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert add-ons by booking, replacing a resubmitted booking's entire list even if the new list is empty."""
    store = Store(spark, out)
    latest_bookings = materialize(
        staging.get_latest_versions(
            read_table(spark, data_dir, "staging_bookings"), ["addons_text"]
        )
    )
    stored = addon_totals(
        _read_current_table(store, data_dir, "booking_addons")
    ).withColumn("origin", lit("stored"))
    incoming = loading.incoming_addons(latest_bookings).withColumn(
        "origin", lit("incoming")
    )
    return store.save(
        "booking_addons",
        upsert_by_key(stored, incoming, "booking_id", keys=latest_bookings),
    )


def booking_change_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of resubmitted bookings: one version per actual change, with its effective batch range."""
    history = staging.build_change_history(
        *read_tables(spark, data_dir, "bookings", "staging_bookings")
    )
    return Store(spark, out).save("booking_change_history", history)


def suggest_catalog_spellings(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each unknown package or add-on name to an existing entry before it is added to the catalog."""
    return catalogs.suggest_spellings(
        *read_tables(spark, data_dir, "staging_bookings", "packages", "addons"),
        max_edits,
    )


def _read_current_table(store: Store, data_dir: str, table: str) -> DataFrame:
    """Read `table` from the store if a previous run wrote it, otherwise from the input directory."""
    return read_table(store.spark, store.root if table in store else data_dir, table)
