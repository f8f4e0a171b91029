"""Ingestion jobs that parse uploaded spreadsheets into typed, staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bookloom.etl import sheets, staging
from bookloom.etl.loading import UNREADABLE_TABLE
from bookloom.plans import inputs
from bookloom.runtime import materialize, repartition_small_table
from bookloom.sources.mapping import ColumnMapping
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables
from bookloom.sources.workbooks import decode_uploads


def extract_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Extract every non-empty cell from the uploaded workbooks, with its file, sheet, position and heading.

    Corrupt files do not fail the job; they are recorded in `unreadable_files` with the failure reason.
    """
    workbooks = decode_uploads(inputs.uploads(spark, data_dir, inbox))
    Store(spark, out).publish(Replace(UNREADABLE_TABLE, workbooks.unreadable))
    return workbooks.cells


def map_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each branch's spreadsheet columns to the standard booking schema."""
    rows, aliases = read_tables(spark, data_dir, "sheet_rows", "column_aliases")
    return sheets.deduplicate_by_position(
        sheets.map_columns(
            repartition_small_table(rows.drop("received_at")),
            ColumnMapping.from_table(aliases),
        )
    )


def transform_sheet_rows(
    spark: SparkSession, data_dir: str, *, mapping: str | None = None
) -> DataFrame:
    """Convert raw spreadsheet rows to typed booking rows: map headings, clean text, and parse dates and prices."""
    return _build_typed_rows(spark, data_dir, mapping).drop("received_at")


def stage_booking_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: str | None = None,
    rehearse: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Stage the typed rows by batch with their validation errors, and return the table's row and error counts.

    If `rehearse` is set, the latest batch is staged a second time, as it would be after a late-arriving file.
    This overwrites only that batch, so the counts show that staging is idempotent.
    """
    store = Store(spark, out)
    typed_rows = materialize(_build_typed_rows(spark, data_dir, mapping))
    store.publish(staging.plan_batch_staging(typed_rows))
    if rehearse:
        latest_batch_id = typed_rows.agg(F.max("batch_id")).scalar()
        store.publish(
            staging.plan_batch_staging(
                typed_rows.filter(col("batch_id") == latest_batch_id)
            )
        )
    return staging.compute_batch_counts(store.read(staging.STAGING_TABLE))


def audit_sheet_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every heading that branches use, mapped or unmapped, to detect columns that the mapping drops."""
    rows, aliases = read_tables(spark, data_dir, "sheet_rows", "column_aliases")
    return sheets.audit_headings(
        repartition_small_table(rows), ColumnMapping.from_table(aliases)
    )


def audit_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty IDs, dates and prices that fail to parse, so that branches can correct them."""
    rows, aliases = read_tables(spark, data_dir, "sheet_rows", "column_aliases")
    return sheets.audit_unparseable_values(
        repartition_small_table(rows), ColumnMapping.from_table(aliases)
    )


def _build_typed_rows(
    spark: SparkSession, data_dir: str, mapping: str | None
) -> DataFrame:
    rows = repartition_small_table(read_table(spark, data_dir, "sheet_rows"))
    mapped_rows = sheets.map_columns(
        rows, inputs.column_mapping(spark, data_dir, mapping)
    )
    return sheets.deduplicate_by_position(sheets.parse_fields(mapped_rows))
