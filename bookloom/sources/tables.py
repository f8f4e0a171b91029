"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookloom.sources.store import Store

SCHEMAS = {
    "bookings": (
        "booking_id bigint, customer_id bigint, package_id string, session_date date, "
        "total_price decimal(18,2), status string, recorded_at timestamp_ntz, notes string"
    ),
    "booking_addons": "booking_id bigint, addon_id string, quantity bigint, amount decimal(18,2)",
    "customers": "customer_id bigint, full_name string, email string, phone string, segment string",
    "packages": "package_id string, category string, price decimal(18,2)",
    "addons": "addon_id string, price decimal(18,2)",
    "workbooks": "source_file string, batch_id bigint, received_at timestamp_ntz, file_bytes binary",
    "sheet_rows": (
        "batch_id bigint, source_file string, sheet string, row_no bigint, received_at timestamp_ntz, "
        "cells array<struct<heading: string, cell_text: string>>"
    ),
    "staging_bookings": (
        "batch_id bigint, source_file string, sheet string, row_no bigint, received_at timestamp_ntz, "
        "booking_id bigint, full_name string, email string, phone string, session_date date, "
        "package_id string, addons_text string, total_price decimal(18,2), status string"
    ),
    "column_aliases": "heading string, field_name string, priority bigint",
    "extract_lines": "source_file string, line_no bigint, line_text string",
    "account_reviews": (
        "review_id bigint, customer_id bigint, other_id bigint, decision string, reviewed_at timestamp_ntz"
    ),
    "market_packages": "package_id string, category string, bias double, factors array<double>",
    "market_customers": "customer_id bigint, bias double, factors array<double>",
    "market_bookings": "booking_id bigint, customer_id bigint, package_id string, session_date date",
}


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each input table from the store at `data_dir`, falling back to `<data_dir>/<name>.parquet`.

    Tables from a store are all read at the same version, even while a load is running.
    """
    store = Store(spark, data_dir)

    def read(name: str) -> DataFrame:
        if name in store:
            return store.read(name).select(StructType.fromDDL(SCHEMAS[name]).names)
        return spark.read.schema(SCHEMAS[name]).parquet(f"{store.root}/{name}.parquet")

    return [read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]
