"""Staging of typed booking rows: validation, booking versioning and add-on parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
)

from bookloom.etl.sheets import POSITION_COLUMNS, deduplicate_by_position
from bookloom.functions import text
from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import materialize
from bookloom.sources.store import ReplacePartitions, Store

STAGING_TABLE = "staging_bookings"
REJECTED_TABLE = "rejected_rows"
FILE_KEY_COLUMNS = ["batch_id", "source_file"]

# Maps each error code to the condition that rejects a row. Errors are reported in this order.
VALIDATION_RULES = {
    "no_id": "booking_id IS NULL",
    "no_customer": "coalesce(full_name, email, phone) IS NULL",
    "bad_date": "session_date IS NULL",
    "bad_price": "total_price IS NULL OR total_price < 0",
}
IS_REJECTED = " OR ".join(VALIDATION_RULES.values())
IS_VALID = f"NOT ({IS_REJECTED})"

# Columns that a correction can update in a stored booking, besides its customer and add-ons.
BOOKING_VALUE_COLUMNS = ["package_id", "session_date", "total_price", "status"]

QUANTITY_SUFFIX_PATTERN = r" x([0-9]{1,9})\z"


def with_validation_errors(df: DataFrame) -> DataFrame:
    """Add an `errors` array listing the validation rules each row fails. It is empty for valid rows."""
    error_exprs = ", ".join(
        f"if({condition}, '{error}', NULL)"
        for error, condition in VALIDATION_RULES.items()
    )
    return df.withColumn("errors", expr(f"array_compact(array({error_exprs}))"))


def plan_batch_staging(df: DataFrame) -> ReplacePartitions:
    """Plan a write that stages rows with their validation errors, overwriting only their batch partitions."""
    return ReplacePartitions(STAGING_TABLE, with_validation_errors(df), "batch_id")


def plan_file_replacement(
    store: Store, files_df: DataFrame, tables: Mapping[str, DataFrame]
) -> list[ReplacePartitions]:
    """Plan batch partition overwrites that replace the given files' rows and preserve rows from other files."""
    batch_ids = [
        row.batch_id for row in files_df.select("batch_id").distinct().collect()
    ]

    def union_with_other_files(table: str, df: DataFrame) -> DataFrame:
        stored_df = store.read_or_empty(table, df.schema).filter(
            col("batch_id").isin(batch_ids)
        )
        return df.unionByName(
            stored_df.join(
                files_df.select(FILE_KEY_COLUMNS).distinct(),
                FILE_KEY_COLUMNS,
                "left_anti",
            )
        )

    return [
        ReplacePartitions(
            table, union_with_other_files(table, df), "batch_id", also_clear=batch_ids
        )
        for table, df in tables.items()
    ]


def compute_batch_counts(staged_df: DataFrame) -> DataFrame:
    """Count the files, rows, valid rows and rows with each error for every staged batch."""
    return staged_df.groupBy("batch_id").agg(
        count_distinct("source_file").alias("n_files"),
        count("*").alias("n_rows"),
        count_if(size("errors") == 0).alias("n_valid"),
        *(
            count_if(array_contains("errors", error)).alias(f"n_{error}")
            for error in VALIDATION_RULES
        ),
    )


def get_latest_versions(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    per: Sequence[str] = ("booking_id",),
) -> DataFrame:
    """Return `columns` (default: all) of the latest valid row for each `per` key, ordered by position.

    This uses an aggregation, so each task shuffles one candidate per key however often a booking was resent.
    Duplicate rows do not affect which version is selected; deduplicate first only if you need an accurate
    `n_superseded`, the count of the other valid rows.
    """
    value_struct = struct(*(name for name in columns or df.columns if name not in per))
    versions_by_key = df.filter(IS_VALID).groupBy(*per)
    latest_df = versions_by_key.agg(
        max_by(value_struct, struct(*POSITION_COLUMNS)).alias("row"),
        expr("count(*) - 1 AS n_superseded"),
    )
    return latest_df.select(*per, "row.*", "n_superseded")


def explode_addons(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `addons_text` (e.g. `print 4x6 x2; frame`) into one row per key and add-on, summing quantities."""
    exploded_df = df.select(
        *keys, explode(split(lower("addons_text"), ";")).alias("piece")
    )
    addons_df = exploded_df.withColumn("piece", text.squeeze("piece")).filter(
        ~col("piece").isin(*text.NULL_PLACEHOLDERS)
    )
    quantity = coalesce(
        regexp_extract("piece", QUANTITY_SUFFIX_PATTERN, 1).try_cast("bigint"), lit(1)
    )
    addon_id = regexp_replace("piece", QUANTITY_SUFFIX_PATTERN, "").alias("addon_id")
    return addons_df.groupBy(*keys, addon_id).agg(F.sum(quantity).alias("quantity"))


def build_change_history(bookings_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of staged bookings, with version numbers and effective batch ranges.

    The stored booking, if any, is the first version. Consecutive rows with equal values count as one version.
    """
    valid_df = staged_df.filter(IS_VALID)
    incoming_df = deduplicate_by_position(
        valid_df.select(*POSITION_COLUMNS, "booking_id", *BOOKING_VALUE_COLUMNS)
    )
    stored_df = bookings_df.join(
        valid_df.select("booking_id").distinct(), "booking_id"
    ).select("booking_id", *BOOKING_VALUE_COLUMNS)
    # Stored bookings have null position columns, so they sort before every batch.
    entries_df = materialize(
        incoming_df.unionByName(stored_df, allowMissingColumns=True).select(
            "booking_id",
            *POSITION_COLUMNS,
            struct(*BOOKING_VALUE_COLUMNS).alias("entry"),
        )
    )
    lagged_df = with_window_columns(
        entries_df, ["booking_id"], POSITION_COLUMNS, previous={"before": "entry"}
    )
    changes_df = materialize(
        lagged_df.filter("entry IS DISTINCT FROM before").drop("before")
    )
    versions_df = with_window_columns(
        changes_df,
        ["booking_id"],
        POSITION_COLUMNS,
        number="version",
        following={"to_batch": "batch_id"},
    )
    return versions_df.selectExpr(
        "booking_id",
        "version",
        "entry.*",
        "batch_id AS from_batch",
        "to_batch",
        "to_batch IS NULL AS is_current",
    )
