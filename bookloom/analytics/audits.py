"""Data quality checks that file storage can't enforce: referential integrity, reconciliation and completeness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
)

from bookloom.functions.measures import MONEY_TOTAL_TYPE, money_sum
from bookloom.operators.joins import salted_join
from bookloom.runtime import materialize

# Each rule is a SQL expression for the number of failing rows. A booking counts as one row; a deduplicated
# add-on sale represents `n_copies` identical rows.
BOOKING_VALIDATION_RULES = {
    "unknown_customer": "if(customer_found IS NULL, 1, 0)",
    "unknown_package": "if(package_id IS NOT NULL AND package_found IS NULL, 1, 0)",
    "negative_price": "if(total_price < 0, 1, 0)",
}
ADDON_SALE_VALIDATION_RULES = {
    "unknown_booking": "if(booking_found IS NULL, n_copies, 0)",
    "unknown_addon": "if(addon_found IS NULL, n_copies, 0)",
    "bad_quantity": "if(quantity < 1, n_copies, 0)",
    "repeated_addon": "n_copies - if(struct(quantity, amount) = first_sale, 1, 0)",
}


def offending_bookings(
    bookings: DataFrame, customers: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return one row per booking and violated `rule`."""
    joined = salted_join(
        bookings,
        _build_existence_lookup(customers, "customer"),
        ["customer_id"],
        spread_by=["booking_id"],
        how="left",
    )
    return _unpivot_violations(
        joined.join(_build_existence_lookup(packages, "package"), "package_id", "left"),
        bookings.columns,
        BOOKING_VALIDATION_RULES,
    )


def offending_sales(
    booking_addons: DataFrame, bookings: DataFrame, addons: DataFrame
) -> DataFrame:
    """Return one row per distinct add-on sale and violated `rule`, with the number of failing source rows."""
    join_keys = ["booking_id", "addon_id"]
    distinct_sales = materialize(
        booking_addons.groupBy(*booking_addons.columns).agg(
            count("*").alias("n_copies")
        )
    )
    key_lookup = (
        distinct_sales.groupBy(*join_keys)
        .agg(F.min(struct("quantity", "amount")).alias("first_sale"))
        .join(_build_existence_lookup(bookings, "booking"), "booking_id", "left")
        .join(_build_existence_lookup(addons, "addon"), "addon_id", "left")
    )
    joined = salted_join(
        distinct_sales, key_lookup, join_keys, spread_by=["quantity", "amount"]
    )
    return _unpivot_violations(
        joined, booking_addons.columns, ADDON_SALE_VALIDATION_RULES
    )


def summarize_violations(
    df: DataFrame, violations: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return one summary row per validation rule, including rules with no violations."""
    totals_sql = ", ".join(
        f"'{rule}', coalesce(sum(n_failed) FILTER (WHERE rule = '{rule}'), 0)"
        for rule in rules
    )
    return violations.selectExpr(
        f"explode(map({totals_sql})) AS (rule, n_failed)"
    ).select(
        "rule",
        df.agg(count("*")).scalar().alias("n_rows"),
        "n_failed",
        (col("n_failed") == 0).alias("passed"),
    )


def reconcile_totals(
    bookings: DataFrame,
    booking_addons: DataFrame,
    packages: DataFrame,
    addons: DataFrame,
) -> DataFrame:
    """Return bookings whose total is `over` or `under` the list price plus add-ons, or that are `unpriced`.

    An add-on without an amount is valued at its list price.
    """
    addon_values = booking_addons.join(addons, "addon_id", "left").selectExpr(
        "booking_id",
        f"CAST(coalesce(amount, quantity * price) AS {MONEY_TOTAL_TYPE}) AS value",
    )
    addon_totals = addon_values.groupBy("booking_id").agg(
        money_sum("value").alias("extras"),
        bool_or(col("value").isNull()).alias("unvalued"),
    )
    return (
        bookings.join(packages, "package_id", "left")
        .join(addon_totals, "booking_id", "left")
        .selectExpr(
            "booking_id",
            "total_price",
            f"CAST(if(unvalued, NULL, price + coalesce(extras, 0)) AS {MONEY_TOTAL_TYPE}) AS expected_price",
            f"CAST(total_price - expected_price AS {MONEY_TOTAL_TYPE}) AS difference",
            "CASE WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under' ELSE 'unpriced' END AS verdict",
        )
        .filter("difference IS DISTINCT FROM 0")
    )


def compute_monthly_control_totals(bookings_by_month: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a copy of the bookings against its source."""
    return bookings_by_month.groupBy("month").agg(
        count("*").alias("n_bookings"),
        count_distinct("customer_id").alias("n_customers"),
        count_if(col("package_id").isNull()).alias("n_without_package"),
        money_sum("total_price").alias("revenue"),
        F.min("booking_id").alias("min_booking_id"),
        F.max("booking_id").alias("max_booking_id"),
        F.sum(coalesce(length("notes"), lit(0))).alias("note_chars"),
    )


def _build_existence_lookup(df: DataFrame, entity: str) -> DataFrame:
    return df.selectExpr(f"{entity}_id", f"true AS {entity}_found")


def _unpivot_violations(
    df: DataFrame, columns: list[str], rules: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', CAST({count_sql} AS bigint)" for rule, count_sql in rules.items()
    )
    return df.selectExpr(
        *columns, f"stack({len(rules)}, {stack_args}) AS (rule, n_failed)"
    ).filter("n_failed > 0")
