"""Merge duplicate customer accounts based on staff reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from bookloom.etl.changes import months_in, note_changed_months
from bookloom.etl.customers import MERGED_COLUMNS, MERGED_TABLE
from bookloom.functions.measures import money_sum
from bookloom.operators.components import connected_components
from bookloom.operators.joins import Dimension, salted_join, union_all
from bookloom.runtime import materialize
from bookloom.sources.store import Replace, Store, Upsert

IGNORED_REVIEWS_TABLE = "ignored_reviews"
OVERRULED_REVIEWS_TABLE = "overruled_reviews"


def apply_reviews(store: Store, reviews_df: DataFrame) -> None:
    """Merge each connected component of accounts into the account with the smallest id.

    Two accounts are linked if their latest review decision is `merge`. Customers, bookings, merged accounts,
    and ignored and overruled reviews are committed atomically, and only reassigned bookings are written.
    Previously merged accounts resolve to their canonical account, so reapplying the same reviews is idempotent.
    """
    customers_df = store.read("customers")
    merged_df = store.read_or_empty(MERGED_TABLE, MERGED_COLUMNS)
    reviews_df = materialize(
        _with_ignore_reason(
            reviews_df,
            customers_df.select("customer_id").union(merged_df.select("customer_id")),
        )
    )
    reviews_by_pair = reviews_df.filter("problem IS NULL").groupBy(
        least("customer_id", "other_id").alias("customer_id"),
        greatest("customer_id", "other_id").alias("other_id"),
    )
    latest_review = F.max(struct("reviewed_at", "review_id", "decision")).alias(
        "latest"
    )
    decisions_df = materialize(
        reviews_by_pair.agg(latest_review).select("customer_id", "other_id", "latest.*")
    )

    edges_df = decisions_df.filter("decision = 'merge'").select(
        "customer_id", "other_id"
    )
    edges_df = edges_df.union(merged_df.select("customer_id", "kept_id"))
    canonical_ids = Dimension.of(
        connected_components(edges_df, "customer_id", "other_id").toDF(
            "customer_id", "kept_id"
        )
    )
    duplicates_df = canonical_ids.join_to(
        customers_df.unionByName(merged_df.drop("kept_id")),
        "customer_id",
        spread_by="full_name",
    )
    reassigned_df = materialize(
        canonical_ids.join_to(
            store.read("bookings"), "customer_id", spread_by="booking_id"
        )
    )
    store.publish(
        Upsert(
            "customers", customers_df.limit(0), "customer_id", keys=canonical_ids.rows
        ),
        Upsert(
            "bookings",
            reassigned_df.withColumn("customer_id", col("kept_id")),
            "booking_id",
        ),
        Replace(MERGED_TABLE, duplicates_df),
        Replace(IGNORED_REVIEWS_TABLE, reviews_df.filter("problem IS NOT NULL")),
        Replace(
            OVERRULED_REVIEWS_TABLE,
            _filter_same_group_pairs(
                decisions_df.filter("decision = 'separate'"), canonical_ids
            ),
        ),
        notes=note_changed_months(store, months_in(reassigned_df, "session_date")),
    )


def build_merge_report(
    store: Store, customers_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Report the canonical id and current stored totals for each customer id in the pre-merge tables."""
    combined_df = union_all(
        [
            customers_df.selectExpr("customer_id", "0 AS n_given"),
            bookings_df.selectExpr("customer_id", "1 AS n_given"),
            store.read(MERGED_TABLE).select("customer_id", "kept_id"),
            store.read("customers").selectExpr("customer_id", "true AS listed"),
            store.read("bookings").select("customer_id", "total_price"),
        ]
    )
    accounts_df = combined_df.groupBy("customer_id").agg(
        expr("coalesce(max(kept_id), customer_id) AS kept_id"),
        expr("sum(n_given) * count(kept_id) AS n_moved"),
        expr("count(listed) > 0 AS is_listed"),
        expr("count(total_price) AS n_bookings"),
        money_sum("total_price").alias("spend"),
    )
    return accounts_df.filter("n_moved IS NOT NULL")


def _with_ignore_reason(reviews_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add a `problem` column with the reason to ignore each review, or null if the review is valid."""
    flagged_df = reviews_df
    for id_column in ("customer_id", "other_id"):
        known_ids_df = accounts_df.select(
            col("customer_id").alias(id_column), lit(True).alias(f"has_{id_column}")
        )
        flagged_df = salted_join(
            flagged_df, known_ids_df, [id_column], spread_by=["review_id"], how="left"
        )
    reason_expr = """CASE WHEN customer_id = other_id THEN 'same_account'
                      WHEN has_customer_id IS NULL OR has_other_id IS NULL THEN 'unknown_account' END AS problem"""
    return flagged_df.selectExpr(*reviews_df.columns, reason_expr)


def _filter_same_group_pairs(
    pairs_df: DataFrame, canonical_ids: Dimension
) -> DataFrame:
    left_df = canonical_ids.join_to(
        pairs_df, "customer_id", spread_by="other_id", how="left"
    )
    other_canonical_ids = canonical_ids.select(
        "customer_id AS other_id", "kept_id AS other_kept_id"
    )
    joined_df = other_canonical_ids.join_to(
        left_df, "other_id", spread_by="customer_id"
    )
    return joined_df.filter("coalesce(kept_id, customer_id) = other_kept_id").select(
        pairs_df.columns
    )
