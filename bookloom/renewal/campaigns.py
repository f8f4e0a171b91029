"""Backtesting of the renewal model and prioritized win-back campaign lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, expr, lit, when

from bookloom.functions.measures import month_start
from bookloom.operators.joins import union_all
from bookloom.operators.ordering import with_window_columns
from bookloom.renewal.features import build_labelled_features
from bookloom.renewal.metrics import compute_model_and_recency_auc
from bookloom.renewal.model import fit_renewal_model
from bookloom.runtime import run_concurrently, materialize

# Six calendar months cover the horizon, so training labels are final before the evaluation cutoff.
MONTHS_BETWEEN_CUTOFFS = 6


def backtest(flagged_bookings: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Evaluate, at each cutoff (a month start), a model trained on the data as of six months earlier."""
    spark = flagged_bookings.sparkSession
    bookings = materialize(
        flagged_bookings.select(
            "booking_id",
            "customer_id",
            "package_id",
            "session_date",
            "total_price",
            "has_addon",
        )
    )
    train_cutoffs = {
        cutoff: month_start(cutoff, -MONTHS_BETWEEN_CUTOFFS) for cutoff in cutoffs
    }
    all_cutoffs = sorted({*cutoffs, *train_cutoffs.values()})
    features_by_cutoff = dict(
        zip(
            all_cutoffs,
            run_concurrently(
                spark,
                *(
                    partial(materialize, build_labelled_features(bookings, day))
                    for day in all_cutoffs
                ),
            ),
        )
    )

    def evaluate_cutoff(cutoff: date) -> DataFrame:
        scored = fit_renewal_model(features_by_cutoff[train_cutoffs[cutoff]]).predict(
            features_by_cutoff[cutoff]
        )
        return compute_model_and_recency_auc(scored).select(
            lit(cutoff).alias("cutoff"),
            expr("n_positive + n_negative AS n_customers"),
            col("n_positive").alias("n_renewed"),
            "recency_auc",
            "auc",
            scored.agg(avg("probability")).scalar().alias("mean_probability"),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(evaluate_cutoff, cutoff) for cutoff in cutoffs)
        )
    )


def build_winback_list(
    scored: DataFrame, top_recommendations: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Rank scored customers by expected lost booking value and assign each a package to offer.

    `top_recommendations` holds the top-ranked package per `user_id`. Customers who never booked a package
    are offered the most booked one.
    """
    package_counts = (
        bookings.filter("package_id IS NOT NULL").groupBy("package_id").count()
    )
    most_booked = (
        package_counts.orderBy(desc("count"), "package_id")
        .limit(1)
        .select("package_id")
    )
    offers = materialize(
        scored.join(
            top_recommendations.selectExpr("user_id AS customer_id", "item_id"),
            "customer_id",
            "left",
        ).select(
            "customer_id",
            "avg_spend",
            "probability",
            expr("(1 - probability) * avg_spend AS value_at_risk"),
            when(col("n_packages") == 0, most_booked.scalar())
            .otherwise(col("item_id"))
            .alias("offer_package"),
        )
    )
    ranked = with_window_columns(
        offers.withColumn("order", -col("value_at_risk")),
        [],
        ["order", "customer_id"],
        number="priority",
    )
    return ranked.select(
        "customer_id",
        "avg_spend",
        "probability",
        "value_at_risk",
        "priority",
        "offer_package",
    )
