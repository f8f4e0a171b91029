"""Point-in-time customer features and renewal labels."""

from __future__ import annotations

import warnings
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from bookloom.functions.draws import SEED, uniform
from bookloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    money_sum,
    month_start,
    session_before,
)

HORIZON_DAYS = 180
RECENT_DAYS = 90

# Model features and their types, in feature vector order.
FEATURES = {
    "n_bookings": "bigint",
    "recency_days": "bigint",
    "tenure_days": "bigint",
    "total_spend": "double",
    "avg_spend": "double",
    "mean_gap_days": "double",
    "n_packages": "bigint",
    "addon_rate": "double",
    "last_package": "string",
    "single_booking": "boolean",
}


class IncompleteHorizonWarning(UserWarning):
    """The booking data ends before the horizon does, so some renewals may not have been observed yet."""


def with_addon_flag(bookings: DataFrame, booking_addons: DataFrame) -> DataFrame:
    """Add `has_addon`, true if the booking has any add-on row, regardless of quantity."""
    addon_flags = (
        booking_addons.select("booking_id")
        .distinct()
        .withColumn("has_addon", lit(True))
    )
    return bookings.join(addon_flags, "booking_id", "left").fillna({"has_addon": False})


def build_customer_histories(
    bookings: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row per customer with a session before `cutoff`, computed in a single aggregation.

    Features use only sessions before the cutoff, and include `addon_rate` if the bookings have `has_addon`.
    `label`, `renewal_date` and `renewal_revenue` use only the `horizon_days` starting on the cutoff.
    Spark prunes any columns that the caller doesn't select.
    """
    cutoff_sql = f"DATE '{cutoff}'"
    past_filter = f"FILTER (WHERE session_date < {cutoff_sql})"
    future_filter = f"FILTER (WHERE session_date >= {cutoff_sql})"
    aggregates = [
        f"count(*) {past_filter} AS n_bookings",
        f"bigint(datediff({cutoff_sql}, max(session_date) {past_filter})) AS recency_days",
        f"bigint(datediff({cutoff_sql}, min(session_date))) AS tenure_days",
        f"sum(total_price) {past_filter} AS exact_spend",
        f"bigint(size(collect_set(package_id) {past_filter})) AS n_packages",
        f"""max_by(package_id, struct(session_date, booking_id))
            FILTER (WHERE session_date < {cutoff_sql} AND package_id IS NOT NULL) AS last_package""",
        f"min(session_date) {future_filter} AS renewal_date",
        f"sum(total_price) {future_filter} AS renewal_revenue",
    ]
    if "has_addon" in bookings.columns:
        aggregates.append(f"avg(int(has_addon)) {past_filter} AS addon_rate")
    return (
        bookings.filter(session_before(cutoff + timedelta(days=horizon_days)))
        .groupBy("customer_id")
        .agg(*map(expr, aggregates))
        .filter("n_bookings > 0")
        .selectExpr(
            "*",
            "double(exact_spend) AS total_spend",
            "total_spend / n_bookings AS avg_spend",
            # The gaps between consecutive sessions sum to the time between the first and last session.
            "try_divide(tenure_days - recency_days, n_bookings - 1) AS mean_gap_days",
            "n_bookings = 1 AS single_booking",
            "bigint(renewal_date IS NOT NULL) AS label",
        )
    )


def build_labelled_features(
    flagged_bookings: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the training table, with nulls imputed, from bookings that have a `has_addon` column."""
    histories = build_customer_histories(flagged_bookings, cutoff, horizon_days).fillna(
        {"last_package": "unknown"}
    )
    imputed = histories.withColumn(
        "mean_gap_days", coalesce("mean_gap_days", "tenure_days")
    )
    return imputed.select("customer_id", *FEATURES, "label")


def build_current_features(flagged_bookings: DataFrame, today: date) -> DataFrame:
    """Build unlabelled features as of `today`, for inference."""
    return build_labelled_features(flagged_bookings, today, horizon_days=0).drop(
        "label"
    )


def with_split(
    customers: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split` (`train` or `test`) from a hash of the customer id, so assignments are stable across runs."""
    is_test = uniform("renewal", "customer_id", seed=seed) < test_fraction
    return customers.withColumn("split", when(is_test, "test").otherwise("train"))


def warn_if_horizon_incomplete(
    bookings: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> None:
    last_day = cutoff + timedelta(days=horizon_days - 1)
    if bookings.filter(~session_before(last_day)).isEmpty():
        message = f"The bookings end before {last_day}, the horizon's last day, so labels understate renewals."
        warnings.warn(message, IncompleteHorizonWarning, stacklevel=2)


def compute_rate_by_segment(
    histories: DataFrame, customers: DataFrame, packages: DataFrame
) -> DataFrame:
    """Compute renewal rate and revenue by customer segment and category of the last package booked."""
    per_package = (
        histories.join(customers, "customer_id", "left")
        .groupBy("segment", col("last_package").alias("package_id"))
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("renewed"),
            F.sum("renewal_revenue").alias("revenue"),
        )
    )
    with_category = per_package.join(packages, "package_id", "left").fillna(
        "unknown", ["segment", "category"]
    )
    return with_category.groupBy("segment", "category").agg(
        F.sum("n").alias("n_customers"),
        F.sum("renewed").alias("n_renewed"),
        (F.sum("renewed") / F.sum("n")).alias("renewal_rate"),
        money_sum("revenue").alias("renewal_revenue"),
    )


def build_monthly_snapshots(
    bookings: DataFrame,
    start_date: date,
    end_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build point-in-time features and labels at each month start from `start_date` to `end_date`.

    Features use only bookings recorded before the cutoff. Rather than being replicated per cutoff, each
    booking emits four events: it becomes known, leaves the recent window, enters the horizon and leaves it.
    Events are aggregated to at most one row per customer and cutoff, and their running sums give the
    customer's state, which is forward-filled until the next event.
    """
    start_date = month_start(start_date)
    n_cutoffs = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )

    def next_cutoff_index(date_sql: str) -> str:
        return f"greatest((year({date_sql}) - {start_date.year}) * 12 + month({date_sql}) - {start_date.month} + 1, 0)"

    events = bookings.selectExpr(
        "*",
        f"{next_cutoff_index('greatest(session_date, date(recorded_at))')} AS known",
        f"greatest({next_cutoff_index(f'session_date + {RECENT_DAYS}')}, known) AS stale",
        f"{next_cutoff_index(f'session_date - {horizon_days}')} AS enters",
        f"{next_cutoff_index('session_date')} AS leaves",
    ).selectExpr(
        "customer_id",
        """stack(4, known,   1,  0, session_date, total_price,
                    stale,  -1,  0, NULL, NULL,
                    enters,  0,  1, NULL, NULL,
                    leaves,  0, -1, NULL, NULL) AS (step, recent, ahead, session, price)""",
    )
    deltas = (
        events.filter(f"step < {n_cutoffs}")
        .groupBy("customer_id", "step")
        .agg(
            count("session").alias("n"),
            F.min("session").alias("first"),
            F.max("session").alias("last"),
            *(F.sum(name).alias(name) for name in ("recent", "ahead", "price")),
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("step")
    states = deltas.select(
        "customer_id",
        sequence(
            "step", lead("step", default=n_cutoffs).over(running_window) - 1
        ).alias("steps"),
        F.min("first").over(running_window).alias("first"),
        F.max("last").over(running_window).alias("last"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("n", "recent", "ahead", "price")
        ),
    )
    return (
        states.filter("n > 0")
        .withColumn("step", explode("steps"))
        .selectExpr(
            f"add_months(DATE '{start_date}', step) AS cutoff",
            "customer_id",
            "n AS n_bookings",
            f"recent AS n_last_{RECENT_DAYS}_days",
            "bigint(datediff(cutoff, last)) AS recency_days",
            "bigint(datediff(cutoff, first)) AS tenure_days",
            f"CAST(price AS {MONEY_TOTAL_TYPE}) AS total_spend",
            "bigint(ahead > 0) AS label",
        )
    )
