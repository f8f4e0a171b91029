"""Cohort retention, time to rebook and customer activity spells.

Bookings are pre-aggregated by customer and period, so window partition size is bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    floor,
    map_from_entries,
    product,
    sequence,
    struct,
    unix_date,
)

from bookloom.functions.measures import money_or_zero, money_sum, month_of
from bookloom.operators.ordering import top_k

LAPSE_DAYS = 180


def compute_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute active customers and revenue by first-booking cohort and month, including months with no activity."""
    month_no = expr("year(session_date) * 12 + month(session_date) - 1")
    customer_months = bookings.groupBy("customer_id", month_no.alias("month_no")).agg(
        F.sum("total_price").alias("revenue")
    )
    monthly = (
        customer_months.withColumn(
            "cohort_no", F.min("month_no").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_no", "month_no")
        .agg(
            struct(
                count("*").alias("n_active"), F.sum("revenue").alias("revenue")
            ).alias("figures")
        )
    )
    cohorts = monthly.groupBy("cohort_no").agg(
        map_from_entries(collect_list(struct("month_no", "figures"))).alias("months")
    )
    cohort_months = (
        cohorts.withColumn("last_no", bookings.agg(F.max(month_no)).scalar())
        .withColumn("month_no", explode(sequence("cohort_no", "last_no")))
        .select(
            month_of(
                expr("make_date(cohort_no DIV 12, pmod(cohort_no, 12) + 1, 1)")
            ).alias("cohort"),
            expr("CAST(month_no - cohort_no AS bigint) AS months_since"),
            expr("months[cohort_no].n_active AS cohort_size"),
            expr("coalesce(months[month_no].n_active, 0) AS n_active"),
            expr("n_active / cohort_size AS retention"),
            money_or_zero(expr("months[month_no].revenue")).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("months_since")
    return cohort_months.withColumn(
        "cumulative_revenue", money_or_zero(F.sum("revenue").over(cumulative_window))
    )


def estimate_time_to_rebook(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per segment: the share not yet rebooked, by days since the first visit.

    Customers with only one visit are right-censored at the latest session date in the data.
    """
    visits = top_k(
        bookings.select("customer_id", "session_date").distinct(),
        ["customer_id"],
        ["session_date"],
        2,
    )
    durations = (
        visits.groupBy("customer_id")
        .agg(
            F.min("session_date").alias("first"), F.max("session_date").alias("second")
        )
        .join(customers, "customer_id", "left")
        .withColumn("last_day", bookings.agg(F.max("session_date")).scalar())
        .selectExpr(
            "coalesce(segment, 'unknown') AS segment",
            "second > first AS rebooked",
            "CAST(datediff(if(rebooked, second, last_day), first) AS bigint) AS days",
        )
    )
    event_table = durations.groupBy("segment", "days").agg(
        count("*").alias("n"), count_if("rebooked").alias("n_rebooked")
    )
    segment_window = Window.partitionBy("segment")
    at_risk = event_table.withColumn(
        "n_at_risk", F.sum("n").over(segment_window.orderBy(desc("days")))
    )
    survival = product(1 - col("n_rebooked") / col("n_at_risk")).over(
        segment_window.orderBy("days")
    )
    return at_risk.filter("n_rebooked > 0").select(
        "segment", "days", "n_at_risk", "n_rebooked", survival.alias("survival")
    )


def build_partial_spells(
    bookings: DataFrame, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Aggregate each customer's bookings into fixed buckets of `lapse_days` days.

    A bucket is too short to contain a lapse, so each one belongs to a single spell.
    """
    bucket = floor(unix_date("session_date") / lapse_days).alias("block")
    partial_spells = bookings.groupBy("customer_id", bucket).agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        count("*").alias("n_bookings"),
        money_sum("total_price").alias("spend"),
    )
    return partial_spells.drop("block")


def merge_spells(partial_spells: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Merge each customer's full or partial spells that overlap or are fewer than `lapse_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    previous_end_date = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spells = (
        partial_spells.withColumn(
            "after_lapse", datediff("first_date", previous_end_date) >= lapse_days
        )
        .withColumn("spell_no", count_if("after_lapse").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_bookings").alias("n_bookings"),
            money_sum("spend").alias("spend"),
        )
    )
    return spells.drop("spell_no")


def with_lapsed_flag(spells: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Flag spells that ended at least `lapse_days` before the latest session across all customers."""
    return spells.withColumn(
        "lapsed",
        datediff(spells.agg(F.max("last_date")).scalar(), "last_date") >= lapse_days,
    )
