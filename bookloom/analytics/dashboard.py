"""Metrics for the dashboard and the package list."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    datediff,
    expr,
    lead,
    least,
    lit,
    lower,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from bookloom.functions import text
from bookloom.functions.measures import money_or_zero, money_sum, month_of
from bookloom.operators.joins import Dimension, union_all

REVENUE_WINDOW_DAYS = 7
ACTIVE_WINDOW_DAYS = 30
YOY_OFFSET_DAYS = 364


def has_status(statuses: Sequence[str]) -> Column:
    """Return whether a booking's status is in `statuses`, ignoring case and surrounding whitespace. False if null."""
    normalized = [status.strip().lower() for status in statuses if status.strip()]
    return coalesce(lower(text.strip("status")).isin(normalized), lit(False))


def filter_bookings(
    bookings: DataFrame,
    start_date: date | None,
    end_date: date | None,
    excluded_statuses: Sequence[str],
) -> DataFrame:
    """Filter bookings by optional, inclusive session date bounds and drop those in `excluded_statuses`."""
    if start_date:
        bookings = bookings.filter(col("session_date") >= start_date)
    if end_date:
        bookings = bookings.filter(col("session_date") <= end_date)
    return bookings.filter(~has_status(excluded_statuses))


def compute_period_sales(
    bookings: DataFrame,
    packages: DataFrame,
    start_date: date,
    end_date: date,
    lost_statuses: Sequence[str],
) -> DataFrame:
    """Aggregate sold and lost bookings by package, by category and overall, with year-over-year growth.

    The date range is inclusive. Bookings are scanned once and pre-aggregated by customer and package before
    being rolled up to each level.
    """
    in_period = col("session_date").between(start_date, end_date)
    in_prior_period = col("session_date").between(
        add_months(lit(start_date), -12), add_months(lit(end_date), -12)
    )
    is_lost = has_status(lost_statuses)
    conditions = {
        "revenue": in_period & ~is_lost,
        "lost_revenue": in_period & is_lost,
        "revenue_before": in_prior_period & ~is_lost,
    }
    purchases = (
        bookings.filter(in_period | in_prior_period)
        .groupBy("package_id", "customer_id")
        .agg(
            count_if(conditions["revenue"]).alias("n_sold"),
            count_if(conditions["lost_revenue"]).alias("n_lost"),
            *(
                F.sum(when(condition, col("total_price"))).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    categories = Dimension(packages.select("package_id", "category"), packages.count())
    purchases = categories.join_to(
        purchases, "package_id", "customer_id", "left"
    ).fillna({"category": "unknown"})

    def aggregate_level(name: str, *keys: str) -> DataFrame:
        totals = purchases.groupBy(*keys).agg(
            zeroifnull(F.sum("n_sold")).alias("n_sold"),
            count_distinct(when(col("n_sold") > 0, col("customer_id"))).alias(
                "n_customers"
            ),
            money_sum("revenue").alias("revenue"),
            zeroifnull(F.sum("n_lost")).alias("n_lost"),
            money_sum("lost_revenue").alias("lost_revenue"),
            money_sum("revenue_before").alias("revenue_before"),
        )
        return totals.select(lit(name).alias("level"), "*")

    levels = union_all(
        [
            aggregate_level("package", "category", "package_id"),
            aggregate_level("category", "category"),
            aggregate_level("all"),
        ]
    )
    return levels.withColumn(
        "growth",
        expr("try_divide(double(revenue - revenue_before), double(revenue_before))"),
    )


def build_package_overview(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return bookings, distinct customers and revenue for every catalog package, including unsold ones."""
    totals = bookings.groupBy("package_id").agg(
        count("*").alias("n_bookings"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("total_price").alias("revenue"),
    )
    overview = packages.join(totals, "package_id", "left").fillna(
        0, ["n_bookings", "n_customers"]
    )
    return overview.withColumn("revenue", money_or_zero("revenue"))


def compute_kpis(bookings: DataFrame) -> DataFrame:
    """Compute bookings, exact distinct customers, revenue and mean booking value by month, by year and overall."""
    customer_months = bookings.groupBy(
        "customer_id", trunc("session_date", "month").alias("start")
    ).agg(count("*").alias("n_bookings"), F.sum("total_price").alias("revenue"))

    def aggregate_level(name: str, period: Column | None) -> DataFrame:
        totals = (
            customer_months.groupBy()
            if period is None
            else customer_months.groupBy(period.alias("period"))
        ).agg(
            coalesce(F.sum("n_bookings"), lit(0)).alias("n_bookings"),
            count_distinct("customer_id").alias("n_customers"),
            money_sum("revenue").alias("revenue"),
        )
        return totals.selectExpr(
            f"'{name}' AS level",
            "'all' AS period" if period is None else "period",
            "n_bookings",
            "n_customers",
            "revenue",
            "try_divide(CAST(revenue AS double), n_bookings) AS mean_value",
        )

    periods = {
        "month": month_of("start"),
        "year": date_format("start", "yyyy"),
        "all": None,
    }
    return union_all(aggregate_level(name, period) for name, period in periods.items())


def compute_daily_trends(bookings: DataFrame) -> DataFrame:
    """Compute sales, trailing revenue, trailing active customers and prior-year revenue for every calendar day.

    A customer is active from each visit until their next one, for at most 30 days. A customer's spans don't
    overlap, so counting spans gives exact distinct customers from a table that scales with the number of days.
    """
    visits = bookings.groupBy("customer_id", "session_date").agg(
        count("*").alias("n_bookings"), F.sum("total_price").alias("revenue")
    )
    next_visit = lead("session_date").over(
        Window.partitionBy("customer_id").orderBy("session_date")
    )
    spans = (
        visits.withColumn(
            "span", least(datediff(next_visit, "session_date"), lit(ACTIVE_WINDOW_DAYS))
        )
        .groupBy("session_date", "span")
        .agg(
            count("*").alias("n_customers"),
            F.sum("n_bookings").alias("n_bookings"),
            F.sum("revenue").alias("revenue"),
        )
    )
    exploded = spans.withColumn(
        "age",
        expr(
            f"explode(sequence(0, {ACTIVE_WINDOW_DAYS - 1}) || array({YOY_OFFSET_DAYS}))"
        ),
    )
    daily = exploded.groupBy(date_add("session_date", "age").alias("day")).agg(
        expr("sum(n_bookings) FILTER (WHERE age = 0) AS n_bookings"),
        expr("sum(revenue) FILTER (WHERE age = 0) AS revenue"),
        expr(f"sum(revenue) FILTER (WHERE age < {REVENUE_WINDOW_DAYS}) AS revenue_7d"),
        expr("sum(n_customers) FILTER (WHERE age < span) AS customers_30d"),
        expr(f"sum(revenue) FILTER (WHERE age = {YOY_OFFSET_DAYS}) AS last_year"),
    )
    calendar = bookings.selectExpr(
        "posexplode(sequence(min(session_date), max(session_date))) AS (day_no, day)"
    )
    return calendar.join(daily, "day", "left").select(
        "day",
        coalesce("n_bookings", lit(0)).alias("n_bookings"),
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("revenue_7d").alias("revenue_7d"),
        coalesce("customers_30d", lit(0)).alias("customers_30d"),
        when(col("day_no") >= YOY_OFFSET_DAYS, money_or_zero("last_year")).alias(
            "revenue_last_year"
        ),
    )


def build_addon_overview(
    addons: DataFrame, booking_addons: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return bookings, distinct customers, units and revenue for every catalog add-on, including unsold ones.

    A sale without an amount is valued at the list price. `attach_rate` is the share of all bookings that
    include the add-on.
    """
    sales = booking_addons.groupBy("booking_id", "addon_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
        expr("sum(quantity) FILTER (WHERE amount IS NULL) AS unvalued"),
    )
    totals = (
        bookings.join(sales, "booking_id")
        .groupBy("addon_id")
        .agg(
            count("*").alias("n_bookings"),
            count_distinct("customer_id").alias("n_customers"),
            *(F.sum(name).alias(name) for name in ("quantity", "amount", "unvalued")),
        )
    )
    return addons.join(totals, "addon_id", "left").select(
        "addon_id",
        "price",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_bookings", "n_customers", "quantity")
        ),
        money_or_zero(
            money_or_zero("amount") + money_or_zero(col("unvalued") * col("price"))
        ).alias("revenue"),
        try_divide(zeroifnull("n_bookings"), bookings.agg(count("*")).scalar()).alias(
            "attach_rate"
        ),
    )
