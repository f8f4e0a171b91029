"""Monthly popularity: the four aggregate tables used by the recommender, and rankings derived from them.

Bookings of every status are included. Window functions run over aggregated rows, so partition size is bounded
by the catalog size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    zeroifnull,
)

from bookloom.etl.changes import months_in
from bookloom.functions.measures import (
    money_sum,
    month_of,
    session_in_month,
    session_in_months,
)
from bookloom.operators.joins import build_key_range_filter, upsert_by_key
from bookloom.operators.ordering import top_k
from bookloom.runtime import materialize
from bookloom.sources.store import Replace, ReplacePartitions

PACKAGE_POPULARITY_TABLE = "month_package_popularity"
ADDON_POPULARITY_TABLE = "month_addon_popularity"
COOCCURRENCE_TABLE = "month_package_addon_cooccurrence"
USER_SUMMARY_TABLE = "user_monthly_summary"


def with_month(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("month", month_of("session_date"))


def build_addon_baskets(booking_addons: DataFrame) -> DataFrame:
    """Collect each booking's distinct `addons`. Basket size is bounded by the catalog, even with duplicate sales."""
    return booking_addons.groupBy("booking_id").agg(
        collect_set("addon_id").alias("addons")
    )


def compute_package_popularity(bookings: DataFrame) -> DataFrame:
    """Count bookings per month and package, with their `share` of the month's bookings that have a package."""
    return _compute_package_shares(with_month(bookings))


def with_addon_sales(bookings: DataFrame, booking_addons: DataFrame) -> DataFrame:
    """Return each booking with its `month` and `sales`, an array of distinct add-ons and quantities (null if none)."""
    totals = booking_addons.groupBy("booking_id", "addon_id").agg(
        F.sum("quantity").alias("quantity")
    )
    sales = totals.groupBy("booking_id").agg(
        collect_list(struct("addon_id", "quantity")).alias("sales")
    )
    bookings_with_sales = with_month(bookings).join(sales, "booking_id", "left")
    return bookings_with_sales.select(
        "month", "customer_id", "package_id", "total_price", "sales"
    )


def compute_addon_popularity(
    bookings: DataFrame, booking_addons: DataFrame
) -> DataFrame:
    """Count distinct bookings and units per month and add-on."""
    sales = booking_addons.groupBy("booking_id", "addon_id").agg(
        F.sum("quantity").alias("quantity")
    )
    return _aggregate_addon_totals(with_month(bookings).join(sales, "booking_id"))


def compute_cooccurrence(bookings: DataFrame, booking_addons: DataFrame) -> DataFrame:
    """Count bookings per month, package and add-on, with the `attach_rate` among the package's bookings that month."""
    return _compute_attach_rates(
        with_month(bookings).join(
            build_addon_baskets(booking_addons), "booking_id", "left"
        )
    )


def compute_user_summary(bookings: DataFrame, booking_addons: DataFrame) -> DataFrame:
    """Aggregate bookings, distinct packages, add-on units and spend per customer and month."""
    units = booking_addons.groupBy("booking_id").agg(F.sum("quantity").alias("units"))
    return _aggregate_customer_totals(
        with_month(bookings).join(units, "booking_id", "left")
    )


def build_monthly_tables(bookings_with_sales: DataFrame) -> dict[str, DataFrame]:
    """Build the four monthly tables, keyed by name, from stored or materialized bookings with `month` and `sales`."""
    units = aggregate(
        "sales.quantity",
        lit(0).cast("bigint"),
        lambda total, quantity: total + quantity,
    )
    return {
        PACKAGE_POPULARITY_TABLE: _compute_package_shares(bookings_with_sales),
        ADDON_POPULARITY_TABLE: _aggregate_addon_totals(
            bookings_with_sales.select("month", inline("sales"))
        ),
        COOCCURRENCE_TABLE: _compute_attach_rates(
            bookings_with_sales.withColumn("addons", col("sales.addon_id"))
        ),
        USER_SUMMARY_TABLE: _aggregate_customer_totals(
            bookings_with_sales.withColumn("units", units)
        ),
    }


def _compute_package_shares(bookings_with_month: DataFrame) -> DataFrame:
    counts = (
        bookings_with_month.filter("package_id IS NOT NULL")
        .groupBy("month", "package_id")
        .agg(count("*").alias("n_bookings"))
    )
    return counts.withColumn(
        "share",
        col("n_bookings") / F.sum("n_bookings").over(Window.partitionBy("month")),
    )


def _aggregate_addon_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("month", "addon_id").agg(
        count("*").alias("n_bookings"), F.sum("quantity").alias("quantity")
    )


def _compute_attach_rates(baskets: DataFrame) -> DataFrame:
    baskets = baskets.filter("package_id IS NOT NULL")
    # Append a null sentinel add-on to each booking, so the same aggregation also counts the denominator.
    pairs = baskets.selectExpr(
        "month",
        "package_id",
        "explode(array_append(coalesce(addons, array()), NULL)) addon_id",
    )
    counts = pairs.groupBy("month", "package_id", "addon_id").agg(
        count("*").alias("n_bookings")
    )
    package_total = F.max("n_bookings").over(Window.partitionBy("month", "package_id"))
    return counts.withColumn("attach_rate", col("n_bookings") / package_total).filter(
        "addon_id IS NOT NULL"
    )


def _aggregate_customer_totals(bookings_with_units: DataFrame) -> DataFrame:
    return bookings_with_units.groupBy("customer_id", "month").agg(
        count("*").alias("n_bookings"),
        # collect_set avoids the second shuffle of a distinct count, and its size is bounded by the catalog.
        size(collect_set("package_id")).cast("bigint").alias("n_packages"),
        F.sum(coalesce("units", lit(0))).alias("addon_quantity"),
        money_sum("total_price").alias("spend"),
    )


def filter_to_month(
    bookings: DataFrame, booking_addons: DataFrame, month: str
) -> tuple[DataFrame, DataFrame]:
    """Filter bookings and their add-on rows to one month, to avoid aggregating other months' sales."""
    month_bookings = bookings.filter(session_in_month(month))
    return month_bookings, materialize(
        booking_addons.join(month_bookings, "booking_id", "left_semi")
    )


def plan_monthly_table_writes(tables: Mapping[str, DataFrame]) -> list[Replace]:
    """Plan table overwrites partitioned by month, so each month can be read and refreshed independently."""
    return [Replace(name, df, partition_by="month") for name, df in tables.items()]


def plan_package_popularity_refresh(
    bookings: DataFrame, changed_bookings: DataFrame, stale_months: Sequence[str]
) -> ReplacePartitions:
    """Plan a partition overwrite for `stale_months` and for the old and new months of `changed_bookings`.

    `bookings` is the table before the upsert, and `changed_bookings` should be materialized. Only the affected
    months are read, and a partition left without bookings is dropped.
    """
    columns = ["booking_id", "package_id", "session_date"]
    existing = bookings.select(columns)
    incoming = changed_bookings.select(columns)
    replaced = existing.filter(build_key_range_filter(incoming, "booking_id")).join(
        incoming, "booking_id", "left_semi"
    )
    months = sorted(
        {*stale_months, *months_in(incoming.union(replaced), "session_date")}
    )
    upserted = upsert_by_key(
        existing.filter(session_in_months(months)), incoming, "booking_id"
    )
    return ReplacePartitions(
        PACKAGE_POPULARITY_TABLE,
        compute_package_popularity(upserted),
        "month",
        also_clear=months,
    )


def get_top_packages(popularity: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most booked packages of each month."""
    ranked = top_k(popularity, ["month"], [desc("n_bookings"), "package_id"], k)
    return ranked.select("month", "rank", "package_id", "n_bookings")


def get_top_addons(cooccurrence: DataFrame, k: int = 2) -> DataFrame:
    """Return the `k` add-ons most often booked with each package in each month, from the co-occurrence table."""
    ranked = top_k(
        cooccurrence, ["month", "package_id"], [desc("n_bookings"), "addon_id"], k
    )
    return ranked.select("month", "package_id", "rank", "addon_id", "n_bookings")


def compute_seasonality(bookings: DataFrame) -> DataFrame:
    """Compute each package's booking share by month of year, and its ratio to the overall share (`season_index`)."""
    month = F.month("session_date").cast("bigint").alias("month_of_year")
    counts = (
        bookings.filter("package_id IS NOT NULL").groupBy("package_id", month).count()
    )
    month_totals = counts.groupBy("month_of_year").agg(F.sum("count").alias("of_month"))
    package_totals = counts.groupBy("package_id").agg(
        map_from_entries(collect_list(struct("month_of_year", "count"))).alias(
            "per_month"
        ),
        F.sum("count").alias("of_package"),
    )
    return (
        package_totals.withColumn(
            "usual_share", col("of_package") / counts.agg(F.sum("count")).scalar()
        )
        .withColumn("month_of_year", expr("explode(sequence(1L, 12L))"))
        .withColumn("n_bookings", expr("coalesce(per_month[month_of_year], 0)"))
        .join(broadcast(month_totals), "month_of_year", "left")
        .withColumn("share", col("n_bookings") / col("of_month"))
        .selectExpr(
            "package_id",
            "month_of_year",
            "n_bookings",
            "share",
            "share / usual_share AS season_index",
        )
    )


def backtest_top_packages(popularity: DataFrame, k: int = 3) -> DataFrame:
    """Compute the share of each month's bookings that a top-`k` package list would have covered.

    Evaluates the lists from the previous month and from the same month a year earlier; coverage is null if
    there is no such list. The month's own list gives the upper bound.
    """
    monthly = popularity.withColumn(
        "month_no", expr("int(split(month, '-')[0]) * 12 + int(right(month, 2))")
    )
    top_packages = top_k(monthly, ["month_no"], [desc("n_bookings"), "package_id"], k)
    lags = {"best_possible": 0, "last_month": 1, "last_year": 12}
    recommendations = top_packages.withColumn(
        "age", explode(lit(list(lags.values())))
    ).selectExpr("month_no + age AS month_no", "package_id", "age")
    coverage_exprs = (
        F.sum(when(col("age") == lag, zeroifnull("share"))).alias(name)
        for name, lag in lags.items()
    )
    by_month = recommendations.join(
        monthly, ["month_no", "package_id"], "left"
    ).groupBy("month_no")
    return (
        by_month.agg(F.max("month").alias("month"), *coverage_exprs)
        .filter("month IS NOT NULL")
        .drop("month_no")
    )
