"""Approximate distinct counts and quantiles from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    year,
)

from bookloom.analytics.popularity import with_month

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_reach_sketches(bookings: DataFrame) -> DataFrame:
    """Return the booking count and a HyperLogLog sketch of customer ids per month and package."""
    return (
        with_month(bookings.filter("package_id IS NOT NULL"))
        .groupBy("month", "package_id")
        .agg(
            count("*").alias("n_bookings"),
            hll_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("customers"),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per package by month, by year and overall. A null `package_id` means all packages."""
    by_period = sketches.withColumn(
        "period", expr("explode(array(month, left(month, length(month) - 3), 'all'))")
    )
    exploded = by_period.withColumn(
        "package_id", expr("explode(array(package_id, NULL))")
    )
    return exploded.groupBy("period", "package_id").agg(
        F.sum("n_bookings").alias("n_bookings"),
        least(
            hll_sketch_estimate(hll_union_agg("customers")), F.sum("n_bookings")
        ).alias("n_customers"),
    )


def estimate_price_quantiles(bookings: DataFrame, packages: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of booking value per package category and year."""
    grouped = bookings.join(packages, "package_id", "left").groupBy(
        coalesce("category", lit("unknown")).alias("category"),
        year("session_date").cast("bigint").alias("year"),
    )
    quantiles = percentile_approx(
        "total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return grouped.agg(
        count("*").alias("n_bookings"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
