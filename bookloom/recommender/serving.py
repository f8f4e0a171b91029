"""Build offers for every customer from model recommendations, a popularity fallback and add-ons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from bookloom.analytics.popularity import get_top_addons
from bookloom.functions.constants import constant
from bookloom.operators.joins import Dimension
from bookloom.recommender.rankings import DEFAULT_TOP_K

ADDONS_PER_PACKAGE = 2


def collect_ranked_items(recommendations: DataFrame) -> DataFrame:
    """Return one row per `user_id`, with their items in rank order in the `recommended` array."""
    sorted_items = sort_array(collect_list(struct("rank", "item_id")))
    return recommendations.groupBy("user_id").agg(
        sorted_items.item_id.alias("recommended")
    )


def fill_with_fallbacks(
    customers: DataFrame,
    recommendations: DataFrame,
    popularity: DataFrame,
    month: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return `k` distinct packages per customer, padding model recommendations with popular packages.

    `source` is, in priority order, `model`, `month` (popular in that month) or `overall`.
    """
    totals = popularity.groupBy("package_id").agg(
        F.sum(when(col("month") == month, col("n_bookings"))).alias("in_month"),
        F.sum("n_bookings").alias("overall"),
    )
    # The top k are enough: a fallback is only skipped if it already occupies a slot in the customer's list.
    fallback = (
        totals.orderBy(
            col("in_month").isNull(),
            coalesce("in_month", "overall").desc(),
            "package_id",
        )
        .selectExpr("package_id", "if(in_month IS NULL, 'overall', 'month') AS source")
        .take(k)
    )
    personalized = collect_ranked_items(recommendations).withColumnRenamed(
        "user_id", "customer_id"
    )
    return (
        customers.join(personalized, "customer_id", "left")
        .select(
            "customer_id",
            expr("coalesce(recommended, array()) AS personal"),
            constant([row.package_id for row in fallback], "array<string>").alias(
                "popular"
            ),
            constant([row.source for row in fallback], "array<string>").alias(
                "sources"
            ),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(array_union(personal, popular), 1, {k})) AS (index, package_id)",
        )
        .selectExpr(
            "customer_id",
            "index + 1L AS rank",
            "package_id",
            "if(index < size(personal), 'model', sources[int(array_position(popular, package_id)) - 1]) AS source",
        )
    )


def with_addons(
    offers: DataFrame,
    pairings: DataFrame,
    addon_popularity: DataFrame,
    month: str,
    owner: str = "customer_id",
    k: int = ADDONS_PER_PACKAGE,
) -> DataFrame:
    """Add `addons`, the top `k` add-ons booked with each offer's package in `month`, as `(addon_id, n_bookings)`.

    Packages with none fall back to the month's overall top add-ons; `addon_source` is `package` or `month`.
    """
    in_month = col("month") == month
    sorted_addons = expr(
        """transform(sort_array(collect_list(struct(-n_bookings, addon_id, n_bookings))),
                     entry -> struct(entry.addon_id AS addon_id, entry.n_bookings AS n_bookings))"""
    )
    package_addons = Dimension.of(
        get_top_addons(pairings.filter(in_month), k)
        .groupBy("package_id")
        .agg(sorted_addons.alias("own"))
    )
    fallback_addons = (
        addon_popularity.filter(in_month)
        .orderBy(desc("n_bookings"), "addon_id")
        .limit(k)
        .agg(sorted_addons)
    )
    return package_addons.join_to(
        offers, "package_id", spread_by=owner, how="left"
    ).select(
        *offers.columns,
        coalesce("own", fallback_addons.scalar()).alias("addons"),
        expr("if(own IS NULL, 'month', 'package') AS addon_source"),
    )
