"""Frequent itemset mining on add-on baskets, to find candidates for new bundles."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, product, size, sort_array

from bookloom.analytics.popularity import build_addon_baskets
from bookloom.runtime import create_local_df, materialize, get_shuffle_partitions

RESULT_SCHEMA = "addons array<string>, set_size bigint, n_bookings bigint, support double, lift double"


def find_frequent_addon_sets(
    booking_addons: DataFrame, min_bookings: int = 5, support_denominator: int = 200
) -> DataFrame:
    """Find all frequent itemsets of two or more add-ons.

    An itemset must appear in at least `min_bookings` baskets and have a support of at least
    1 / `support_denominator`. `lift` is its support divided by the expected support if its add-ons sold
    independently. FP-Growth never enumerates a basket's subsets, so large baskets need no truncation.
    """
    spark = booking_addons.sparkSession
    baskets = materialize(build_addon_baskets(booking_addons).select("addons"))
    n_baskets = baskets.count()
    min_count = max(min_bookings, -(-n_baskets // support_denominator))
    if n_baskets < min_count:
        return create_local_df(spark, [], RESULT_SCHEMA)
    # Subtract 0.5 so that floating-point error can't change the minimum count derived from minSupport.
    fp_growth = FPGrowth(
        itemsCol="addons",
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.select(
            sort_array("items").alias("addons"),
            size("items").cast("bigint").alias("set_size"),
            col("freq").alias("n_bookings"),
            (col("freq") / n_baskets).alias("support"),
        )
    )
    item_support = itemsets.filter("set_size = 1").selectExpr(
        "addons[0] AS addon_id", "support AS single_support"
    )
    exploded = (
        itemsets.filter("set_size > 1")
        .withColumn("addon_id", explode("addons"))
        .join(item_support, "addon_id")
    )
    return exploded.groupBy(*itemsets.columns).agg(
        (col("support") / product("single_support")).alias("lift")
    )
