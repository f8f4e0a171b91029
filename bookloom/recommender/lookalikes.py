"""Approximate nearest-neighbour search over repeat customers, by Jaccard similarity of their booked packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    collect_set,
    explode,
    lit,
    nullifzero,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from bookloom.functions.draws import SEED, seeded_hash
from bookloom.operators.joins import salted_join
from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import materialize, choose_partition_count

N_PERMUTATIONS = 32
MIN_ROWS_PER_TASK = 10_000


def find_similar_customers(
    bookings: DataFrame,
    min_packages: int = 5,
    n_permutations: int = N_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return a `neighbour_id` and its exact Jaccard `similarity` for each customer with at least `min_packages`.

    Customers with identical package sets are matched directly. The distinct sets are sorted `n_permutations`
    times, each time under a different random permutation of the packages. Similar sets share long prefixes and
    so sort next to each other (Bawa et al., LSH Forest, 2005). Each set is compared only with its predecessor,
    no matter how many sets share its prefix. The neighbour is the best candidate found, which is almost always
    close to the true nearest neighbour. More permutations find closer neighbours, at a proportional cost.
    """
    customers = materialize(
        bookings.groupBy("customer_id")
        .agg(sort_array(collect_set("package_id")).alias("packages"))
        .filter(size("packages") >= min_packages)
    )
    package_sets = materialize(
        customers.groupBy("packages").agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
    )
    neighbour_sets = package_sets.selectExpr(
        "first_id AS other_id", "packages AS other_packages"
    )
    matched = package_sets.join(
        _find_nearest_sets(package_sets, n_permutations, seed), "first_id", "left"
    ).join(neighbour_sets, "other_id", "left")
    scored_sets = matched.withColumn(
        "overlap", nullifzero(_jaccard("packages", "other_packages"))
    ).drop("other_packages")
    return salted_join(
        customers, scored_sets, ["packages"], spread_by=["customer_id"]
    ).selectExpr(
        "customer_id",
        "CAST(size(packages) AS bigint) AS n_packages",
        """CASE WHEN customer_id != first_id THEN first_id
                WHEN customer_id != last_id THEN last_id
                WHEN overlap IS NOT NULL THEN other_id END AS neighbour_id""",
        "if(first_id != last_id, 1D, overlap) AS similarity",
    )


def _find_nearest_sets(
    package_sets: DataFrame, n_permutations: int, seed: int
) -> DataFrame:
    """For each set, keyed by `first_id`, return the `other_id` of the most similar adjacent set in any permutation."""
    n_sets = package_sets.count()
    package_hashes = transform(
        "packages",
        lambda package: seeded_hash("lookalike", "ordering", package, seed=seed),
    )
    signatures = materialize(
        package_sets.repartition(
            choose_partition_count(
                package_sets.sparkSession, n_sets * n_permutations, MIN_ROWS_PER_TASK
            ),
            "first_id",
        )
        .withColumn("ordering", explode(sequence(lit(1), lit(n_permutations))))
        .select("ordering", sort_array(package_hashes).alias("lots"), "first_id")
    )
    adjacent_pairs = with_window_columns(
        signatures,
        ["ordering"],
        ["lots", "first_id"],
        previous={"other_id": "first_id", "other_lots": "lots"},
    )
    return (
        adjacent_pairs.filter("other_id IS NOT NULL")
        .select("first_id", "other_id", _jaccard("lots", "other_lots").alias("overlap"))
        .selectExpr(
            "stack(2, first_id, other_id, other_id, first_id) AS (first_id, other_id)",
            "overlap",
        )
        .groupBy("first_id")
        .agg(F.max(struct("overlap", "other_id")).other_id.alias("other_id"))
    )


def _jaccard(left: str, right: str) -> Column:
    return array_size(array_intersect(left, right)) / array_size(
        array_union(left, right)
    )
