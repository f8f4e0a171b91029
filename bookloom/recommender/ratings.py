"""Implicit ratings from bookings, train/test splits and negative sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bookloom.analytics.popularity import build_addon_baskets
from bookloom.functions.draws import SEED, seeded_hash
from bookloom.functions.measures import session_before
from bookloom.operators.joins import Dimension
from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import materialize

MAX_RATING = 5
USER_ITEM_KEY = ["user_id", "item_id"]


def build_package_ratings(bookings: DataFrame) -> DataFrame:
    """Compute `rating` as the number of bookings per customer and package, capped at 5."""
    return _counts_to_ratings(
        bookings.filter("package_id IS NOT NULL").selectExpr(
            "customer_id AS user_id", "package_id AS item_id"
        )
    )


def build_addon_ratings(bookings: DataFrame, booking_addons: DataFrame) -> DataFrame:
    """Compute `rating` as the number of bookings per customer and add-on, capped at 5."""
    baskets = bookings.join(build_addon_baskets(booking_addons), "booking_id")
    return _counts_to_ratings(
        baskets.selectExpr("customer_id AS user_id", "explode(addons) AS item_id")
    )


def build_training_ratings(
    bookings: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build package ratings from sessions before `cutoff` (default: all), materialized for multi-pass training."""
    return materialize(
        build_package_ratings(
            bookings.filter(session_before(cutoff)) if cutoff else bookings
        )
    )


def to_item_catalog(packages: DataFrame) -> DataFrame:
    """Project the package catalog to a single `item_id` column."""
    return packages.selectExpr("package_id AS item_id")


def split_by_date(bookings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return (train, test) package ratings from the sessions before `cutoff` and on or after it."""
    before_cutoff = session_before(cutoff)
    return build_package_ratings(bookings.filter(before_cutoff)), build_package_ratings(
        bookings.filter(~before_cutoff)
    )


def split_per_user(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split`, assigning a random `test_fraction` of each user's ratings to `test` and at least one to `train`."""
    user_window = Window.partitionBy("user_id")
    n_ratings = count("*").over(user_window)
    n_test = least(n_ratings - 1, floor(n_ratings * test_fraction + 0.5))
    random_rank = row_number().over(
        user_window.orderBy(seeded_hash("split", *USER_ITEM_KEY, seed=seed), "item_id")
    )
    return ratings.withColumn(
        "split", when(random_rank <= n_test, "test").otherwise("train")
    )


def with_negatives(
    ratings: DataFrame, catalog: DataFrame, per_rating: int = 4, seed: int = SEED
) -> DataFrame:
    """Add `per_rating` negatives (rating 0) per rating, sampled uniformly from the user's unrated catalog items.

    Uses rejection sampling: draw about twice as many catalog positions as needed per user and keep the first
    distinct unrated ones. If too few remain, typically because the user has rated much of the catalog, fall
    back to a random permutation of the whole catalog. The cost thus scales with the output size, not with
    users times items.
    """
    indexed_catalog = Dimension.of(
        with_window_columns(
            catalog.select("item_id"), [], ["item_id"], number="position"
        )
    )
    n_items = indexed_catalog.n_rows
    if n_items == 0 or per_rating == 0:
        return ratings
    users = (
        indexed_catalog.join_to(ratings, "item_id", spread_by="user_id", how="left")
        .groupBy("user_id")
        .agg(
            collect_list("position").alias("rated"),
            (count("*") * per_rating).cast("int").alias("wanted"),
        )
    )
    n_negatives = col("wanted")
    random_positions = transform(
        sequence(lit(1), 2 * n_negatives + 4),
        lambda n: pmod(seeded_hash("negative", "user_id", n, seed=seed), n_items) + 1,
    )
    hashed_positions = transform(
        expr(f"sequence(1L, {n_items}L)"),
        lambda pos: struct(
            seeded_hash("shuffle", "user_id", pos, seed=seed).alias("lot"),
            pos.alias("position"),
        ),
    )
    user_samples = users.withColumn("drawn", array_except(random_positions, "rated"))
    permuted_positions = array_except(sort_array(hashed_positions).position, "rated")
    candidate_positions = when(size("drawn") >= n_negatives, col("drawn")).otherwise(
        permuted_positions
    )
    sampled = user_samples.select(
        "user_id",
        explode(F.slice(candidate_positions, 1, n_negatives)).alias("position"),
    )
    negatives = indexed_catalog.join_to(
        sampled, "position", spread_by="user_id"
    ).select(*USER_ITEM_KEY, lit(0.0).alias("rating"))
    return ratings.select(*USER_ITEM_KEY, "rating").union(negatives)


def compute_split_diagnostics(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with the training set's density, cold-start counts and the train/test overlap."""
    combined = train.select(*USER_ITEM_KEY, "rating").unionByName(
        test.selectExpr(*USER_ITEM_KEY, "1 AS tested"), allowMissingColumns=True
    )
    pairs = combined.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), F.max("tested").alias("tested")
    )
    # Grouping sets aggregate per user and per item in one pass; each row has only one of the two ids set.
    user_and_item_stats = pairs.groupingSets(
        [["user_id"], ["item_id"]], *USER_ITEM_KEY
    ).agg(
        count("rating").alias("n_train"),
        F.sum("rating").alias("total"),
        count("tested").alias("n_test"),
        count(col("rating") + col("tested")).alias("n_shared"),
    )
    item_filter = "FILTER (WHERE item_id IS NOT NULL)"
    return user_and_item_stats.selectExpr(
        "count(user_id) FILTER (WHERE n_train > 0) AS n_users",
        "count(item_id) FILTER (WHERE n_train > 0) AS n_items",
        f"coalesce(sum(n_train) {item_filter}, 0) AS n_ratings",
        "try_divide(n_ratings, CAST(n_users AS double) * n_items) AS density",
        "try_divide(sum(total), sum(n_train)) AS mean_rating",
        f"coalesce(sum(n_test) {item_filter}, 0) AS n_test_ratings",
        "count(user_id) FILTER (WHERE n_train = 0) AS n_cold_users",
        "count(item_id) FILTER (WHERE n_train = 0) AS n_cold_items",
        f"coalesce(sum(n_shared) {item_filter}, 0) AS n_shared_pairs",
    )


def _counts_to_ratings(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy(*USER_ITEM_KEY).agg(
        expr(f"CAST(least(count(*), {MAX_RATING}) AS double) AS rating")
    )
