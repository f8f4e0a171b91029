"""Jobs for ratings preparation and the recommenders that need no training loop: biases, popularity and neighbours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from bookloom.analytics import popularity
from bookloom.functions.measures import last_month_before_cutoff, session_before
from bookloom.operators.joins import union_all
from bookloom.plans.dates import TRAIN_END
from bookloom.recommender import (
    evaluation,
    lookalikes,
    neighbours,
    rankings,
    ratings,
    serving,
)
from bookloom.recommender.biases import get_bias_terms, fit_biases
from bookloom.runtime import run_concurrently, materialize
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = 0.2,
    out: str | None = None,
) -> DataFrame:
    """Split each user's ratings deterministically into train and test CSV files, keeping every user in train."""
    split_df = materialize(
        ratings.split_per_user(
            ratings.build_package_ratings(read_table(spark, data_dir, "bookings")),
            test_fraction,
        )
    )
    tables = {
        f"{split}_ratings": split_df.filter(col("split") == split).drop("split")
        for split in ("train", "test")
    }
    Store(spark, out).publish(
        *(Replace(name, df, file_format="csv") for name, df in tables.items())
    )
    return split_df


def augment_negatives(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_END,
    per_rating: int = 4,
    out: str | None = None,
) -> DataFrame:
    """Write the training ratings as CSV, adding unbooked packages as negative samples with a rating of zero."""
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    examples = ratings.with_negatives(
        ratings.build_training_ratings(bookings, cutoff),
        ratings.to_item_catalog(packages),
        per_rating,
    )
    item_no = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("rating"), "item_id")
    )
    numbered = examples.select(
        "user_id", item_no.cast("bigint").alias("item_no"), "item_id", "rating"
    )
    return Store(spark, out).save(
        "train_ratings_with_negatives", numbered, file_format="csv"
    )


def ratings_diagnostics(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Report the sparsity of the training ratings and how much of the test set is cold-start or already seen."""
    return ratings.compute_split_diagnostics(
        *ratings.split_by_date(read_table(spark, data_dir, "bookings"), cutoff)
    )


def fit_rating_biases(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_END,
    out: str | None = None,
) -> DataFrame:
    """Fit and save the baseline model, and return its terms: the global mean and the item and user biases."""
    fitted = fit_biases(
        ratings.build_training_ratings(read_table(spark, data_dir, "bookings"), cutoff)
    )
    model = fitted.save(Store(spark, out), "baseline")
    global_mean = model.items.rows.select(
        lit("global"),
        lit("all"),
        F.sum("n_ratings").alias("n_ratings"),
        lit(model.mean),
    )
    return (
        get_bias_terms(model)
        .union(global_mean.filter("n_ratings > 0"))
        .withColumnRenamed("bias", "value")
    )


def refine_rating_biases(
    spark: SparkSession, data_dir: str, *, n_passes: int = 10
) -> DataFrame:
    """Refine user and item biases with alternating updates, for a better baseline than a single pass gives."""
    return get_bias_terms(
        fit_biases(
            ratings.build_training_ratings(read_table(spark, data_dir, "bookings")),
            n_passes,
        )
    )


def score_rating_pairs(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Predict every held-out rating with the baseline model, including those of unknown users and packages."""
    train, test = ratings.split_by_date(read_table(spark, data_dir, "bookings"), cutoff)
    return (
        fit_biases(materialize(train))
        .score(test)
        .select(*ratings.USER_ITEM_KEY, "rating", "score", "known_user", "known_item")
    )


def recommend_top_packages(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END, k: int = 3
) -> DataFrame:
    """Recommend the top `k` unbooked packages for every user with the baseline model."""
    train = ratings.build_training_ratings(
        read_table(spark, data_dir, "bookings"), cutoff
    )
    return rankings.recommend_by_biases(fit_biases(train), train, k)


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END, k: int = 3
) -> DataFrame:
    """Recommend `k` packages per customer by the baseline model, falling back to last-month and all-time popularity."""
    customers, bookings = read_tables(spark, data_dir, "customers", "bookings")
    recommendations = recommend_top_packages(spark, data_dir, cutoff=cutoff, k=k)
    package_popularity = popularity.compute_package_popularity(
        bookings.filter(session_before(cutoff))
    )
    return serving.fill_with_fallbacks(
        customers,
        recommendations,
        package_popularity,
        last_month_before_cutoff(cutoff),
        k,
    )


def recommend_bundles(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Bundle each package recommended by the baseline model with the two add-ons that sold best with it last month."""
    bookings, booking_addons = read_tables(
        spark, data_dir, "bookings", "booking_addons"
    )
    month = last_month_before_cutoff(cutoff)
    last_month_tables = popularity.filter_to_month(
        bookings.filter(session_before(cutoff)), booking_addons, month
    )
    recommendations = recommend_top_packages(spark, data_dir, cutoff=cutoff).selectExpr(
        "user_id", "rank", "item_id AS package_id"
    )
    cooccurrence = popularity.compute_cooccurrence(*last_month_tables)
    addon_popularity = popularity.compute_addon_popularity(*last_month_tables)
    return (
        serving.with_addons(
            recommendations, cooccurrence, addon_popularity, month, owner="user_id"
        )
        .selectExpr("*", "posexplode(addons) AS (index, addon)")
        .selectExpr(
            "user_id",
            "rank",
            "index + 1L AS addon_rank",
            "package_id",
            "addon.*",
            "addon_source AS source",
        )
    )


def similar_packages(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END, k: int = 10
) -> DataFrame:
    """For each package, find the packages most often booked by the same customers."""
    train, _ = ratings.split_by_date(read_table(spark, data_dir, "bookings"), cutoff)
    return neighbours.find_similar_items(train, k).withColumnRenamed(
        "item_id", "package_id"
    )


def recommend_by_similar_packages(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END, k: int = 3
) -> DataFrame:
    """Recommend the unbooked packages most similar to those each user has already booked."""
    return neighbours.best_by_neighbours(
        ratings.build_training_ratings(read_table(spark, data_dir, "bookings"), cutoff),
        k,
    )


def approx_similar_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_packages: int = 5,
    n_orderings: int = lookalikes.N_PERMUTATIONS,
) -> DataFrame:
    """Find each regular customer's approximate nearest neighbour by package set. More permutations improve matches."""
    return lookalikes.find_similar_customers(
        read_table(spark, data_dir, "bookings"), min_packages, n_orderings
    )


def popularity_ranking_metrics(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Compute per-user ranking metrics for the popularity recommender against the held-out packages."""
    train, held_out = evaluation.split_train_and_held_out(
        read_table(spark, data_dir, "bookings"), cutoff
    )
    return evaluation.compute_ranking_metrics(
        rankings.recommend_by_popularity(train, held_out), held_out
    ).drop("held_out", "recommended")


def compare_recommenders(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Compare the popularity, baseline and neighbour recommenders on ranking quality and catalog coverage."""
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    train, held_out = evaluation.split_train_and_held_out(bookings, cutoff)
    recommenders = {
        "popularity": lambda: rankings.recommend_by_popularity(train, held_out),
        "biases": lambda: rankings.recommend_by_biases(fit_biases(train), train),
        "neighbours": lambda: neighbours.best_by_neighbours(train, users=held_out),
    }
    summaries = (
        evaluation.compute_mean_metrics(
            evaluation.compute_ranking_metrics(recommendations, held_out),
            ratings.to_item_catalog(packages),
        )
        for recommendations in run_concurrently(spark, *recommenders.values())
    )
    return union_all(
        summary.select(lit(name).alias("recommender"), "*")
        for name, summary in zip(recommenders, summaries)
    )
