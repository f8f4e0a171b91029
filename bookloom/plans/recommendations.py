"""Jobs that train, tune, evaluate and serve the latent-factor recommender."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookloom.analytics import popularity
from bookloom.functions.measures import last_month_before_cutoff, session_before
from bookloom.operators.joins import union_all
from bookloom.plans import models
from bookloom.plans.dates import TODAY, TRAIN_END, UPDATE_END
from bookloom.recommender import evaluation, factors, ratings, retrieval, serving
from bookloom.recommender.biases import fit_biases
from bookloom.recommender.model import RatingModel
from bookloom.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)
from bookloom.sources.store import Replace, Store
from bookloom.sources.tables import read_table, read_tables

TUNING_GRID = [
    replace(factors.PACKAGE_SETTINGS, n_factors=n_factors, negatives=n)
    for n_factors in (8, 16)
    for n in (1, 4)
]


def train_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_END,
    out: str | None = None,
) -> DataFrame:
    """Train and save the package recommender, and return each user's top three packages from the reloaded model."""
    return retrieval.retrieve_top_items(
        models.train_recommender(spark, data_dir, cutoff, Store(spark, out))
    )


def approx_top_packages(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    cutoff: date = TRAIN_END,
    tolerance: float = 0.0,
) -> DataFrame:
    """Retrieve each user's top three packages using an index, for catalogs too large to score exhaustively.

    The index is saved with the model. It prunes packages whose scores provably cannot exceed the user's
    third-best score by more than `tolerance`.
    """
    return retrieval.retrieve_top_items(
        models.recommender(spark, data_dir, model, cutoff), tolerance=tolerance
    )


def recommend_market_packages(
    spark: SparkSession, data_dir: str, *, k: int = 3, tolerance: float = 0.0
) -> DataFrame:
    """Return the top `k` packages each marketplace customer hasn't booked, using an index over the large catalog.

    Model parameters come from the marketplace's own recommender. Cold-start customers get the packages
    with the highest bias.
    """
    customers, packages, bookings = read_tables(
        spark, data_dir, "market_customers", "market_packages", "market_bookings"
    )
    model = RatingModel.from_terms(
        customers.withColumnRenamed("customer_id", "user_id").repartition(
            get_shuffle_partitions(spark), "user_id"
        ),
        packages.withColumnRenamed("package_id", "item_id"),
        bookings.selectExpr("customer_id AS user_id", "package_id AS item_id"),
    )
    recommendations = retrieval.retrieve_top_items(model, k, tolerance)
    return recommendations.withColumnsRenamed(
        {"user_id": "customer_id", "item_id": "package_id"}
    )


def update_recommender_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    cutoff: date = UPDATE_END,
    out: str | None = None,
) -> DataFrame:
    """Refresh recommendations for customers who booked since the last training run, without a full retrain.

    Only the parameters of new and changed users are fitted, using their sessions before `cutoff`. The updated
    model is saved for serving. The update is idempotent for the same bookings.
    """
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    base_model = models.recommender(
        spark, data_dir, model, cutoff if model else min(cutoff, TRAIN_END)
    )
    current_ratings = ratings.build_package_ratings(
        bookings.filter(session_before(cutoff))
    )
    updated_model, user_states = factors.update_users(
        base_model, current_ratings, ratings.to_item_catalog(packages)
    )
    recommendations = retrieval.retrieve_top_items(
        replace(updated_model, cutoff=cutoff).save(Store(spark, out))
    )
    return recommendations.join(user_states, "user_id").select(
        "user_id", "rank", "state", "item_id", "score"
    )


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    monthly: str | None = None,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Write three recommended packages with add-ons for every customer, using the saved model and monthly tables.

    Customers the model can't serve fall back to the most popular packages of the month before `today`, then overall.
    """
    recommender, monthly_store = run_concurrently(
        spark,
        lambda: models.recommender(spark, data_dir, model, cutoff=None),
        lambda: models.load_or_build_monthly_tables(spark, data_dir, monthly, today),
    )
    package_popularity = monthly_store.read(popularity.PACKAGE_POPULARITY_TABLE)
    cooccurrence = monthly_store.read(popularity.COOCCURRENCE_TABLE)
    addon_popularity = monthly_store.read(popularity.ADDON_POPULARITY_TABLE)
    customers = read_table(spark, data_dir, "customers")
    month = last_month_before_cutoff(today)
    recommendations = serving.fill_with_fallbacks(
        customers, retrieval.retrieve_top_items(recommender), package_popularity, month
    )
    bundles = serving.with_addons(
        recommendations, cooccurrence, addon_popularity, month
    )
    return Store(spark, out).save(
        "recommendations",
        bundles.selectExpr(*recommendations.columns, "addons.addon_id AS addons"),
    )


def evaluate_recommender(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Run the train/test split, negative sampling, training and top-3 retrieval, and return per-user ranking metrics.

    Per-user metrics and their means are written to the CSV tables `user_results` and `mean_results`.
    """
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    catalog = ratings.to_item_catalog(packages)
    split_ratings = materialize(
        ratings.split_per_user(ratings.build_package_ratings(bookings))
    )
    model = factors.fit_ranker(split_ratings.filter("split = 'train'"), catalog)
    metrics = evaluation.compute_ranking_metrics(
        retrieval.retrieve_top_items(model),
        evaluation.collect_held_out_items(split_ratings.filter("split = 'test'")),
    )
    store = Store(spark, out)
    user_metrics = metrics.selectExpr(
        "user_id",
        "n_relevant AS n_test",
        "held_out",
        "recommended",
        *evaluation.MEAN_METRIC_NAMES,
    )
    results = store.save("user_results", user_metrics, file_format="csv")
    store.publish(
        Replace(
            "mean_results",
            evaluation.compute_mean_metrics(results, catalog),
            file_format="csv",
        )
    )
    return results


def evaluate_rating_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END
) -> DataFrame:
    """Compare the latent-factor model's held-out rating error with the global-mean and bias-only baselines."""
    splits = ratings.split_by_date(read_table(spark, data_dir, "bookings"), cutoff)
    train, test = run_concurrently(spark, *(partial(materialize, df) for df in splits))
    bias_model, factor_model = run_concurrently(
        spark, lambda: fit_biases(train), lambda: factors.fit_rating_predictor(train)
    )
    predictions = {
        "mean": test.withColumn("score", lit(bias_model.mean)),
        "biases": bias_model.score(test),
        "factors": factor_model.score(test),
    }
    return union_all(
        evaluation.compute_rating_error(df).select(lit(name).alias("predictor"), "*")
        for name, df in predictions.items()
    )


def tune_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_END,
    out: str | None = None,
) -> DataFrame:
    """Grid search factor and negative sample counts on held-out bookings, and save the best model with its settings."""
    bookings, packages = read_tables(spark, data_dir, "bookings", "packages")
    catalog = ratings.to_item_catalog(packages)
    train, held_out = evaluation.split_train_and_held_out(bookings, cutoff)
    known_users = materialize(held_out.join(train, "user_id", "left_semi"))

    def evaluate_model(model: RatingModel):
        recommendations = retrieval.retrieve_top_items(
            replace(model, users=model.users.join(known_users, "user_id", "left_semi"))
        )
        return (
            model,
            evaluation.compute_mean_metrics(
                evaluation.compute_ranking_metrics(recommendations, known_users),
                catalog,
            ).first(),
        )

    trials = run_concurrently(
        spark,
        *(
            partial(evaluate_model, model)
            for model in factors.fit_rankers(train, catalog, TUNING_GRID)
        ),
    )
    # Ties go to the first trial, which favours smaller models because the grid starts with the smallest.
    best_model, _ = max(trials, key=lambda trial: trial[1].ndcg or 0.0)
    best_model.save(Store(spark, out))
    rows = [
        (
            settings.n_factors,
            settings.negatives,
            metrics.n_users,
            metrics.hit_rate,
            metrics.ndcg,
            model is best_model,
        )
        for settings, (model, metrics) in zip(TUNING_GRID, trials)
    ]
    schema = "n_factors bigint, negatives bigint, n_users bigint, hit_rate double, ndcg double, is_best boolean"
    return create_local_df(spark, rows, schema)


def recommend_personal_addons(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_END, k: int = 3
) -> DataFrame:
    """Train an add-on recommender and return the top `k` add-ons each customer hasn't purchased yet."""
    bookings, booking_addons = read_tables(
        spark, data_dir, "bookings", "booking_addons"
    )
    train = materialize(
        ratings.build_addon_ratings(
            bookings.filter(session_before(cutoff)), booking_addons
        )
    )
    model = factors.fit_ranker(train, settings=factors.ADDON_SETTINGS)
    return retrieval.retrieve_top_items(model, k).withColumnsRenamed(
        {"user_id": "customer_id", "item_id": "addon_id"}
    )
