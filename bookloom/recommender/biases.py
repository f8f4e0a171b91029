"""The baseline rating model: a global mean with damped item and user biases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bookloom.operators.joins import Dimension
from bookloom.recommender.model import ITEM_DAMPING, USER_DAMPING, RatingModel
from bookloom.runtime import cached, materialize


def fit_biases(ratings: DataFrame, n_passes: int = 1) -> RatingModel:
    """Alternately fit item and user biases for `n_passes` iterations, holding the other set fixed at each step.

    With more than one pass, the ratings are partitioned by user once. Each pass then computes the user biases
    within partitions and shuffles only partial sums per item.
    """
    item_totals = materialize(
        ratings.groupBy("item_id").agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("total")
        )
    )
    n_items, mean = item_totals.selectExpr(
        "count(*)", "coalesce(sum(total) / sum(n_ratings), 0)"
    ).first()
    item_bias = (col("total") - col("n_ratings") * mean) / (
        col("n_ratings") + ITEM_DAMPING
    )
    items = Dimension(
        item_totals.select("item_id", "n_ratings", item_bias.alias("bias")), n_items
    )

    def with_residuals(df: DataFrame, items: Dimension) -> DataFrame:
        with_bias = items.select("item_id", "bias").join_to(
            df, "item_id", spread_by="user_id"
        )
        return with_bias.withColumn("residual", col("rating") - mean - col("bias"))

    if n_passes > 1:
        user_window = Window.partitionBy("user_id")
        user_bias = F.sum("residual").over(user_window) / (
            count("*").over(user_window) + USER_DAMPING
        )
        with cached(
            ratings.repartition("user_id").sortWithinPartitions("user_id")
        ) as ratings_by_user:
            for _ in range(n_passes - 1):
                residuals = with_residuals(ratings_by_user, items).withColumn(
                    "residual", col("rating") - mean - user_bias
                )
                items = Dimension(
                    materialize(
                        _compute_damped_means(residuals, "item_id", ITEM_DAMPING)
                    ),
                    n_items,
                )
    return RatingModel(
        mean,
        _compute_damped_means(with_residuals(ratings, items), "user_id", USER_DAMPING),
        items,
    )


def get_bias_terms(model: RatingModel) -> DataFrame:
    """Return the item and user biases as one DataFrame with `kind`, `id`, `n_ratings` and `bias` columns."""
    item_biases = model.items.rows.selectExpr(
        "'item' AS kind", "item_id AS id", "n_ratings", "bias"
    )
    return item_biases.union(
        model.users.selectExpr("'user'", "CAST(user_id AS string)", "n_ratings", "bias")
    )


def _compute_damped_means(residuals: DataFrame, key: str, damping: float) -> DataFrame:
    return residuals.groupBy(key).agg(
        expr("count(*) AS n_ratings"),
        expr(f"sum(residual) / (count(*) + {damping}D) AS bias"),
    )
