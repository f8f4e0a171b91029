"""Top-k recommendations from a single global item ranking, by popularity or by the baseline model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, negative

from bookloom.operators.joins import Dimension
from bookloom.operators.ordering import (
    SCORE_DECIMALS,
    order_by_score_desc,
    with_window_columns,
    top_k,
)
from bookloom.recommender.model import RatingModel
from bookloom.runtime import materialize

DEFAULT_TOP_K = 3


def recommend_by_popularity(
    train: DataFrame, users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` unrated items by number of training ratings. `users` must be distinct."""
    counts = materialize(
        train.groupBy("item_id").agg(negative(count("*")).alias("order"))
    )
    ranking = Dimension.of(
        with_window_columns(counts, [], ["order", "item_id"], number="position")
    )
    return _top_k_unrated(ranking, train, users.select("user_id"), k).select(
        "user_id", "rank", "item_id"
    )


def recommend_by_biases(
    model: RatingModel, train: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` highest-scoring unrated items for each user of a baseline model.

    A user's bias shifts all their scores equally, so one global ranking works for all users. The exception
    is item biases so close that the rounded scores tie for some users but not for others. If there are any,
    each user gets one extra candidate per near-tie, and the candidates are re-ranked by that user's scores.
    """
    items = model.items.rows.selectExpr(
        "item_id", "bias AS item_bias", "-bias AS order"
    )
    ranked = materialize(
        with_window_columns(
            items,
            [],
            ["order", "item_id"],
            number="position",
            previous={"above": "item_bias"},
        )
    )
    near_ties = ranked.selectExpr("above - item_bias AS gap").filter(
        f"gap < 2E-{SCORE_DECIMALS}"
    )
    n_near_ties, max_gap = near_ties.selectExpr("count(*)", "max(gap)").first()
    candidates = _top_k_unrated(
        Dimension(ranked, model.items.n_rows),
        train,
        model.users,
        k + n_near_ties if max_gap else k,
    )
    scored = candidates.withColumn("score", model.mean + col("bias") + col("item_bias"))
    return top_k(
        scored, ["user_id"], order_by_score_desc("score", "item_id"), k
    ).select("user_id", "rank", "item_id", "score")


def _top_k_unrated(
    ranking: Dimension, ratings: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each user's first `k` unrated items in `ranking`.

    For a user with n ratings, these lie within the first n + k positions, so only those are checked.
    """
    ratings_by_user = ranking.join_to(ratings, "item_id", spread_by="user_id").groupBy(
        "user_id"
    )
    unrated_positions_sql = (
        f"slice(array_except(sequence(1L, size(taken) + {k}L), taken), 1, {k})"
    )
    top_positions = (
        users.join(
            ratings_by_user.agg(collect_list("position").alias("taken")),
            "user_id",
            "left",
        )
        .withColumn("taken", expr("coalesce(taken, array())"))
        .selectExpr(
            *users.columns, f"posexplode({unrated_positions_sql}) AS (index, position)"
        )
        .withColumn("rank", expr("index + 1L"))
    )
    return ranking.join_to(top_positions, "position", spread_by="user_id")
