"""Evaluation metrics for recommendations and predicted ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from bookloom.recommender.rankings import DEFAULT_TOP_K
from bookloom.recommender.ratings import USER_ITEM_KEY, split_by_date
from bookloom.recommender.serving import collect_ranked_items
from bookloom.runtime import materialize

# Maps each per-user metric to the output column for its mean.
MEAN_METRIC_NAMES = {
    "hit": "hit_rate",
    "precision": "precision",
    "recall": "recall",
    "ndcg": "ndcg",
}


def collect_held_out_items(test: DataFrame) -> DataFrame:
    """Collect each user's test items into a sorted `held_out` array."""
    return test.groupBy("user_id").agg(
        sort_array(collect_list("item_id")).alias("held_out")
    )


def split_train_and_held_out(
    bookings: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings before `cutoff`, and each user's `held_out` packages first booked on or after it."""
    train, test = split_by_date(bookings, cutoff)
    train = materialize(train)
    return train, materialize(
        collect_held_out_items(test.join(train, USER_ITEM_KEY, "left_anti"))
    )


def compute_ranking_metrics(
    recommendations: DataFrame, held_out: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute hit, precision, recall and binary NDCG at `k` for each user in `held_out`.

    Users without recommendations score 0.
    """
    dcg_template = "aggregate({}, 0D, (total, rank) -> total + 1 / log2(rank + 1))"
    hit_ranks = "transform(array_intersect(recommended, held_out), item -> array_position(recommended, item))"
    joined = held_out.join(collect_ranked_items(recommendations), "user_id", "left")
    return joined.withColumn(
        "recommended", expr("coalesce(recommended, array())")
    ).selectExpr(
        "user_id",
        "held_out",
        "recommended",
        "bigint(size(held_out)) AS n_relevant",
        "bigint(size(array_intersect(recommended, held_out))) AS n_hits",
        "least(n_hits, 1) AS hit",
        f"n_hits / {k} AS precision",
        "n_hits / n_relevant AS recall",
        f"{dcg_template.format(hit_ranks)} / {dcg_template.format(f'sequence(1L, least(n_relevant, {k}))')} AS ndcg",
    )


def compute_mean_metrics(user_metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with the counts of all users and served users, each metric's mean, and catalog coverage."""
    # Grouping by item gives coverage in the same pass. Count each user's metrics only once, on their first item.
    first_item_filter = "FILTER (WHERE coalesce(index, 0) = 0)"
    item_totals = (
        user_metrics.selectExpr(
            *MEAN_METRIC_NAMES, "posexplode_outer(recommended) AS (index, item_id)"
        )
        .groupBy("item_id")
        .agg(
            expr(f"count(*) {first_item_filter} AS n"),
            *(
                expr(f"sum({metric}) {first_item_filter} AS total_{metric}")
                for metric in MEAN_METRIC_NAMES
            ),
        )
    )
    return item_totals.join(
        catalog.selectExpr("item_id", "true AS in_catalog"), "item_id", "full"
    ).selectExpr(
        "coalesce(sum(n), 0) AS n_users",
        "coalesce(sum(n) FILTER (WHERE item_id IS NOT NULL), 0) AS n_served",
        *(
            f"try_divide(sum(total_{metric}), sum(n)) AS {mean_col}"
            for metric, mean_col in MEAN_METRIC_NAMES.items()
        ),
        "try_divide(count(n) FILTER (WHERE in_catalog), count(in_catalog)) AS coverage",
    )


def compute_rating_error(scored: DataFrame) -> DataFrame:
    """Return one row with the number of test ratings and the RMSE and MAE of `score`."""
    return scored.selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(score - rating, 2))) AS rmse",
        "avg(abs(score - rating)) AS mae",
    )
