"""Tests for item-based k-NN package recommendations. All ratings and bookings are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from bookloom.operators import joins
from bookloom.plans import baselines
from bookloom.recommender import neighbours
from tests.support import (
    assert_same_rows,
    make_booking_row,
    create_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("max_broadcast_rows", [1, joins.MAX_BROADCAST_ROWS])
def test_users_per_partition_stays_bounded(spark, monkeypatch, max_broadcast_rows):
    rows = [
        (user, f"i{(user + offset) % 12}", 1.0 + user % 5)
        for user in range(1_200)
        for offset in (0, 1, 3)
    ]
    ratings_df = create_df(spark, rows, "user_id bigint, item_id string, rating double")
    expected = neighbours.best_by_neighbours(ratings_df).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(neighbours, "MAX_VOTES_PER_TASK", 50 * 3 * 11, raising=False)
    recommendations = (
        neighbours.best_by_neighbours(ratings_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(recommendations.drop_columns("task"), expected)
    assert recommendations.to_pandas().groupby("task").user_id.nunique().max() < 2 * 50


def test_comparison_ranks_only_evaluated_users_with_similarities_from_all_users(
    spark, tmp_path, monkeypatch
):
    train_pairs = [(1, "solo"), (2, "solo"), (2, "duo"), (3, "duo")]
    bookings = [
        make_booking_row(n, *pair, "2024-05-01") for n, pair in enumerate(train_pairs)
    ]
    bookings.append(make_booking_row(9, 1, "duo", "2025-05-01"))
    captured_dfs = []
    original_best_by_neighbours = neighbours.best_by_neighbours

    def spy_best_by_neighbours(*args, **kwargs):
        captured_dfs.append(original_best_by_neighbours(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(neighbours, "best_by_neighbours", spy_best_by_neighbours)
    baselines.compare_recommenders(spark, write_tables(tmp_path, bookings=bookings))
    assert [collect_sorted_rows(df) for df in captured_dfs] == [[(1, 1, "duo", 0.5)]]
