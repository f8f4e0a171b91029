"""Item-based collaborative filtering: item similarities and the recommendations derived from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from bookloom.operators.joins import Dimension
from bookloom.operators.matrices import MAX_CELLS, split_batch
from bookloom.operators.ordering import order_by_score_desc, top_k
from bookloom.recommender.rankings import DEFAULT_TOP_K
from bookloom.runtime import choose_bounded_partition_count, materialize

N_NEIGHBOURS = 10

# Each task holds all its users' candidates in memory, so the task count scales with the number of
# votes (one per rating and neighbour).
MIN_RATINGS_PER_TASK = 100_000
MAX_VOTES_PER_TASK = 1_000_000


def find_similar_items(ratings: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return each item's `k` nearest neighbours by cosine similarity of their user sets.

    `n_shared` is the number of users in common. Item pairs are never exploded per user: each task multiplies
    its user-item matrix by its transpose and only the partial co-occurrence counts are shuffled, so a user
    who rated the whole catalog costs no more rows than any other.
    """
    baskets = (
        ratings.groupBy("user_id")
        .agg(collect_list("item_id").alias("items"))
        .select("items")
    )
    partial_counts = baskets.mapInArrow(
        _count_cooccurrences, "item_id string, similar_id string, n_shared bigint"
    )
    counts = materialize(
        partial_counts.groupBy("item_id", "similar_id").agg(
            F.sum("n_shared").alias("n_shared")
        )
    )
    item_counts = counts.filter("item_id = similar_id")
    pairs = (
        counts.filter("item_id != similar_id")
        .join(item_counts.selectExpr("similar_id", "n_shared AS n_other"), "similar_id")
        .join(item_counts.selectExpr("item_id", "n_shared AS n_own"), "item_id")
        .withColumn(
            "similarity", expr("n_shared / sqrt(CAST(n_own AS double) * n_other)")
        )
    )
    neighbours = top_k(
        pairs, ["item_id"], order_by_score_desc("similarity", "similar_id"), k
    )
    return neighbours.select("item_id", "rank", "similar_id", "n_shared", "similarity")


def best_by_neighbours(
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    n_neighbours: int = N_NEIGHBOURS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top `k` unrated items among the neighbours of the items they rated.

    A candidate's score is the sum of rating times similarity over the rated items it is a neighbour of.
    If `users` is given, only those users get recommendations. Similarities are always computed from all
    `ratings`, which should be materialized.
    """
    neighbours = Dimension.of(
        find_similar_items(ratings, n_neighbours)
        .groupBy("item_id")
        .agg(collect_list(struct("similar_id", "similarity")).alias("nearest"))
    )
    n_votes = ratings.count() * min(n_neighbours + 1, neighbours.n_rows)
    n_tasks = choose_bounded_partition_count(
        ratings.sparkSession, n_votes, MIN_RATINGS_PER_TASK, MAX_VOTES_PER_TASK
    )
    target_ratings = (
        ratings if users is None else ratings.join(users, "user_id", "left_semi")
    )
    # Partition by user before the fan-out to avoid a shuffle after it. Each rated item also emits
    # a row for itself with a null similarity, which flags it as already rated.
    votes = neighbours.join_partitioned(
        target_ratings, "item_id", "user_id", n_tasks
    ).selectExpr(
        "user_id",
        "rating",
        "inline(array_append(nearest, struct(item_id AS similar_id, double(NULL) AS similarity)))",
    )
    candidates = votes.groupBy("user_id", col("similar_id").alias("item_id")).agg(
        expr("sum(rating * similarity) AS score"),
        expr("bool_or(similarity IS NULL) AS rated"),
    )
    top_items = top_k(
        candidates.filter("NOT rated"),
        ["user_id"],
        order_by_score_desc("score", "item_id"),
        k,
    )
    return top_items.select("user_id", "rank", "item_id", "score")


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for users in split_batch(batch, len(batch["items"].flatten().unique())):
            encoded_items = users["items"].flatten().dictionary_encode()
            item_ids = encoded_items.dictionary
            interactions = np.zeros((len(users), len(item_ids)), dtype=np.float32)
            interactions[
                pc.list_parent_indices(users["items"]).to_numpy(),
                encoded_items.indices.to_numpy(),
            ] = 1
            block_size = max(1, MAX_CELLS // len(item_ids))
            for start in range(0, len(item_ids), block_size):
                cooccurrences = (
                    interactions[:, start : start + block_size].T @ interactions
                )
                rows, columns = np.nonzero(cooccurrences)
                n_shared = cooccurrences[rows, columns].astype(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": item_ids.take(rows + start),
                        "similar_id": item_ids.take(columns),
                        "n_shared": n_shared,
                    }
                )
