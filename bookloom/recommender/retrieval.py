"""Top-k retrieval for a latent factor model, without scoring the whole catalog.

A user's candidates are the items rated by other users but not by them. The search first scores the user's most
promising cell of the model's index, then only the cells whose upper bound reaches the current k-th best score.
Each cell is scored with one matrix product, so no step produces a row per user-item pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence

from bookloom.operators.matrices import lists_to_matrix, split_batch
from bookloom.operators.ordering import top_k
from bookloom.recommender.cells import BOUNDS_COLUMNS, compute_score_bounds
from bookloom.recommender.model import RatingModel
from bookloom.recommender.rankings import DEFAULT_TOP_K
from bookloom.runtime import materialize

# The index is broadcast up to this many items. Above that, users are shuffled to their candidate cells.
MAX_BROADCAST_ITEMS = 200_000
MAX_USERS_PER_GROUP = 100_000

# Allows for floating-point error when comparing a cell's upper bound with a score.
BOUND_MARGIN = 1e-9

SEARCH_RESULT_SCHEMA = (
    "user_id bigint, rank bigint, item_id string, merit double, bias double"
)


def retrieve_top_items(
    model: RatingModel, k: int = DEFAULT_TOP_K, tolerance: float = 0.0
) -> DataFrame:
    """Return `user_id`, `rank`, `item_id` and `score` for each user's top `k` candidates.

    No pruned item scores more than `tolerance` above the last item returned, so a tolerance of 0 is exact.
    """
    users = model.users.select("user_id", "bias", "factors", "rated")
    if model.items.n_rows <= MAX_BROADCAST_ITEMS:
        broadcast_index = users.sparkSession.sparkContext.broadcast(
            model.index().toArrow().sort_by("cell")
        )
        results = users.mapInArrow(
            lambda batches: _search_cells(broadcast_index.value, batches, k, tolerance),
            SEARCH_RESULT_SCHEMA,
        )
    else:
        results = _search_with_shuffle(users, materialize(model.index()), k, tolerance)
    return results.select(
        "user_id",
        "rank",
        "item_id",
        (model.mean + col("bias") + col("merit")).alias("score"),
    )


def _search_with_shuffle(
    users: DataFrame, cells: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Run the search as two shuffle passes, for an index too large to broadcast.

    To limit skew on popular cells, users are salted into groups and each cell is replicated per group.
    """
    extents = users.sparkSession.sparkContext.broadcast(
        cells.select(BOUNDS_COLUMNS).toArrow().sort_by("cell")
    )
    n_groups = max(1, math.ceil(users.count() / MAX_USERS_PER_GROUP))
    replicated_cells = cells.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    ).groupBy("cell", "group")

    def search_cell(cell_users: pa.Table, cell: pa.Table) -> pa.Table:
        result_batches = list(
            _search_cells(cell, cell_users.to_batches(), k, tolerance)
        )
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    def run_search_pass(query_users: DataFrame) -> DataFrame:
        user_cells = query_users.mapInArrow(
            partial(_select_candidate_cells, extents),
            f"{query_users.schema.toDDL()}, cell bigint",
        )
        salted_users = user_cells.withColumn(
            "group", pmod(F.hash("user_id"), n_groups)
        ).groupBy("cell", "group")
        return salted_users.cogroup(replicated_cells).applyInArrow(
            search_cell, SEARCH_RESULT_SCHEMA
        )

    sort_order = [desc("merit"), "item_id"]
    first_pass = materialize(run_search_pass(users))
    thresholds = first_pass.filter(col("rank") == k).select(
        "user_id", (col("merit") + tolerance).alias("to_beat")
    )
    second_pass = run_search_pass(
        users.join(thresholds, "user_id", "left").fillna({"to_beat": -math.inf})
    )
    return top_k(first_pass.unionByName(second_pass), ["user_id"], sort_order, k)


def _build_query_vectors(users: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([np.ones(len(users)), lists_to_matrix(users["factors"], -1)])


def _select_candidate_cells(
    extents: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per user and cell to score.

    Selects the cell with the highest estimated score or, if there is a `to_beat` column, all other cells
    whose upper bound reaches that threshold.
    """
    cells = extents.value
    for users in (
        chunk
        for batch in batches
        if len(cells)
        for chunk in split_batch(batch, 16 * len(cells))
    ):
        estimates, upper_bounds = compute_score_bounds(
            cells, _build_query_vectors(users)
        )
        # Round so that both passes agree on the best cell, regardless of how users are batched.
        is_selected = np.round(estimates, 6).argmax(axis=1)[:, None] == np.arange(
            len(cells)
        )
        if "to_beat" in users.schema.names:
            is_selected = ~is_selected & (
                upper_bounds + BOUND_MARGIN >= users["to_beat"].to_numpy()[:, None]
            )
        rows, columns = np.nonzero(is_selected)
        yield users.take(rows).append_column(
            "cell", pa.array(cells["cell"].to_numpy()[columns])
        )


def _search_cells(
    cells: pa.Table, batches: Iterator[pa.RecordBatch], k: int, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top `k` unrated items within the given cells."""
    if not len(cells):
        return
    ids = pc.list_flatten(cells["item_ids"]).combine_chunks()
    sizes = pc.list_value_length(cells["item_ids"]).to_numpy()
    terms = pc.list_flatten(cells["terms"]).to_numpy().reshape(len(ids), -1)
    offsets = np.cumsum(sizes) - sizes
    id_order = pc.rank(ids).to_numpy()
    for users in (
        chunk
        for batch in batches
        for chunk in split_batch(batch, max(len(cells), sizes.max()))
    ):
        buffer = _TopKBuffer(users, ids, id_order, k)
        estimates, upper_bounds = compute_score_bounds(cells, buffer.tastes)
        best_cell = estimates.argmax(axis=1)
        for cell, (start, size) in enumerate(zip(offsets, sizes)):
            buffer.offer(
                np.flatnonzero(best_cell == cell), start, terms[start : start + size]
            )
        for cell, (start, size) in enumerate(zip(offsets, sizes)):
            can_improve = (best_cell != cell) & (
                upper_bounds[:, cell] + BOUND_MARGIN >= buffer.merits[:, -1] + tolerance
            )
            buffer.offer(
                np.flatnonzero(can_improve), start, terms[start : start + size]
            )
        rows, positions = np.nonzero(np.isfinite(buffer.merits))
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(rows),
                "rank": positions + 1,
                "item_id": ids.take(buffer.items[rows, positions]),
                "merit": buffer.merits[rows, positions],
                "bias": users["bias"].take(rows),
            }
        )


class _TopKBuffer:
    """Running top-k items for a batch of users.

    `tastes` holds the query vectors, `items` the top items as indices into `ids`, and `merits` their scores
    excluding the global mean and the user bias.
    """

    def __init__(
        self, users: pa.RecordBatch, ids: pa.Array, id_order: np.ndarray, k: int
    ):
        self.tastes = _build_query_vectors(users)
        self._id_order = id_order
        self.merits = np.full((len(users), k), -np.inf)
        self.items = np.zeros((len(users), k), int)
        rated_indices = (
            pc.index_in(users["rated"].flatten(), ids).fill_null(-1).to_numpy()
        )
        order = np.argsort(rated_indices)
        self._rated = rated_indices[order]
        self._raters = pc.list_parent_indices(users["rated"]).to_numpy()[order]

    def offer(self, rows: np.ndarray, start: int, terms: np.ndarray) -> None:
        """Score the item block beginning at `start` for the users in `rows`, and merge unrated items into their top k."""
        if not len(rows):
            return
        scores = self.tastes[rows] @ terms.T
        block_slice = slice(*np.searchsorted(self._rated, [start, start + len(terms)]))
        row_positions = np.minimum(
            np.searchsorted(rows, self._raters[block_slice]), len(rows) - 1
        )
        is_scored = rows[row_positions] == self._raters[block_slice]
        scores[
            row_positions[is_scored], self._rated[block_slice][is_scored] - start
        ] = -np.inf

        while len(rows):
            best_idx = scores.argmax(axis=1)
            best_scores = scores[np.arange(len(rows)), best_idx]
            wins_tie = np.isfinite(best_scores) & (
                self._id_order[start + best_idx] < self._id_order[self.items[rows, -1]]
            )
            in_top_k = np.where(
                best_scores == self.merits[rows, -1],
                wins_tie,
                best_scores > self.merits[rows, -1],
            )
            rows = rows[in_top_k]
            scores = scores[in_top_k]
            best_idx = best_idx[in_top_k]
            self.merits[rows, -1], self.items[rows, -1] = (
                best_scores[in_top_k],
                start + best_idx,
            )
            order = np.lexsort((self._id_order[self.items[rows]], -self.merits[rows]))
            self.merits[rows], self.items[rows] = (
                self.merits[rows[:, None], order],
                self.items[rows[:, None], order],
            )
            scores[np.arange(len(rows)), best_idx] = -np.inf
