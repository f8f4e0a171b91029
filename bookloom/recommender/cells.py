"""An item index that clusters similar item vectors into cells, each with bounds on the scores of its items."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from bookloom.functions.draws import SEED
from bookloom.operators.matrices import matrix_to_lists, lists_to_matrix
from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import materialize

# Each cell is scored with one matrix multiplication, which is inefficient for fewer items than this.
MIN_CELL_ITEMS = 128

# The index has at most twice this many cells, which limits the size of the broadcast cell bounds.
MAX_CLUSTERS = 4_096

BOUNDS_COLUMNS = ["cell", "centre", "low", "high", "radius"]
CELL_SCHEMA = (
    "cell bigint, item_ids array<string>, terms array<double>, "
    "centre array<double>, low array<double>, high array<double>, radius double"
)


def build_cells(items: DataFrame, n_items: int) -> DataFrame:
    """Return one row per cell with its sorted `item_ids`, their flattened `terms` (bias, then factors) and its bounds."""
    items = items.selectExpr(
        "item_id", "bias", "array_prepend(factors, bias) AS terms", "0L AS cell"
    )
    n_clusters = min(n_items // MIN_CELL_ITEMS, 2 * math.isqrt(n_items), MAX_CLUSTERS)
    if n_clusters > 1 and not items.isEmpty():
        vectors = materialize(items.withColumn("features", array_to_vector("terms")))
        clustered = (
            KMeans(k=n_clusters, seed=SEED, maxIter=8, initMode="random")
            .fit(vectors)
            .transform(vectors)
        )
        # Split large clusters by bias to cap the cell size, which also tightens the score bounds.
        numbered = with_window_columns(
            materialize(clustered.drop("features")),
            ["prediction"],
            ["bias", "item_id"],
            number="n",
        )
        bucket_expr = f"(n - 1) DIV {2 * n_items // n_clusters}"
        items = numbered.withColumn(
            "cell", expr(f"{bucket_expr} * {MAX_CLUSTERS} + prediction")
        )
    cells = items.groupBy("cell").agg(
        sort_array(collect_list(struct("item_id", "terms"))).alias("items")
    )
    return cells.selectExpr(
        "cell", "items.item_id AS item_ids", "flatten(items.terms) AS terms"
    ).mapInArrow(_add_cell_bounds, CELL_SCHEMA)


def compute_score_bounds(
    cell_bounds: pa.Table, user_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid score and an upper bound on item scores for each user vector and cell.

    A user vector is 1 followed by the user's factors. The upper bound is the tighter of the bounds from the
    cell's bounding box and bounding sphere.
    """
    centroids, low, high = (
        lists_to_matrix(cell_bounds[name], user_vectors.shape[1])
        for name in ("centre", "low", "high")
    )
    centroid_scores = user_vectors @ centroids.T
    box_bound = (
        np.maximum(user_vectors, 0) @ high.T + np.minimum(user_vectors, 0) @ low.T
    )
    radius_margin = np.outer(
        np.linalg.norm(user_vectors[:, 1:], axis=1), cell_bounds["radius"].to_numpy()
    )
    return centroid_scores, np.minimum(
        box_bound, centroid_scores + high[:, 0] - centroids[:, 0] + radius_margin
    )


def _add_cell_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_matrices = [
            terms.values.to_numpy().reshape(len(ids), -1)
            for ids, terms in zip(batch["item_ids"], batch["terms"])
        ]
        for name, agg_fn in (("centre", np.mean), ("low", np.min), ("high", np.max)):
            batch = batch.append_column(
                name,
                matrix_to_lists(
                    np.stack([agg_fn(terms, axis=0) for terms in cell_matrices])
                ),
            )
        radii = [
            np.linalg.norm((terms - terms.mean(axis=0))[:, 1:], axis=1).max()
            for terms in cell_matrices
        ]
        yield batch.append_column("radius", pa.array(radii))
