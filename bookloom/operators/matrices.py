"""NumPy helpers for tasks that process Arrow batches of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a task's dense intermediate matrix.
MAX_CELLS = 4_000_000

# Small groups are stacked up to this many elements, so that the data stays in the CPU cache between steps.
MAX_STACK_CELLS = 65_536


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batch(batch: pa.RecordBatch, n_columns: int) -> list[pa.RecordBatch]:
    """Split a batch into chunks whose row count times `n_columns` stays within `MAX_CELLS`."""
    chunk_size = max(1, MAX_CELLS // max(1, n_columns))
    return [
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    ]


def build_normal_equations(
    group_ids: np.ndarray,
    features: np.ndarray,
    row_indices: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Build the weighted least-squares system `X'W[X y]` for each group 0, 1, ..., flattened to one row per group.

    Example `n` belongs to `group_ids[n]` and has the feature vector `features[row_indices[n]]`. Partial results
    for the same group can be summed.
    """
    systems = np.empty((group_ids.max() + 1, features.shape[1], features.shape[1] + 1))
    for batch_groups, stack in _stack_groups_by_size(
        group_ids, features, row_indices, targets, weights
    ):
        systems[batch_groups] = stack[:, :, :-1].mT @ stack
    return systems.reshape(len(systems), -1)


def solve_ridge(systems: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve each system from `build_normal_equations` with a per-coefficient L2 penalty."""
    stacked = systems.reshape(-1, len(penalties), len(penalties) + 1)
    return np.linalg.solve(stacked[:, :, :-1] + np.diag(penalties), stacked[:, :, -1:])[
        :, :, 0
    ]


def fit_ridge(
    group_ids: np.ndarray,
    features: np.ndarray,
    row_indices: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a ridge regression per group, for groups whose examples are all available locally.

    Equivalent to `build_normal_equations` followed by `solve_ridge`. A group with fewer examples than coefficients
    gets the same solution from the smaller dual system, which has one unknown per example.
    """
    solutions = np.empty((group_ids.max() + 1, len(penalties)))
    for batch_groups, stack in _stack_groups_by_size(
        group_ids, features, row_indices, targets, weights
    ):
        x = stack[:, :, :-1]
        y = stack[:, :, -1:]
        group_size = stack.shape[1]
        if group_size < len(penalties) and penalties.all():
            scaled = (x / penalties).mT
            solutions[batch_groups] = (
                scaled @ np.linalg.solve(x @ scaled + np.eye(group_size), y)
            )[:, :, 0]
        else:
            solutions[batch_groups] = solve_ridge(x.mT @ stack, penalties)
    return solutions


def _stack_groups_by_size(
    group_ids: np.ndarray,
    features: np.ndarray,
    row_indices: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized groups with their stacked `sqrt(W)[X y]` matrices, to vectorize across groups."""
    group_sizes = np.bincount(group_ids)
    # NumPy sorts integers of up to 16 bits in linear time.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(len(group_sizes))), kind="stable"
    )
    group_offsets = np.cumsum(group_sizes) - group_sizes
    padded = np.pad(features, ((0, 0), (0, 1)))
    for size in np.unique(group_sizes):
        same_size_groups = np.flatnonzero(group_sizes == size)
        batch_size = max(1, MAX_STACK_CELLS // max(1, size * padded.shape[1]))
        for start in range(0, len(same_size_groups), batch_size):
            batch_groups = same_size_groups[start : start + batch_size]
            example_indices = order[group_offsets[batch_groups, None] + np.arange(size)]
            stack = padded.take(row_indices[example_indices], axis=0)
            stack[:, :, -1] = targets[example_indices]
            stack *= np.sqrt(weights[example_indices, None])
            yield batch_groups, stack
