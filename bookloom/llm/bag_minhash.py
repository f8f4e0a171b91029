"""BagMinHash (Ertl, KDD 2018): signatures whose collision probability equals the weighted Jaccard similarity.

Weights are discretized into unit levels. Each level of each element has a unit-rate Poisson process whose
points are assigned to random signature components. Each component keeps the earliest point over all levels up
to the element's weight. Two bags collide on a component if and only if the earliest point of their union
belongs to both.

To avoid iterating over every level, a single process covers each of the ranges (0, 1], (1, 2], (2, 4], (4, 8]
and so on, and each point uses random bits to descend the range's binary tree to its level. A process terminates
once its time exceeds that of every component, so most elements of a large bag sample only one point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from bookloom.llm.arrays import (
    GOLDEN_GAMMA,
    HashMultisets,
    PolynomialHasher,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)

MAX_POINTS_PER_STEP = 64
LEVELS_PER_BLOCK = 1024


def build_shingle_bags(
    texts: pa.Array, shingle_size: int, hasher: PolynomialHasher
) -> HashMultisets:
    """Count the shingles of `shingle_size` words in each text. A shorter text is treated as a single shingle."""
    words = hasher.words(texts)
    n_shingles = np.maximum(words.counts - shingle_size + 1, 1)
    row_indices = lengths_to_parent_indices(n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_size, words.offsets[1:][row_indices])
    return HashMultisets.of(row_indices, hasher.spans(words.hashes, starts, ends))


def compute_minhash_signatures(
    bags: HashMultisets, n_bags: int, signature_size: int
) -> np.ndarray:
    """Return one row of `signature_size` components per bag, each holding the 32-bit tag of its earliest point."""
    n_ranges = np.frexp(bags.counts - 1)[1] + 1
    element_indices = lengths_to_parent_indices(n_ranges)
    depths = concat_ranges(0, n_ranges).astype(np.uint64)
    lower_bounds = (np.uint64(1) << depths) >> 1
    rates, level_limits = (
        np.maximum(lower_bounds, 1),
        bags.counts[element_indices].astype(np.uint64) - lower_bounds,
    )
    bag_indices, seeds, last_times = (
        bags.owners[element_indices],
        mix64(bags.elements[element_indices] | (depths << 48)),
        np.zeros(len(element_indices)),
    )

    # Pack each point with its float32 time in the high 32 bits and its tag in the low 32 bits.
    # The time's bit pattern preserves numeric order, so the minimum is the earliest point.
    min_points = np.full(n_bags * signature_size, np.iinfo(np.uint64).max)
    n_sampled = 0
    while len(seeds):
        n_points = min(max(n_sampled // 2, 1), MAX_POINTS_PER_STEP)
        random_bits = mix64(
            seeds
            + np.arange(n_sampled + 1, n_sampled + n_points + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        assignment_bits = mix64(random_bits)
        times = (
            last_times
            - np.cumsum(
                np.log(((random_bits >> 11) + 1).view(np.int64) * 2.0**-53), axis=0
            )
            / rates
        )
        points = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32) | (
            random_bits & 0xFFFFFFFF
        )
        components = bag_indices * signature_size + (
            (assignment_bits >> 32) * signature_size >> 32
        ).view(np.int64)
        is_within_weight = (assignment_bits & (rates - 1)) < level_limits
        np.minimum.at(
            min_points, components[is_within_weight], points[is_within_weight]
        )

        stop_thresholds = (
            min_points.reshape(n_bags, signature_size).max(axis=1) | 0xFFFFFFFF
        )
        active_indices = np.flatnonzero(points[-1] <= stop_thresholds[bag_indices])
        bag_indices, seeds, rates, level_limits, last_times = (
            array[active_indices]
            for array in (bag_indices, seeds, rates, level_limits, times[-1])
        )
        n_sampled += n_points
    return min_points.astype(np.uint32).reshape(n_bags, signature_size)


def weighted_jaccard(
    left: HashMultisets, right: HashMultisets, n_bags: int
) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity: the sum of minimum counts over the sum of maximum counts."""
    right_indices = np.minimum(
        np.searchsorted(right.keys, left.keys), len(right.keys) - 1
    )
    min_counts = np.where(
        right.keys[right_indices] == left.keys,
        np.minimum(left.counts, right.counts[right_indices]),
        0,
    )
    intersections = np.bincount(left.owners, min_counts, n_bags)
    total_weights = np.bincount(left.owners, left.counts, n_bags) + np.bincount(
        right.owners, right.counts, n_bags
    )
    return intersections / (total_weights - intersections)


def compute_similarity_matrix(
    bags: HashMultisets, n_bags: int, query_indices: np.ndarray
) -> np.ndarray:
    """Compute the weighted Jaccard similarity between each bag in `query_indices` and every bag.

    Each bag is encoded as a binary indicator vector over its elements' levels, so intersection sizes are dot
    products. Only levels that a query bag shares with another bag need a column.
    """
    element_indices = lengths_to_parent_indices(bags.counts)
    bag_indices = bags.owners[element_indices]
    level_ids, _ = pd.factorize(
        mix64(bags.elements)[element_indices].view(np.int64)
        + concat_ranges(0, bags.counts)
    )
    is_shared_level = (np.bincount(level_ids) > 1) & (
        np.bincount(level_ids, np.isin(bag_indices, query_indices)) > 0
    )
    bag_indices = bag_indices[is_shared_level[level_ids]]
    column_indices = (np.cumsum(is_shared_level) - 1)[
        level_ids[is_shared_level[level_ids]]
    ]

    intersections = np.zeros((len(query_indices), n_bags))
    for block_start in range(0, is_shared_level.sum(), LEVELS_PER_BLOCK):
        indicators = np.zeros(
            (n_bags, min(LEVELS_PER_BLOCK, is_shared_level.sum() - block_start)),
            np.float32,
        )
        in_block = (column_indices >= block_start) & (
            column_indices < block_start + LEVELS_PER_BLOCK
        )
        indicators[bag_indices[in_block], column_indices[in_block] - block_start] = 1
        intersections += indicators[query_indices] @ indicators.T
    total_weights = np.bincount(bags.owners, bags.counts, n_bags)
    intersections[np.arange(len(query_indices)), query_indices] = total_weights[
        query_indices
    ]
    return np.divide(
        intersections,
        total_weights[query_indices, None] + total_weights - intersections,
        out=intersections,
    )
