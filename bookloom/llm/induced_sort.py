"""External-memory induced suffix sorting (based on eSAIS: Bingmann, Fischer and Osipov, ALENEX 2013).

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An *LMS* suffix ("valley" in
method names) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an ascending scan of
a priority queue induces the order of all L-type suffixes, and a descending scan that of the S-type ones: each
dequeued suffix enqueues its predecessor. The LMS suffixes themselves are sorted by naming (ranking) the LMS
substrings and recursively sorting the suffixes of the reduced text.

Queues and arrays are stored on disk; only a few blocks of tuples are held in memory, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bookloom.llm.arrays import flag_value_changes, lengths_to_offsets, concat_ranges
from bookloom.llm.spill import (
    DiskPriorityQueue,
    iter_blocks,
    spill_to_disk_array,
    create_disk_zeros,
)

# `common` is the length of the longest common prefix (LCP) with the previous suffix in scan order.
SUFFIX_DTYPE = np.dtype([("position", "<i8"), ("symbol", "<i4"), ("common", "<i4")])
UNKNOWN = -1
UP, DOWN = 1, -1

BLOCK_SIZE = 1 << 15
SAMPLES_PER_BUCKET = 64


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, block_size: int = BLOCK_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of `(position, common)` for all suffixes of a byte array, in descending order.

    `common` is the LCP length with the previous suffix, in bytes, capped at `max_lcp`.
    """
    if len(text):
        level = _RecursionLevel(text, np.arange(257), block_size)
        for block, _ in level.induce(level.sorted_valleys(), max_lcp):
            yield block["position"], block["common"]


class _RecursionLevel:
    """The text at one recursion level. `cuts` partitions its alphabet into buckets, used as queue priorities.

    A bucket is either a single symbol, whose suffixes are streamed, or a symbol range with about one block of suffixes.
    """

    def __init__(self, text: np.ndarray, bucket_bounds: np.ndarray, block_size: int):
        self.text = text
        self.cuts = bucket_bounds
        self.block_size = block_size

    @classmethod
    def of_names(
        cls, names: np.ndarray, n_names: int, block_size: int
    ) -> _RecursionLevel:
        n_samples = len(names) // block_size * SAMPLES_PER_BUCKET
        sample = np.sort(
            names[np.random.default_rng(0).integers(len(names), size=n_samples)]
        )
        quantiles = sample[:: SAMPLES_PER_BUCKET // 2]
        frequent = quantiles[~flag_value_changes(quantiles)]
        return cls(
            names,
            np.unique(
                np.concatenate([[0, n_names], quantiles[::2], frequent, frequent + 1])
            ),
            block_size,
        )

    def sorted_valleys(self) -> np.ndarray:
        """Return the LMS positions in ascending suffix order."""
        lms_positions = spill_to_disk_array(self._find_valleys(), np.int64)
        if len(lms_positions) < 2:
            return lms_positions
        lms_descending = spill_to_disk_array(
            self._valleys_among(self.induce(lms_positions)), np.int64
        )
        names, n_names = self._name_stretches(lms_positions, lms_descending[::-1])
        if n_names < len(lms_positions):
            reduced_level = _RecursionLevel.of_names(names, n_names, self.block_size)
            sorted_blocks = reduced_level.induce(reduced_level.sorted_valleys())
            lms_descending = spill_to_disk_array(
                (lms_positions[block["position"]] for block, _ in sorted_blocks),
                np.int64,
            )
        return lms_descending[::-1]

    def induce(
        self, lms_positions: np.ndarray, max_lcp: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of all suffixes in descending order, each with a mask of its L-type suffixes.

        If `lms_positions` is not in suffix order, suffixes are only sorted by their prefix up to the next LMS position.
        """
        with DiskPriorityQueue(SUFFIX_DTYPE, self.block_size) as l_type_queue:
            with DiskPriorityQueue(SUFFIX_DTYPE, self.block_size) as seeds:
                for positions in iter_blocks(lms_positions, self.block_size):
                    self._push(seeds, positions, self.text[positions])
                for bucket, block, is_seed in self._sweep(seeds, UP, max_lcp):
                    l_type_queue.append(bucket, block.compress(~is_seed))
            for _, block, is_seed in self._sweep(l_type_queue, DOWN, max_lcp):
                yield block, is_seed

    def _sweep(
        self, seeds: DiskPriorityQueue, step: int, max_lcp: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Merge the seeds with the suffixes they induce, yielding `(bucket, block, is_seed)` in scan order."""
        prev_position = len(self.text) - 1
        with DiskPriorityQueue(SUFFIX_DTYPE, self.block_size) as queue:
            if step == UP:
                self._push(queue, np.array([prev_position]), self.text[prev_position:])
            is_first = True
            for bucket in range(len(self.cuts) - 1)[::step]:
                for block, is_seed, symbol_bound in self._pop(
                    queue, seeds, bucket, step
                ):
                    if max_lcp:
                        self._measure_unknown(block, prev_position, max_lcp)
                        block["common"][0] *= not is_first
                    prev_position, is_first = block["position"][-1], False
                    self._push_predecessors(queue, block, symbol_bound, step, max_lcp)
                    yield bucket, block, is_seed

    def _pop(
        self, queue: DiskPriorityQueue, seeds: DiskPriorityQueue, bucket: int, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield a bucket's blocks in order, each with its seed mask and the symbol bound for enqueuing predecessors."""
        first_symbol, last_symbol = (
            int(self.cuts[bucket]),
            int(self.cuts[bucket + 1]) - 1,
        )[::step]
        seed_blocks = (
            seeds.drain(bucket)
            if step == UP
            else map(_reverse_block, seeds.drain_backwards(bucket))
        )
        if first_symbol == last_symbol:
            yield from (
                (block, np.zeros(len(block), bool), last_symbol)
                for block in queue.drain(bucket)
            )
            yield from (
                (block, np.ones(len(block), bool), last_symbol + step)
                for block in seed_blocks
            )
            return
        queued_blocks = list(queue.drain(bucket))
        suffixes = np.frombuffer(b"".join([*queued_blocks, *seed_blocks]), SUFFIX_DTYPE)
        if len(suffixes):
            is_seed = np.arange(len(suffixes)) >= sum(map(len, queued_blocks))
            yield *self._induce_within(
                suffixes, is_seed, last_symbol, step
            ), last_symbol + step

    def _induce_within(
        self, suffixes: np.ndarray, is_seed: np.ndarray, last_symbol: int, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-symbol bucket in memory, including the suffixes it induces into the same bucket."""
        positions = [suffixes["position"]]
        keys = [2 * step * suffixes["symbol"].astype(np.int64) + is_seed]
        parents = [np.arange(len(suffixes))]
        n_suffixes = 0
        while len(positions[-1]):
            pred_keys = 2 * step * self.text[positions[-1] - 1].astype(np.int64)
            inducing = np.flatnonzero(
                (pred_keys <= 2 * step * last_symbol)
                & (pred_keys >= keys[-1])
                & (positions[-1] > 0)
            )
            parents.append(n_suffixes + inducing)
            n_suffixes += len(pred_keys)
            positions.append(positions[-1][inducing] - 1)
            keys.append(pred_keys[inducing])
        position, key, parent = map(np.concatenate, (positions, keys, parents))
        order = _compute_dequeue_order(key, parent, len(suffixes))
        key = key[order]
        return _build_suffix_block(position[order], step * (key >> 1), UNKNOWN), (
            key & 1
        ).astype(bool)

    def _push_predecessors(
        self,
        queue: DiskPriorityQueue,
        block: np.ndarray,
        symbol_bound: int,
        step: int,
        max_lcp: int,
    ) -> None:
        predecessors = block["position"] - 1
        symbols = self.text.take(predecessors)
        indices = np.flatnonzero(
            (symbols >= symbol_bound if step == UP else symbols <= symbol_bound)
            & (predecessors >= 0)
        )
        if not len(indices):
            return
        lcp = UNKNOWN
        if max_lcp:
            # For adjacent suffixes with the same first symbol, the LCP is 1 + the minimum LCP between their successors.
            indices = indices[np.argsort(symbols[indices], kind="stable")]
            min_lcp = np.minimum.reduceat(
                np.append(block["common"], np.int32(0)), indices + 1
            )
            lcp = np.where(
                flag_value_changes(symbols[indices]),
                UNKNOWN,
                np.minimum(np.roll(min_lcp, 1) + 1, max_lcp),
            )
        self._push(queue, predecessors[indices], symbols[indices], lcp)

    def _push(
        self,
        queue: DiskPriorityQueue,
        positions: np.ndarray,
        symbols: np.ndarray,
        lcp: np.ndarray | int = UNKNOWN,
    ) -> None:
        buckets = symbols
        if symbols.dtype != np.uint8:
            buckets = np.searchsorted(self.cuts[1:], symbols, "right").astype(
                np.min_scalar_type(len(self.cuts))
            )
        queue.push(buckets, _build_suffix_block(positions, symbols, lcp))

    def _measure_unknown(
        self, block: np.ndarray, prev_position: int, max_lcp: int
    ) -> None:
        """Compare the text directly to fill in LCPs that cannot be induced: at LMS suffixes and block boundaries."""
        indices = np.flatnonzero(block["common"] == UNKNOWN)
        left = np.where(indices > 0, block["position"][indices - 1], prev_position)
        right = block["position"][indices]
        remaining = len(self.text) - np.maximum(left, right)
        in_bounds = remaining >= max_lcp
        if in_bounds.any():
            windows = sliding_window_view(self.text, max_lcp)
            block["common"][indices[in_bounds]] = _find_first_mismatch(
                windows[left[in_bounds]], windows[right[in_bounds]]
            )
        for index, left_start, right_start, width in zip(
            indices[~in_bounds],
            left[~in_bounds],
            right[~in_bounds],
            remaining[~in_bounds],
        ):
            tails = (
                self.text[None, left_start : left_start + width],
                self.text[None, right_start : right_start + width],
            )
            block["common"][index] = _find_first_mismatch(*tails)[0]

    def _find_valleys(self) -> Iterator[np.ndarray]:
        """Yield LMS positions: the starts of equal-symbol runs whose symbol is smaller than in both adjacent runs."""
        run_starts = np.zeros(1, np.int64)
        for start in range(0, len(self.text), self.block_size):
            chunk = self.text[start : start + self.block_size + 1]
            run_starts = np.concatenate(
                [run_starts[-2:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])]
            )
            symbols = self.text[run_starts]
            yield run_starts[1:-1].compress(
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
            )

    def _valleys_among(
        self, blocks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        for block, is_l_type in blocks:
            s_type_suffixes = block.compress(~is_l_type)
            positions = s_type_suffixes["position"]
            yield positions.compress(
                (positions > 0)
                & (self.text.take(positions - 1) > s_type_suffixes["symbol"])
            )

    def _name_stretches(
        self, lms_positions: np.ndarray, lms_ascending: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the name (rank) of each LMS substring in text order, and the number of distinct names."""
        # LMS positions are never adjacent, so position // 2 is a unique slot. It holds the length, then the name.
        slots = create_disk_zeros(len(self.text) // 2 + 1, np.int32)
        for starts, ends in zip(
            iter_blocks(lms_positions[:-1], self.block_size),
            iter_blocks(lms_positions[1:], self.block_size),
        ):
            slots[starts >> 1] = ends - starts + 1
        n_names, last_start, last_length = 0, 0, UNKNOWN
        for starts in iter_blocks(lms_ascending, self.block_size):
            lengths = slots[starts >> 1]
            prev_starts = np.append(last_start, starts[:-1])
            is_new = lengths != np.append(last_length, lengths[:-1])
            same_length = np.flatnonzero(~is_new)
            positions = concat_ranges(starts[same_length], lengths[same_length])
            is_mismatch = (
                self.text[positions]
                != self.text[
                    positions
                    + np.repeat(
                        (prev_starts - starts)[same_length], lengths[same_length]
                    )
                ]
            )
            is_new[
                same_length[
                    np.searchsorted(
                        lengths_to_offsets(lengths[same_length]),
                        np.flatnonzero(is_mismatch),
                        "right",
                    )
                    - 1
                ]
            ] = True
            slots[starts >> 1] = n_names + np.cumsum(is_new) - 1
            n_names = n_names + int(is_new.sum())
            last_start = starts[-1]
            last_length = lengths[-1]
        return (
            spill_to_disk_array(
                (
                    slots[starts >> 1]
                    for starts in iter_blocks(lms_positions, self.block_size)
                ),
                np.int32,
            ),
            n_names,
        )


def _compute_dequeue_order(
    key: np.ndarray, parent: np.ndarray, n_initial: int
) -> np.ndarray:
    """Return the order in which a priority queue would dequeue the suffixes: by key, then by insertion order.

    The first `n_initial` suffixes are already enqueued in input order. The rest are enqueued when their parent is
    dequeued, so ties are broken by ancestor rank, doubling the ancestor distance in each pass (pointer jumping).
    """
    slots = np.arange(len(key))
    rank = np.empty(len(key), np.int64)
    ancestor = parent.copy()
    packed = np.sort((key << 31) | slots)
    unresolved = order = packed & ((1 << 31) - 1)
    is_group_start = flag_value_changes(packed >> 31) | np.roll(order < n_initial, 1)
    while len(slots):
        rank[unresolved] = np.maximum.accumulate(slots * is_group_start)
        slots = slots.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        unresolved = order[slots]
        rank_pairs = (rank[unresolved] << 31) | rank[ancestor[unresolved]]
        ancestor[unresolved] = ancestor[ancestor[unresolved]]
        pair_order = np.argsort(rank_pairs)
        order[slots] = unresolved = unresolved[pair_order]
        is_group_start = flag_value_changes(rank_pairs[pair_order])
    return order


def _build_suffix_block(
    positions: np.ndarray, symbols: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    block = np.empty(len(positions), SUFFIX_DTYPE)
    block["position"], block["symbol"], block["common"] = positions, symbols, lcp
    return block


def _reverse_block(block: np.ndarray) -> np.ndarray:
    """Reverse a block for the opposite scan direction, shifting each LCP to the other suffix of its pair."""
    return _build_suffix_block(
        block["position"][::-1],
        block["symbol"][::-1],
        np.append(UNKNOWN, block["common"][:0:-1]),
    )


def _find_first_mismatch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first differing column in each row, or the matrix width if the rows are equal."""
    is_mismatch = left != right
    first_index = is_mismatch.argmax(axis=1)
    return np.where(
        (first_index == 0) & ~is_mismatch[:, 0], is_mismatch.shape[1], first_index
    )
