"""Byte-pair merging on contiguous rank arrays (BPE: Sennrich, Haddow and Birch, ACL 2016).

A short word is stored as a row of parts and a row with the merge rank of each adjacent pair. Each step merges the
lowest-ranked pair and recomputes the ranks on both sides. Steps are vectorized: all words with the same number
of parts are processed as rows of one matrix, and are then batched with the words that are one part shorter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from bookloom.llm.arrays import lengths_to_offsets

# Scanning is quadratic in word length, so longer words use a min-heap of candidate merges instead.
MAX_SCANNED_PARTS = 64
NO_MERGE = np.iinfo(np.int32).max
DELETED = -1


class MergeTable:
    """A tokenizer's merge rules as `(left id, right id, merged id)`, ordered from highest to lowest priority."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        left, right, merged = np.array(list(merges), np.int64).reshape(-1, 3).T
        self._rank_of = dict(zip((left << 32 | right).tolist(), range(len(merged))))
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), NO_MERGE], np.int32)
        self._merged = merged.astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merges to concatenated words of the given lengths.

        Each word keeps its original range in the output, with unused slots set to `DELETED`.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.full(len(symbols), DELETED, np.int32)
        is_long = lengths > MAX_SCANNED_PARTS
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens[start : start + length] = self._merge_long(
                symbols[start : start + length].tolist()
            )

        max_width = lengths[~is_long].max(initial=0)
        active_starts = starts[:0]
        parts = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_parts = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_parts.shape, NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            active_starts, parts, ranks = map(
                np.concatenate,
                ((active_starts, new_starts), (parts, new_parts), (ranks, new_ranks)),
            )

            merge_positions = ranks.argmin(axis=1)
            is_done = (
                ranks[np.arange(len(merge_positions)), merge_positions] == NO_MERGE
            )
            tokens[active_starts[is_done, None] + np.arange(width)] = parts[is_done]
            active_starts, (parts, ranks) = active_starts[~is_done], self._delete(
                parts[~is_done], ranks[~is_done], merge_positions[~is_done]
            )
        return tokens

    def _delete(
        self, parts: np.ndarray, ranks: np.ndarray, merge_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's part at `merge_positions` with the next part, and recompute the adjacent ranks."""
        n_words, width = parts.shape
        rows = np.arange(n_words)
        parts[rows, merge_positions] = self._merged[ranks[rows, merge_positions]]
        ranks[rows, merge_positions] = NO_MERGE
        keep_mask = np.arange(width) != merge_positions[:, None] + 1
        parts = parts[keep_mask].reshape(n_words, width - 1)
        ranks = ranks[keep_mask].reshape(n_words, width - 1)
        for pair_positions in (merge_positions - 1, merge_positions):
            in_bounds = (pair_positions >= 0) & (pair_positions < width - 2)
            row = rows[in_bounds]
            left = pair_positions[in_bounds]
            ranks[row, left] = self._rank(parts[row, left], parts[row, left + 1])
        return parts, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_long(self, parts: list[int]) -> list[int]:
        next_pos = list(range(1, len(parts) + 1))
        prev_pos = list(range(-1, len(parts)))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or parts[pos] == DELETED or next_pos[pos] == len(parts):
                return NO_MERGE
            return self._rank_of.get(parts[pos] << 32 | parts[next_pos[pos]], NO_MERGE)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(parts)))
        while heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                parts[pos], parts[next_pos[pos]] = int(self._merged[rank]), DELETED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(pair_pos), pair_pos))
        return parts
