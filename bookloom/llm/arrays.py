"""NumPy views of Arrow batches for vectorized byte access, word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def get_utf8_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of about `max_size` bytes or list items of `column`. Rows are never split."""
    for batch in batches:
        values = batch[column]
        offsets = (
            values.offsets.to_numpy()
            if pa.types.is_list(values.type)
            else get_utf8_buffers(values)[1]
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, int(offsets[start]) + max_size)),
                start + SLICE_ROWS,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened item, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_value_changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values whose output bits appear independent."""
    values = values ^ (values >> 30)
    values *= MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_not_space(data: np.ndarray) -> np.ndarray:
    return ~is_space(data)


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ASCII alphanumerics and of non-ASCII characters, except symbols in U+0080-00BF and U+2000-2FFF."""
    mask = is_ascii_alphanumeric(data) | (data >= 0x80)
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes),
            False,
            mode="clip",
        )
    return mask


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes and byte spans for a batch of texts. Text `i` has the words in `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class PolynomialHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of a sequence from a single prefix sum."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = self._running_sums(values)
        lengths = (ends - starts).astype(np.uint64)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
            + (lengths << 32)
        )

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return the rolling hash of each full sliding window of `width` values."""
        prefix_sums = self._running_sums(values)
        n_windows = max(len(values) - width + 1, 0)
        return mix64(
            (prefix_sums[width:] - prefix_sums[:n_windows]) * self._inverses[:n_windows]
        )

    def words(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> TokenizedTexts:
        data, offsets = get_utf8_buffers(texts)
        in_word = is_word_byte(data)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return TokenizedTexts(
            self.spans(data, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def _running_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            capacity = len(values) * 5 // 4
            self._powers = np.cumprod(np.full(capacity, GOLDEN_GAMMA, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums)


@dataclass(frozen=True)
class HashMultisets:
    """One multiset of 48-bit hashes per row of a slice, stored as sorted keys with the row index in the top 16 bits."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row_indices: np.ndarray, hashes: np.ndarray) -> HashMultisets:
        keys = np.sort((row_indices.astype(np.uint64) << 48) | (hashes >> 16))
        run_starts = np.flatnonzero(flag_value_changes(keys))
        return cls(keys[run_starts], np.diff(run_starts, append=len(keys)))

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> 48).view(np.int64)

    @property
    def elements(self) -> np.ndarray:
        return self.keys & ((1 << 48) - 1)
