"""Tests for the external suffix sort and its disk-backed priority queue against in-memory sorting."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookloom.llm.induced_sort import iter_sorted_suffixes
from bookloom.llm.spill import DiskPriorityQueue, spill_to_disk_array

REPEAT_UNITS = [b"\0", b"a", b"\xff", b"ab", b"aab", b"ba\0"]


def assert_matches_naive_suffix_sort(text, max_lcp, block_size):
    blocks = iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, block_size)
    actual = [
        pair
        for positions, lcps in blocks
        for pair in zip(positions.tolist(), lcps.tolist())
    ]
    order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    prefixes = [b"", *(text[pos : pos + max_lcp] for pos in order)]
    assert actual == [
        (pos, len(os.path.commonprefix(pair)))
        for pos, pair in zip(order, zip(prefixes, prefixes[1:]))
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from(REPEAT_UNITS), st.integers(1, 9)), max_size=30),
    st.sampled_from([1, 5, 40]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort_on_repetitive_texts(
    runs, max_lcp, block_size
):
    assert_matches_naive_suffix_sort(
        b"".join(unit * n_repeats for unit, n_repeats in runs) * 2, max_lcp, block_size
    )


@pytest.mark.parametrize("block_size", [8, 4096])
def test_handles_deep_recursion_on_fibonacci_word(block_size):
    prev_word, word = b"a", b"ab"
    while len(word) < 1500:
        prev_word, word = word, word + prev_word
    assert_matches_naive_suffix_sort(word, 100, block_size)


def test_peak_memory_stays_below_input_size():
    rng = np.random.default_rng(1)
    text = spill_to_disk_array(
        (rng.integers(97, 105, 1 << 16) for _ in range(48)), np.uint8
    )
    tracemalloc.start()
    n_suffixes = sum(
        len(positions)
        for positions, _ in iter_sorted_suffixes(text, 16, block_size=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(text) > peak_bytes


def test_queue_preserves_insertion_order_across_spills():
    values = np.arange(5000)
    with DiskPriorityQueue(values.dtype, block_size=7) as queue:
        for batch in np.split(values, 100):
            queue.push(batch % 3, batch)
        assert np.concatenate(list(queue.drain(1))).tolist() == values[1::3].tolist()
        assert (
            np.concatenate(list(queue.drain_backwards(2))[::-1]).tolist()
            == values[2::3].tolist()
        )
        assert not list(queue.drain(1))
