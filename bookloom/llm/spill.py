"""Arrays and a priority queue backed by the executor's local disk.

The files are stored alongside Spark's own spill files. They are anonymous, private to one task and deleted when
it ends, so losing an executor only requires retrying its tasks.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

from bookloom.llm.arrays import flag_value_changes

# Number of blocks a queue buffers in memory before spilling to disk.
BUFFERED_BLOCKS = 16


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def memory_map_file(file: BinaryIO, dtype: np.dtype) -> np.ndarray:
    """Return the file's contents as a memory-mapped array and close the file."""
    with file:
        file.flush()
        return (
            np.asarray(np.memmap(file, dtype, "r+"))
            if file.seek(0, os.SEEK_END)
            else np.zeros(0, dtype)
        )


def spill_to_disk_array(blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    file = create_spill_file()
    for block in blocks:
        file.write(np.ascontiguousarray(block, dtype))
    return memory_map_file(file, dtype)


def create_disk_zeros(length: int, dtype: np.dtype) -> np.ndarray:
    file = create_spill_file()
    file.truncate(length * np.dtype(dtype).itemsize)
    return memory_map_file(file, dtype)


def iter_blocks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


class DiskPriorityQueue:
    """A disk-backed priority queue of fixed-size records with small integer priorities, FIFO within each priority.

    Each priority has an in-memory buffer and a list of extents in a shared file, so all disk I/O is in blocks.
    """

    def __init__(self, dtype: np.dtype, block_size: int):
        self._dtype = dtype
        self._block_bytes = block_size * dtype.itemsize
        self._buffers: dict[int, bytearray] = defaultdict(bytearray)
        self._extents: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._n_buffered = 0
        self._file = create_spill_file()

    def __enter__(self) -> DiskPriorityQueue:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        order = np.argsort(priorities, kind="stable")
        priorities = priorities.take(order)
        record_bytes = records.take(order).view(np.uint8).data
        starts = np.flatnonzero(flag_value_changes(priorities))
        byte_offsets = [*(starts * self._dtype.itemsize).tolist(), len(record_bytes)]
        for priority, start, end in zip(
            priorities[starts].tolist(), byte_offsets, byte_offsets[1:]
        ):
            self._buffers[priority] += record_bytes[start:end]
        self._grown_by(len(record_bytes))

    def append(self, priority: int, records: np.ndarray) -> None:
        self._buffers[priority] += records.view(np.uint8).data
        self._grown_by(records.nbytes)

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Pop the records of one priority in blocks, oldest first, including any added during iteration."""
        extents = self._extents[priority]
        while extents or self._buffers[priority]:
            yield (
                self._read(*extents.popleft())
                if extents
                else self._unbuffer(priority, slice(self._block_bytes))
            )

    def drain_backwards(self, priority: int) -> Iterator[np.ndarray]:
        """Pop the records of one priority, newest block first. Records within a block stay in insertion order."""
        while self._buffers[priority]:
            yield self._unbuffer(priority, slice(-self._block_bytes, None))
        while self._extents[priority]:
            yield self._read(*self._extents[priority].pop())

    def _grown_by(self, n_bytes: int) -> None:
        self._n_buffered += n_bytes
        if self._n_buffered <= BUFFERED_BLOCKS * self._block_bytes:
            return
        self._file.seek(0, os.SEEK_END)
        for priority, buffer in self._buffers.items():
            for block in iter_blocks(memoryview(buffer), self._block_bytes):
                self._extents[priority].append(
                    (self._file.tell(), self._file.write(block))
                )
        self._buffers.clear()
        self._n_buffered = 0

    def _unbuffer(self, priority: int, byte_range: slice) -> np.ndarray:
        block = self._buffers[priority][byte_range]
        del self._buffers[priority][byte_range]
        self._n_buffered -= len(block)
        return np.frombuffer(block, self._dtype)

    def _read(self, offset: int, n_bytes: int) -> np.ndarray:
        block = np.empty(n_bytes, np.uint8)
        self._file.seek(offset)
        self._file.readinto(block)
        return block.view(self._dtype)
