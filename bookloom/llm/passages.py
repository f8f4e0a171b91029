"""Exact, sharded substring deduplication with suffix arrays (the task of Lee et al., ACL 2022).

A *window* is any `min_bytes` consecutive bytes of a document. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so equal windows have equal anchors. A *segment* is a run of windows with the same anchor.

1. Count the anchors. A segment whose anchor is unique in the corpus can't contain a duplicate and isn't shuffled.
2. Deduplicate the remaining segments, keeping the earliest location of each, and partition them by anchor.
3. Sort each shard's suffixes on disk with `induced_sort`. A run of suffixes with a common prefix of `min_bytes`
   bytes contains every occurrence of one window, which identifies its first occurrence.
4. Remove from each document the bytes covered by windows that are not first occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from bookloom.llm.arrays import (
    PolynomialHasher,
    flag_value_changes,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches,
    find_true_runs,
    get_utf8_buffers,
)
from bookloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_dimension,
    stored,
    select_texts,
)
from bookloom.llm.induced_sort import iter_sorted_suffixes
from bookloom.llm.spill import (
    iter_blocks,
    create_disk_zeros,
    memory_map_file,
    create_spill_file,
)
from bookloom.runtime import get_shuffle_partitions

ANCHOR_SCHEMA = "anchor bigint, doc_id bigint, number int, echoes boolean"
SEGMENT_SCHEMA = "anchor bigint, content binary, doc_id bigint, start int"
FIRST_OCCURRENCE_SCHEMA = "doc_id bigint, start int, n_windows int"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

MAX_SEGMENT_WINDOWS = 256
SEGMENTS_PER_BLOCK = 8192
LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])

# Sorting a shard takes about 25 times its size in disk space, so shards are smaller than shuffle partitions.
SHARDS_PER_PARTITION = 4


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, hot_segments: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings are matched against the original input
    and never span documents. Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` byte
    spans and the `kept` bytes; a span boundary may split a UTF-8 character. Nothing is removed from null, empty
    or short texts. Null and duplicate ids are handled as in `deduplicate_by_doc_id`. Other columns are ignored.

    To mitigate skew, an anchor with more than `hot_segments` distinct segments is spread across all shards.
    This does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("A passage has at least two bytes.")
    corpus = deduplicate_by_doc_id(select_texts(docs))
    flagged_docs = corpus.join(
        stored(_find_unique_segments(corpus, min_bytes)), "doc_id", "left"
    )
    segments = stored(
        _deduplicate_segments(
            flagged_docs.mapInArrow(
                partial(_extract_shared_segments, width=min_bytes), SEGMENT_SCHEMA
            )
        )
    )
    first_occurrences = (
        _split_hot_anchors(segments, min_bytes, hot_segments)
        .repartition(
            SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), "anchor"
        )
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(
            partial(_find_first_occurrence_windows, width=min_bytes),
            FIRST_OCCURRENCE_SCHEMA,
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_windows")).alias("originals"))
    )
    return flagged_docs.join(stored(first_occurrences), "doc_id", "left").mapInArrow(
        partial(_remove_repeated_windows, width=min_bytes), RESULT_SCHEMA
    )


def _find_unique_segments(corpus: DataFrame, width: int) -> DataFrame:
    """Build a per-document bitmap, in 64-bit words, of the segments whose anchor is unique in the corpus."""
    anchors = corpus.mapInArrow(partial(_extract_anchors, width=width), ANCHOR_SCHEMA)
    is_unique = (count("*") == 1) & ~bool_or("echoes")
    anchor_locations = anchors.groupBy("anchor").agg(
        is_unique.alias("is_lone"),
        F.min("doc_id").alias("doc_id"),
        F.min("number").alias("number"),
    )
    grouped_by_word = anchor_locations.filter("is_lone").groupBy(
        "doc_id", shiftright("number", 6).alias("word")
    )
    bitmap = grouped_by_word.agg(
        expr("bit_or(shiftleft(1L, number % 64))").alias("bits")
    )
    return bitmap.groupBy("doc_id").agg(
        collect_list(struct("word", "bits")).alias("lone")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its earliest location."""
    # Pack the location into one decimal to allow hash aggregation; a struct would force a sort-based aggregate.
    scale = 1 << 31
    packed_location = col("doc_id").cast("decimal(19)") * scale + col("start")
    earliest = segments.groupBy("anchor", "content").agg(
        F.min(packed_location).alias("place")
    )
    start = pmod("place", lit(scale))
    doc_id = ((col("place") - start) / scale).cast("bigint")
    return earliest.select(
        "anchor", "content", doc_id.alias("doc_id"), start.cast("int").alias("start")
    )


def _split_hot_anchors(segments: DataFrame, width: int, hot_segments: int) -> DataFrame:
    """Reduce skew by exploding the segments of hot anchors into single windows, each keyed by its own hash."""
    hot_anchors = materialize_dimension(
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > hot_segments)
        .select("anchor")
    )
    if not hot_anchors.n_rows:
        return segments
    window_offset = explode(sequence(lit(0), length("content") - width))
    window = substring("content", col("shift") + 1, width)
    windows = hot_anchors.join_to(segments, "anchor", "doc_id", "left_semi").withColumn(
        "shift", window_offset
    )
    windows = windows.withColumns(
        {"anchor": xxhash64(window), "content": window, "start": expr("start + shift")}
    )
    return hot_anchors.join_to(segments, "anchor", "doc_id", "left_anti").unionByName(
        _deduplicate_segments(windows)
    )


@dataclass(frozen=True)
class _Segments:
    """The segments of a batch of documents. `starts` are offsets into the batch's byte buffer."""

    data: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    owners: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, width: int, hasher: PolynomialHasher
    ) -> _Segments:
        data, offsets = get_utf8_buffers(batch["text"])
        ngram_bytes = max(1, width // 3)
        min_hashes = ngram_hashes = hasher.windows(data, ngram_bytes)
        n_covered, n_ngrams = 1, width - ngram_bytes + 1
        while n_covered < n_ngrams:
            step = min(n_covered, n_ngrams - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step

        is_start = flag_value_changes(min_hashes)
        # If the anchor is unchanged after its substring leaves the window, that substring occurs twice in the segment.
        repeat_positions = np.flatnonzero(
            ~is_start[1:] & (ngram_hashes[: len(min_hashes)] == min_hashes)[:-1]
        )
        window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.concatenate([offsets, window_ends])
        is_start[boundaries[boundaries < len(min_hashes)]] = True
        run_starts = np.flatnonzero(is_start)
        segments_per_run = -(
            -np.diff(run_starts, append=len(min_hashes)) // MAX_SEGMENT_WINDOWS
        )
        starts = (
            np.repeat(run_starts, segments_per_run)
            + concat_ranges(0, segments_per_run) * MAX_SEGMENT_WINDOWS
        )
        has_repeated_anchor = np.zeros(len(starts), bool)
        has_repeated_anchor[np.searchsorted(starts, repeat_positions, "right") - 1] = (
            True
        )

        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_within_doc = starts < window_ends[doc_indices]
        columns = (
            min_hashes[starts],
            starts,
            np.diff(starts, append=len(min_hashes)),
            doc_indices,
            has_repeated_anchor,
        )
        return cls(data, offsets, *(column[is_within_doc] for column in columns))

    @property
    def firsts(self) -> np.ndarray:
        """The index of each document's first segment."""
        return np.searchsorted(self.starts, self.offsets[:-1])

    def shared(self, unique_bitmaps: pa.ListArray) -> np.ndarray:
        """Return the indices of the segments not flagged as unique in their document's bitmap."""
        doc_indices, words = _flatten(unique_bitmaps)
        bits = np.unpackbits(
            words.field("bits").to_numpy().view(np.uint8), bitorder="little"
        )
        set_bits = np.flatnonzero(bits.view(bool))
        is_shared = np.ones(len(self.starts), bool)
        is_shared[
            (self.firsts[doc_indices] + 64 * words.field("word").to_numpy())[
                set_bits >> 6
            ]
            + (set_bits & 63)
        ] = False
        return np.flatnonzero(is_shared)


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return (
        lengths_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _segment_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, _Segments]]:
    hasher = PolynomialHasher()
    return (
        (batch, _Segments.of(batch, width, hasher)) for batch in slice_batches(batches)
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, segments in _segment_batches(batches, width):
        segment_numbers = (
            np.arange(len(segments.starts)) - segments.firsts[segments.owners]
        )
        yield pa.record_batch(
            {
                "anchor": segments.anchors.view(np.int64),
                "doc_id": batch["doc_id"].take(segments.owners),
                "number": segment_numbers.astype(np.int32),
                "echoes": segments.echoes,
            }
        )


def _extract_shared_segments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, segments in _segment_batches(batches, width):
        shared_indices = segments.shared(batch["lone"])
        starts = segments.starts[shared_indices]
        lengths = segments.n_windows[shared_indices] + width - 1
        doc_indices = segments.owners[shared_indices]
        yield pa.record_batch(
            {
                "anchor": segments.anchors[shared_indices].view(np.int64),
                "content": _build_binary_array(
                    lengths_to_offsets(lengths),
                    segments.data[concat_ranges(starts, lengths)],
                ),
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": (starts - segments.offsets[doc_indices]).astype(np.int32),
            }
        )


def _find_first_occurrence_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-occurrence windows in a shard. Its segments must be sorted in corpus order."""
    text, is_window_start, locations = _spill_shard(batches, width)
    is_first_occurrence = create_disk_zeros(len(text) + 1, np.bool_)
    sentinel = earliest = len(text)
    for positions, lcp_lengths in iter_sorted_suffixes(text, width):
        # The first run of equal windows in this block may continue the last run of the previous block.
        candidates = np.append(
            earliest, np.where(is_window_start[positions], positions, sentinel)
        )
        first_positions = np.minimum.reduceat(
            candidates, np.flatnonzero(np.append(True, lcp_lengths < width))
        )
        is_first_occurrence[first_positions[:-1]] = True
        earliest = first_positions[-1]
    is_first_occurrence[earliest] = True

    block_start = 0
    for block in iter_blocks(locations, SEGMENTS_PER_BLOCK):
        offsets = lengths_to_offsets(block["length"])
        starts, ends = find_true_runs(
            is_first_occurrence[block_start : block_start + offsets[-1]]
        )
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        block_start += offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"][segment_indices],
                "start": (
                    block["start"][segment_indices] + starts - offsets[segment_indices]
                ).astype(np.int32),
                "n_windows": (ends - starts).astype(np.int32),
            }
        )


def _spill_shard(
    batches: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spill a shard to disk and return its memory-mapped bytes, window-start mask and segment locations."""
    text_file = create_spill_file()
    mask_file = create_spill_file()
    locations_file = create_spill_file()
    for batch in slice_batches(batches, "content"):
        data, offsets = get_utf8_buffers(batch["content"])
        lengths = np.diff(offsets)
        text_file.write(data)
        mask_file.write(concat_ranges(width - lengths, lengths) <= 0)
        locations_file.write(
            np.rec.fromarrays(
                [batch["doc_id"].to_numpy(), batch["start"].to_numpy(), lengths],
                dtype=LOCATION_DTYPE,
            )
        )
    return (
        memory_map_file(text_file, np.uint8),
        memory_map_file(mask_file, np.bool_),
        memory_map_file(locations_file, LOCATION_DTYPE),
    )


def _remove_repeated_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, segments in _segment_batches(batches, width):
        data, offsets = segments.data, segments.offsets
        shared_indices = segments.shared(batch["lone"])
        doc_indices, first_occurrences = _flatten(batch["originals"])
        first_occurrence_starts = (
            offsets[doc_indices] + first_occurrences.field("start").to_numpy()
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            concat_ranges(
                segments.starts[shared_indices], segments.n_windows[shared_indices]
            )
        ] = True
        is_duplicate[
            concat_ranges(
                first_occurrence_starts, first_occurrences.field("n_windows").to_numpy()
            )
        ] = False

        # Merge overlapping or adjacent duplicate windows into one span, but never across a document boundary.
        starts, ends = find_true_runs(is_duplicate)
        ends = ends + width - 1
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = flag_value_changes(doc_indices) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]

        span_offsets = np.searchsorted(starts, offsets)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        retained_bytes = np.delete(data, concat_ranges(starts, ends - starts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": build_list_array(span_offsets, spans),
                "kept": _build_binary_array(
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    retained_bytes,
                ),
            }
        )
