"""Detect license texts and notices in documents.

Templates are indexed by winnowed fingerprints of their word trigrams (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
All trigrams of a document are looked up at once. Each hit gives a candidate template and start position, and
banded alignment runs only on those candidates. Matching ignores case and punctuation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    lit,
    size,
    try_element_at,
)

from bookloom.llm.arrays import (
    PolynomialHasher,
    TokenizedTexts,
    is_letter_or_digit,
    slice_batches,
    get_utf8_buffers,
)
from bookloom.llm.corpus import select_texts
from bookloom.llm.license_templates import TEMPLATES, LicenseTemplate

MATCHES_SCHEMA = "doc_id bigint, matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

# Any NGRAM_SIZE + WINNOW_WINDOW - 1 consecutive words of a template contain at least one of its fingerprints.
NGRAM_SIZE = 3
WINNOW_WINDOW = 2
MATCH_SCORE, EDIT_COST = 3, 2
ALIGNMENT_CACHE_SIZE = 4096


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 8,
) -> DataFrame:
    """Return `doc_id`, `license`, `coverage`, `n_matches` and `matches` per row, including null and duplicate ids.

    Each match has a `license`, its `coverage` (the fraction of template words found, in order) and the `start`
    and `end` character offsets of the passage. Insertions and deletions may shift a passage by up to `band` words.
    When matches overlap, the one with the highest product of alignment score and coverage is kept.
    The top-level `license` and `coverage` come from the first match with the highest coverage. Texts with no match,
    including null and empty ones, get a null license and coverage 0. Other columns are ignored. No shuffle is needed.
    """
    matches_df = select_texts(docs).mapInArrow(
        partial(_scan_batches, TemplateIndex(templates, min_coverage, band)),
        MATCHES_SCHEMA,
    )
    max_coverage = array_max("matches.coverage")
    best_license = try_element_at(
        "matches.license", array_position("matches.coverage", max_coverage).cast("int")
    )
    return matches_df.select(
        "doc_id",
        best_license.alias("license"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
        size("matches").cast("bigint").alias("n_matches"),
        "matches",
    )


class Alignment(NamedTuple):
    """A local alignment. `matched` is a bitmask of the template words found in the text's word range `[start, end)`."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the rightmost minimum hash in each sliding window of `window` hashes."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


def align_in_band(template: Sequence[int], text: Sequence[int | None]) -> Alignment:
    """Return the best local alignment in which template word `i` may only match text words `i` to `i + slack`.

    The slack is `len(text) - len(template)`.
    """
    width = len(text) - len(template) + 1
    best = empty_cell = (0, 0, 0, 0)
    row = [empty_cell] * (width + 1)
    for i, word in enumerate(template):
        prev_row, row = row, [empty_cell] * (width + 1)
        for shift in range(width):
            score, matched, start, end = max(
                prev_row[shift], prev_row[shift + 1], row[shift - 1]
            )
            cell = (
                (score - EDIT_COST, matched, start, end)
                if score > EDIT_COST
                else empty_cell
            )
            if text[i + shift] == word:
                score, matched, start, _ = prev_row[shift]
                start = start if score else i + shift
                cell = max(
                    cell, (score + MATCH_SCORE, matched | 1 << i, start, i + shift + 1)
                )
                best = max(best, cell)
            row[shift] = cell
    return Alignment(*best)


class TemplateIndex:
    """Tokenized templates, with an inverted index from each fingerprint to its `(template_id, position)` postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.band = band
        self.words: list[list[int]] = []
        self.required: list[set[int]] = []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        hasher = PolynomialHasher()
        for template_id, template in enumerate(templates):
            tokenized = _tokenize(pa.array([template.text, template.required]), hasher)
            words, required = np.split(tokenized.hashes, tokenized.offsets[1:2])
            if len(words) < NGRAM_SIZE:
                raise ValueError(
                    f"A template of {template.license} has fewer than {NGRAM_SIZE} words."
                )
            self.words.append(words.tolist())
            self.required.append(set(required.tolist()))
            ngrams = hasher.windows(words, NGRAM_SIZE)
            for position in winnow(ngrams, WINNOW_WINDOW).tolist():
                self.postings[int(ngrams[position])].append((template_id, position))
        self.vocabularies = [set(words) for words in self.words]

    def candidates(self, hits: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        """Return the `(template_id, start)` candidates to align, given `(position, fingerprint)` hits.

        A candidate is skipped if it is close to one with more hits, whose band already covers it.
        """
        votes = Counter(
            (template_id, text_pos - template_pos)
            for text_pos, ngram in hits
            for template_id, template_pos in self.postings[ngram]
        )
        selected: dict[tuple[int, int], None] = {}
        for (template_id, start), _ in votes.most_common():
            nearby_starts = range(start - self.band // 2, start + self.band // 2 + 1)
            if not any(
                (template_id, other_start) in selected for other_start in nearby_starts
            ):
                selected[template_id, start] = None
        return list(selected)

    def surroundings(
        self, template_id: int, start: int, words: np.ndarray
    ) -> tuple[int | None, ...] | None:
        """Return the window of text around a candidate, with words not in the template masked as None.

        Return None if a required word is missing from the window.
        """
        window_start = start - self.band
        length = len(self.words[template_id]) + 2 * self.band
        window = [None] * max(-window_start, 0) + words[
            max(window_start, 0) : window_start + length
        ].tolist()
        if not self.required[template_id].issubset(window):
            return None
        window += [None] * (length - len(window))
        return tuple(
            word if word in self.vocabularies[template_id] else None for word in window
        )

    def match(
        self, template_id: int, window: Sequence[int | None]
    ) -> tuple[Alignment, float] | None:
        """Return the alignment and its coverage, or None if it is below `min_coverage` or misses a required word."""
        alignment = align_in_band(self.words[template_id], window)
        matched_words = [
            word
            for i, word in enumerate(self.words[template_id])
            if alignment.matched >> i & 1
        ]
        coverage = len(matched_words) / len(self.words[template_id])
        return (
            (alignment, coverage)
            if coverage >= self.min_coverage
            and self.required[template_id] <= {*matched_words}
            else None
        )


def _tokenize(texts: pa.Array, hasher: PolynomialHasher) -> TokenizedTexts:
    return hasher.words(pc.ascii_lower(texts), is_letter_or_digit)


def _scan_batches(
    index: TemplateIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    fingerprints = pa.array(list(index.postings), pa.uint64())
    cached_match = lru_cache(ALIGNMENT_CACHE_SIZE)(index.match)

    def find_best_matches(
        words: np.ndarray, hits: list[tuple[int, int]]
    ) -> list[tuple[int, int, str, float]]:
        """Return the best non-overlapping matches in one text as `(start_word, end_word, license, coverage)`."""
        scored_matches = []
        for template_id, start in index.candidates(hits):
            if (window := index.surroundings(template_id, start, words)) and (
                result := cached_match(template_id, window)
            ):
                (score, _, start_word, end_word), coverage, window_start = (
                    *result,
                    start - index.band,
                )
                scored_matches.append(
                    (
                        -score * coverage,
                        -coverage,
                        window_start + start_word,
                        window_start + end_word,
                        index.licenses[template_id],
                    )
                )
        is_covered = np.zeros(len(words), bool)
        best_matches = []
        for _, negative_coverage, start_word, end_word, license_name in sorted(
            scored_matches
        ):
            if not is_covered[start_word:end_word].any():
                is_covered[start_word:end_word] = True
                best_matches.append(
                    (start_word, end_word, license_name, -negative_coverage)
                )
        return sorted(best_matches)

    for batch in slice_batches(batches):
        words, (data, offsets) = _tokenize(batch["text"], hasher), get_utf8_buffers(
            batch["text"]
        )
        ngrams = hasher.windows(words.hashes, NGRAM_SIZE)
        positions = np.flatnonzero(pc.is_in(ngrams, fingerprints).to_numpy(False))
        hits_by_row = defaultdict(list)
        for position, row in zip(
            positions.tolist(),
            (np.searchsorted(words.offsets, positions, "right") - 1).tolist(),
        ):
            if position + NGRAM_SIZE <= words.offsets[row + 1]:
                hits_by_row[row].append(
                    (position - int(words.offsets[row]), int(ngrams[position]))
                )

        matches = [[] for _ in range(batch.num_rows)]
        for row, row_hits in hits_by_row.items():
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            char_offsets = offsets[row] + np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            for start_word, end_word, license_name, coverage in find_best_matches(
                words.hashes[row_slice], row_hits
            ):
                span = np.searchsorted(
                    char_offsets,
                    [
                        words.starts[row_slice][start_word],
                        words.ends[row_slice][end_word - 1],
                    ],
                )
                matches[row].append((license_name, coverage, *span.tolist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "matches": pa.array(matches, pa.list_(MATCH_ARROW_TYPE)),
            }
        )
