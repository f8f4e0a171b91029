"""Naive reference implementations of the corpus operators. A corpus is a mapping from `doc_id` to text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(text: str | None, size: int = 5) -> Counter:
    tokens = words(text)
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def find_near_duplicate_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    """Map each id to the smallest id in its cluster, using the exact similarity of all pairs that share a shingle."""
    bags = {doc_id: count_shingles(text) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, bag in bags.items():
        for shingle, count in bag.items():
            inverted_index[shingle].append((doc_id, count))
    for postings in inverted_index.values():
        for (left_id, left_count), (right_id, right_count) in combinations(postings, 2):
            overlaps[left_id, right_id] += min(left_count, right_count)
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for (left_id, right_id), overlap in overlaps.items():
        if (
            overlap / (sizes[left_id] + sizes[right_id] - overlap) >= threshold
            and right_id not in clusters[left_id]
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def remove_repeated_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each id."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                removal_mask[i : i + width] = b"x" * width
            seen.add(data[i : i + width])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
    return result


def compute_quality_counts(text: str | None) -> tuple:
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)` for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    )


def compute_mix_targets(
    sizes: dict[str | None, int],
    weights: dict[str | None, float],
    budget: float,
    cap: float,
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: cap * sizes[source]
            for source, share in shares.items()
            if share > cap * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped
