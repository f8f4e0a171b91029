"""The main text of web pages, with each host's template found by suffix arrays over its pages.

`markup` first reduces a page to a stream of words and block breaks. The streams of a host are concatenated and
suffix-sorted, which brings together the substrings that recur on distinct pages. Blocks covered by substrings
that many pages share are the host's boilerplate, and the unique runs between them stay.

A large host is dealt out to shards of bounded size, and the result doesn't depend on how. What is on a share of
a host's pages is on that share of some shard's, so the shards' suffix arrays propose every such substring, and
the proposals are then counted on all pages (Savasere, Omiecinski and Navathe, VLDB 1995).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
)

from bookloom.llm.arrays import (
    PolynomialHasher,
    flag_value_changes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_batches,
)
from bookloom.llm.corpus import materialize_dimension, stored, text_or_empty
from bookloom.llm.markup import extract_page_content

PARSED_PAGE_SCHEMA = "host string, shard int, is_whole_host boolean, page_id bigint, url string, is_article boolean, blocks binary"
PHRASE_COUNT_SCHEMA = "host string, phrase bigint, n_pages bigint"
RESULT_SCHEMA = "page_id bigint, url string, text string, n_template_blocks bigint"

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# The token between two blocks. Blocks can't hold it, since collapsing white space removes it.
BLOCK_SEPARATOR = "\x1e"


@dataclass(frozen=True)
class TemplateRules:
    """A *phrase* is `phrase_tokens` consecutive words and block breaks, the shortest repeat that counts.

    It belongs to a host's template if it is on `min_share` of the host's pages, and on two at least. Inside an
    `<article>` element, where authors quote and reuse text, it needs `article_share` and `article_pages`. A
    block goes if such phrases cover `min_cover` of its words.
    """

    phrase_tokens: int = 6
    min_share: float = 0.4
    article_share: float = 0.8
    article_pages: int = 5
    min_cover: float = 0.7


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 4 << 20
) -> DataFrame:
    """For each row of `page_id`, `url` and `html`: the first two, `text`, `n_chars` and `n_template_blocks`.

    `text` has one line per block that stays. A null or empty page gives an empty text. Pages without a host
    have no template, and a page that is template throughout is a copy of a common page and stays whole. Null and
    repeated ids are passed through, and other columns are ignored. `shard_bytes` of HTML make one suffix array.
    """
    pages = pages.select(
        lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)).alias("host"),
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    n_shards = ceil(F.sum(octet_length("html") + 100) / shard_bytes).cast("int")
    hosts = stored(
        pages.groupBy("host").agg(
            count("*").alias("host_pages"), n_shards.alias("n_shards")
        )
    )
    pages = materialize_dimension(
        hosts.where("n_shards > 1").drop("host_pages")
    ).join_to(pages, "host", "page_id", "left")
    pages = pages.withColumn(
        "shard", pmod(F.hash("page_id", "url"), coalesce("n_shards", lit(1)))
    )
    pages = pages.withColumn("is_whole_host", isnull("n_shards"))
    # The pages are parsed and shuffled once; all three passes read that shuffle.
    shards = (
        pages.mapInArrow(_parse_pages, PARSED_PAGE_SCHEMA)
        .repartition("host", "shard")
        .groupBy("host", "shard")
    )

    def to_every_shard(phrases: DataFrame, *columns: str) -> GroupedData:
        shard = explode(sequence(lit(0), col("n_shards") - 1))
        return phrases.select(
            col("host").alias("site"), shard.alias("part"), *columns
        ).groupBy("site", "part")

    proposed = shards.applyInArrow(
        lambda shard: _find_candidate_phrases(shard, rules), PHRASE_COUNT_SCHEMA
    )
    proposed = (
        proposed.where("host != ''")
        .select("host", "phrase")
        .distinct()
        .join(hosts, "host")
    )
    counts = shards.cogroup(to_every_shard(proposed, "phrase")).applyInArrow(
        lambda shard, phrases: _count_phrase_pages(shard, phrases, rules),
        PHRASE_COUNT_SCHEMA,
    )
    counts = (
        counts.groupBy("host", "phrase")
        .agg(F.sum("n_pages").alias("n_pages"))
        .join(hosts, "host")
    )
    n_pages = col("n_pages")
    share = col("n_pages") / col("host_pages")
    template = counts.where((n_pages >= 2) & (share >= rules.min_share)).withColumn(
        "in_articles", (n_pages >= rules.article_pages) & (share >= rules.article_share)
    )
    result = shards.cogroup(
        to_every_shard(template, "phrase", "in_articles")
    ).applyInArrow(
        lambda shard, phrases: _strip_template_blocks(shard, phrases, rules),
        RESULT_SCHEMA,
    )
    return result.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first `depth` tokens and then of place, by prefix doubling.

    Also returns whether each shares fewer than `depth` tokens with the one before.
    """
    ranks, reach = pd.factorize(tokens)[0] + 1, 1
    while reach < depth:
        step = min(reach, depth - reach)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(flag_value_changes(keys[order]))
        reach += step
    ordered = np.sort(ranks << 32 | np.arange(len(ranks)))
    return ordered & 0xFFFFFFFF, flag_value_changes(ordered >> 32)


@dataclass(frozen=True)
class _TokenStream:
    """A shard's tokens with their pages, and the hash of the phrase at each place that has one within its page."""

    tokens: np.ndarray
    pages: np.ndarray
    places: np.ndarray
    phrases: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, phrase_tokens: int) -> _TokenStream:
        hasher = PolynomialHasher()
        gap = f" {BLOCK_SEPARATOR} "
        marked = pc.binary_join_element_wise(
            gap, pc.replace_substring(texts, "\n", gap), gap, ""
        )
        parts = [
            hasher.words(part["text"])
            for part in slice_batches([pa.record_batch({"text": marked})])
        ]
        tokens = np.concatenate([part.hashes for part in parts])
        pages = lengths_to_parent_indices(
            np.concatenate([part.counts for part in parts])
        )
        phrases = hasher.windows(tokens, phrase_tokens).view(np.int64)
        places = np.flatnonzero(pages[: len(phrases)] == pages[phrase_tokens - 1 :])
        return cls(tokens, pages, places, phrases[places])

    def find(self, phrases: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The places at which any of the phrases occurs, and the row of that phrase."""
        rows = pd.Index(phrases["phrase"].to_numpy()).get_indexer(self.phrases)
        return self.places[rows >= 0], rows[rows >= 0]


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks are compressed page by page, which shrinks the shuffle far more than its own codec does."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "html", 4 << 20):
        contents = [extract_page_content(page) for page in batch["html"].to_pylist()]
        yield (
            batch.select(["host", "shard", "is_whole_host", "page_id", "url"])
            .append_column(
                "is_article", pa.array([content.is_article for content in contents])
            )
            .append_column(
                "blocks",
                pa.array(
                    [
                        compress("\n".join(content.blocks).encode())
                        for content in contents
                    ]
                ),
            )
        )


def _decompress_blocks(shard: pa.Table) -> pa.Array:
    return pa.array(
        list(map(zstandard.ZstdDecompressor().decompress, shard["blocks"].to_pylist())),
        pa.string(),
    )


def _build_phrase_count_table(
    shard: pa.Table, phrases: np.ndarray | pa.ChunkedArray, n_pages: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "host": shard["host"].take(np.zeros(len(n_pages), int)),
            "phrase": phrases,
            "n_pages": n_pages,
        }
    )


def _find_candidate_phrases(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    """The phrases that are on a large enough share of this shard's pages."""
    stream = _TokenStream.of(_decompress_blocks(shard), rules.phrase_tokens)
    suffixes, is_new = build_suffix_array(stream.tokens, rules.phrase_tokens)
    firsts = np.flatnonzero(is_new)
    n_pages = np.diff(
        lengths_to_offsets(is_new | flag_value_changes(stream.pages[suffixes]))[
            np.append(firsts, len(suffixes))
        ]
    )
    min_pages = 2 if shard["is_whole_host"][0].as_py() else 1
    is_common = (n_pages / shard.num_rows >= rules.min_share) & (n_pages >= min_pages)
    _, at, chosen = np.intersect1d(
        stream.places, suffixes[firsts[is_common]], True, return_indices=True
    )
    return _build_phrase_count_table(
        shard, stream.phrases[at], n_pages[is_common][chosen]
    )


def _count_phrase_pages(
    shard: pa.Table, phrases: pa.Table, rules: TemplateRules
) -> pa.Table:
    """On how many of this shard's pages each proposed phrase is."""
    if not shard.num_rows or not phrases.num_rows:
        return _build_phrase_count_table(
            shard, np.zeros(0, np.int64), np.zeros(0, np.int64)
        )
    stream = _TokenStream.of(_decompress_blocks(shard), rules.phrase_tokens)
    places, rows = stream.find(phrases)
    once_per_page = np.unique(rows << 32 | stream.pages[places]) >> 32
    return _build_phrase_count_table(
        shard, phrases["phrase"], np.bincount(once_per_page, minlength=phrases.num_rows)
    )


def _strip_template_blocks(
    shard: pa.Table, template: pa.Table, rules: TemplateRules
) -> pa.Table:
    """The shard's pages without the blocks that the template covers."""
    texts = _decompress_blocks(shard)
    n_dropped = np.zeros(shard.num_rows, np.int64)
    if shard.num_rows and template.num_rows:
        stream = _TokenStream.of(texts, rules.phrase_tokens)
        places, rows = stream.find(template)
        applies = (
            template["in_articles"].to_numpy()[rows]
            | ~shard["is_article"].to_numpy()[stream.pages[places]]
        )
        is_covered = np.zeros(len(stream.tokens), bool)
        for shift in range(rules.phrase_tokens):
            is_covered[places[applies] + shift] = True

        # A block lies between two breaks of the same page.
        breaks = np.flatnonzero(stream.tokens == stream.tokens[0])
        is_block = ~flag_value_changes(stream.pages[breaks])[1:]
        starts = breaks[:-1][is_block] + 1
        ends = breaks[1:][is_block]
        n_covered = lengths_to_offsets(is_covered)
        is_template = n_covered[ends] - n_covered[starts] >= rules.min_cover * (
            ends - starts
        )
        pages = stream.pages[starts]
        has_own_text = np.bincount(pages[~is_template], minlength=shard.num_rows) > 0
        stays = ~(is_template & has_own_text[pages])

        blocks = pc.split_pattern(texts, "\n")
        kept_offsets = pa.array(
            lengths_to_offsets(stays)[blocks.offsets.to_numpy()], pa.int32()
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(kept_offsets, blocks.flatten().filter(stays)), "\n"
        )
        n_dropped = np.bincount(pages[~stays], minlength=shard.num_rows)
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            "n_template_blocks": n_dropped,
        }
    )
