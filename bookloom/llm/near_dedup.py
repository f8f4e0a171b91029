"""Near-duplicate detection: LSH banding of BagMinHash signatures, with candidates verified on their shingle multisets.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Each document is first verified
against its most likely match, which links nearly all duplicates. Buckets that still contain several clusters are
then resolved iteratively: some *outsiders* (members outside the bucket's largest cluster) are selected as probes,
compared with all members, and then removed from the bucket. The comparisons run as matrix products over tiles of
bounded size, each emitting at most one edge per cluster. Bucket sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bookloom.llm.arrays import PolynomialHasher, build_list_array, mix64, slice_batches
from bookloom.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    compute_similarity_matrix,
    weighted_jaccard,
)
from bookloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_dimension,
    stored,
    select_texts,
    filter_by_ids,
    exclude_ids,
)
from bookloom.operators.components import EDGE_SCHEMA, connected_components, contract
from bookloom.operators.joins import Dimension, salted_join

SKETCH_SCHEMA = "doc_id bigint, bag binary, weight bigint, buckets array<bigint>"
SHINGLE_SCHEMA = "doc_id bigint, shingle bigint, weight bigint"
SCORED_PAIR_SCHEMA = "doc_id bigint, other_id bigint, similarity double"

# Approximate number of shingles per tile side. Short documents count as MIN_WEIGHT, which also bounds the row count.
TILE_WEIGHT = 1 << 18
MIN_WEIGHT = 192

# The first pass takes one tile row of probes per bucket, and each later pass multiplies that by this factor.
PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    With the defaults, the false negative rate (a pair shares no band) is 1 in 17,000 at the threshold and 1 in
    four million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `kept` per document.

    Documents are linked if the weighted Jaccard similarity of their word shingles reaches the threshold. Each
    cluster is a connected component; its `class_id` is its smallest `doc_id`, and that document is kept. A text
    shorter than one shingle only matches texts with the same words, so null, empty and blank texts form one cluster.
    Null and duplicate ids are handled as in `deduplicate_by_doc_id`, and other columns are ignored.
    """
    corpus = deduplicate_by_doc_id(select_texts(docs))
    sketches = stored(
        corpus.mapInArrow(partial(_compute_sketches, similarity), SKETCH_SCHEMA)
    )
    bags = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_copies")
    )
    sketches = materialize_dimension(
        bags.filter("n_copies > 1").drop("n_copies")
    ).join_to(sketches, "bag", "doc_id", "left")
    sketches = sketches.withColumn("node", coalesce("node", "doc_id"))

    roots = _link_distinct_bags(corpus, sketches.filter("doc_id = node"), similarity)
    clusters = roots.join_to(
        sketches.select("doc_id", "node"), "node", "doc_id", "left"
    )
    clusters = clusters.select("doc_id", coalesce("root", "node").alias("class_id"))
    cluster_sizes = materialize_dimension(
        clusters.groupBy("class_id").count().filter("count > 1")
    )
    return cluster_sizes.join_to(clusters, "class_id", "doc_id", "left").selectExpr(
        "doc_id",
        "class_id",
        "coalesce(count, 1) AS class_size",
        "doc_id = class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `near_duplicates` cluster, preserving all columns."""
    return exclude_ids(
        deduplicate_by_doc_id(docs),
        near_duplicates(docs, similarity).filter("NOT kept"),
    )


def _link_distinct_bags(
    corpus: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> Dimension:
    """Return `(node, root)` for each document connected to a document with a smaller id."""
    members = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("n_members")
    )
    members = stored(
        materialize_dimension(
            bucket_stats.filter("n_members > 1").drop("n_members")
        ).join_to(members, "bucket", "doc_id")
    )
    candidates = stored(filter_by_ids(corpus, members))

    collision_counts = (
        members.filter("doc_id != other_id").groupBy("doc_id", "other_id").count()
    )
    top_candidate = min_by("other_id", struct(-col("count"), "other_id")).alias(
        "other_id"
    )
    edges = stored(
        _verify_pairs(
            collision_counts.groupBy("doc_id").agg(top_candidate),
            candidates,
            similarity,
        )
    )
    roots = materialize_dimension(connected_components(edges, "node", "root"))

    members = members.drop("other_id")
    n_probe_tiles = 1
    while not (
        unresolved := _find_unresolved_buckets(members, roots, n_probe_tiles)
    ).isEmpty():
        if not (
            new_edges := stored(
                _find_links_in_tiles(unresolved.join(candidates, "doc_id"), similarity)
            )
        ).isEmpty():
            edges = edges.unionByName(new_edges)
            roots = materialize_dimension(connected_components(edges, "node", "root"))
        members = unresolved.filter("has_more_outsiders AND row IS NULL").select(
            *members.columns
        )
        if members.isEmpty():
            break
        candidates = stored(filter_by_ids(candidates, members))
        members = _prune_candidates(members, candidates, similarity)
        n_probe_tiles *= PROBE_GROWTH_FACTOR
    return roots


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Given one pair per document, return edges for the pairs whose exact similarity reaches the threshold."""
    other_texts = candidates.selectExpr("doc_id AS other_id", "text AS other_text")
    text_pairs = salted_join(
        stored(pairs.join(candidates, "doc_id")),
        other_texts,
        ["other_id"],
        spread_by=["doc_id"],
    )
    scored_pairs = text_pairs.mapInArrow(
        partial(_score_pairs, similarity), SCORED_PAIR_SCHEMA
    )
    return scored_pairs.filter(col("similarity") >= similarity.threshold).selectExpr(
        "doc_id AS node", "other_id AS root"
    )


def _find_unresolved_buckets(
    members: DataFrame, roots: Dimension, n_probe_tiles: int
) -> DataFrame:
    """Return the members of multi-cluster buckets. Each gets a tile `column`, and this pass's probes also a `row`."""
    members = roots.select("node AS doc_id", "root").join_to(
        members, "doc_id", "bucket", "left"
    )
    members = members.withColumn("root", coalesce("root", "doc_id"))
    cluster_weights = members.groupBy("bucket", "root").agg(
        F.sum(greatest("weight", lit(MIN_WEIGHT))).alias("load")
    )
    bucket_stats = cluster_weights.groupBy("bucket").agg(
        ceil(F.sum("load") / TILE_WEIGHT).alias("n_columns"),
        ceil((F.sum("load") - F.max("load")) / TILE_WEIGHT).alias("n_lots"),
        max_by("root", struct("load", "root")).alias("largest"),
    )
    probe_group = pmod(xxhash64("doc_id", lit(n_probe_tiles)), col("n_lots"))
    tile_assignments = (
        materialize_dimension(bucket_stats.filter("n_lots > 0"))
        .join_to(members, "bucket", "doc_id")
        .select(
            *members.columns,
            "n_columns",
            pmod(F.hash("doc_id"), col("n_columns")).alias("column"),
            least("n_lots", lit(n_probe_tiles)).alias("n_rows"),
            when(
                expr("root != largest") & (probe_group < n_probe_tiles), probe_group
            ).alias("row"),
            (col("n_lots") > n_probe_tiles).alias("has_more_outsiders"),
        )
    )
    return stored(tile_assignments)


def _find_links_in_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find edges between clusters by computing the exact similarity of each bucket's probes to all its members."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words, PolynomialHasher()
        )
        rows, columns = np.nonzero(
            compute_similarity_matrix(bags, len(roots), probes) >= similarity.threshold
        )
        return pa.Table.from_batches(
            contract(
                [pa.record_batch({"node": roots[probes[rows]], "root": roots[columns]})]
            )
        )

    column_tiles_expr = (
        "transform(sequence(0, n_rows - 1), at -> at * n_columns + column)"
    )
    row_tiles_expr = (
        "if(row IS NULL, array(), sequence(row * n_columns, (row + 1) * n_columns - 1))"
    )
    tiles = members.withColumn(
        "tile", expr(f"explode(array_union({column_tiles_expr}, {row_tiles_expr}))")
    )
    tiles = tiles.selectExpr(
        "bucket", "tile", "root", "text", "row <=> tile DIV n_columns AS is_probe"
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that have too many unique shingles to match any other candidate.

    This never loses an edge, and it empties large buckets of documents that only share a long passage.
    """
    shingle_stats = candidates.mapInArrow(
        partial(_extract_shingles, similarity), SHINGLE_SCHEMA
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        count("*").alias("n"),
        F.min("doc_id").alias("doc_id"),
        F.min("weight").alias("weight"),
    )
    unique_weights = (
        shingle_stats.filter("n = 1")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("own"))
    )
    shared_fraction = (col("weight") - zeroifnull("own")) / col("weight")
    return stored(
        members.join(unique_weights, "doc_id", "left")
        .filter(shared_fraction >= similarity.threshold)
        .drop("own")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle bag digest, shingle count and LSH bucket per band."""
    hasher = PolynomialHasher()
    n_bands = similarity.n_bands
    signature_size = similarity.n_bands * similarity.band_size
    for batch in slice_batches(batches):
        n_docs = batch.num_rows
        row_offsets = np.arange(batch.num_rows + 1)
        bags = build_shingle_bags(batch["text"], similarity.shingle_words, hasher)
        positional_hashes = mix64(
            compute_minhash_signatures(bags, n_docs, signature_size)
            | (np.arange(signature_size, dtype=np.uint64) << 32)
        )
        buckets = positional_hashes.reshape(n_docs * n_bands, -1).sum(axis=1)
        entries = np.stack([bags.elements, bags.counts.view(np.uint64)], axis=1)
        bag_starts = np.searchsorted(bags.owners, row_offsets[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bag": [
                    xxhash.xxh3_128_digest(bag)
                    for bag in np.split(entries, bag_starts[1:])
                ],
                "weight": np.add.reduceat(bags.counts, bag_starts),
                "buckets": build_list_array(
                    row_offsets * n_bands, buckets.view(np.int64)
                ),
            }
        )


def _extract_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    for batch in slice_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words, hasher)
        doc_ids = batch["doc_id"].take(bags.owners)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "shingle": bags.elements.view(np.int64),
                "weight": bags.counts,
            }
        )


def _score_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    for batch in slice_batches(slice_batches(batches), "other_text"):
        left, right = (
            build_shingle_bags(batch[column], similarity.shingle_words, hasher)
            for column in ("text", "other_text")
        )
        scores = pa.array(weighted_jaccard(left, right, batch.num_rows))
        yield batch.select(["doc_id", "other_id"]).append_column("similarity", scores)
