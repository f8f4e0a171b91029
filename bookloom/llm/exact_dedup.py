"""Exact deduplication by chunk manifests, as in deduplicating file systems (Muthitacharoen et al., SOSP 2001).

Texts are split by content-defined chunking. A text's *manifest* (the `recipe` column) is its ordered list of chunk
ids. A chunk id is a 64-bit fingerprint plus a variant number that disambiguates hash collisions. Only chunks with a
repeated fingerprint are compared byte by byte, and each distinct chunk is shuffled once per task. All later steps
shuffle manifests instead of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    collect_list,
    count,
    length,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
)

from bookloom.llm.arrays import mix64, slice_batches
from bookloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_dimension,
    stored,
    select_texts,
    filter_by_ids,
    exclude_ids,
)

MANIFEST_SCHEMA = (
    "doc_id bigint, n_chars int, text_sha256 string, fingerprints array<bigint>"
)
CHUNK_SCHEMA = "doc_id bigint, place int, fingerprint bigint, content binary"

WHITESPACE_BYTES = b" \t\n\v\f\r"
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Chunker:
    """Splits where a rolling 32-byte gear hash is below a threshold, so an edit only shifts nearby chunk boundaries."""

    min_bytes: int = 256
    spacing: int = 1024
    max_bytes: int = 8192
    fingerprint: Callable[[bytes], int] = xxhash.xxh3_64_intdigest

    def cut(self, content: bytes) -> list[bytes]:
        hashes = GEAR_TABLE.take(np.frombuffer(content, np.uint8))
        for shift in (1, 2, 4, 8, 16):
            hashes[shift:] += hashes[:-shift] << shift
        chunks, start = [], 0
        for end in [
            *(np.flatnonzero(hashes < (1 << 32) // self.spacing) + 1).tolist(),
            len(content),
        ]:
            if end - start >= self.min_bytes or end == len(content):
                chunks += [
                    content[i : min(i + self.max_bytes, end)]
                    for i in range(start, end, self.max_bytes)
                ]
                start = end
        return chunks

    def fingerprints(self, chunks: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(self.fingerprint, chunks), np.uint64).view(np.int64)


def exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per document.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts form one group.
    Each group keeps the text with the most characters, with ties broken by the smallest id. Null and duplicate
    ids are handled as in `deduplicate_by_doc_id`, and other columns are ignored.
    """
    corpus = deduplicate_by_doc_id(select_texts(docs))
    manifests = stored(
        corpus.withColumn("n_chars", length("text")).mapInArrow(
            partial(_build_manifests, chunker), MANIFEST_SCHEMA
        )
    )
    variants_dim = materialize_dimension(
        _find_collision_variants(_extract_shared_chunks(corpus, manifests, chunker))
    )
    manifests = variants_dim.join_to(manifests, "doc_id", "doc_id", "left")
    manifests = manifests.withColumn(
        "recipe", to_json(struct("fingerprints", "variants"))
    )

    # Bitwise NOT reverses the id ordering and, unlike negation, cannot overflow.
    longest_doc_id = max_by("doc_id", struct("n_chars", bitwise_not("doc_id")))
    groups = manifests.groupBy("recipe").agg(
        longest_doc_id.alias("keep_id"), count("*").alias("group_size")
    )
    return (
        materialize_dimension(groups.filter("group_size > 1"))
        .join_to(manifests, "recipe", "doc_id", "left")
        .withColumns(
            {
                "keep_id": coalesce("keep_id", "doc_id"),
                "group_size": coalesce("group_size", lit(1)),
            }
        )
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, with all their original columns."""
    return exclude_ids(
        deduplicate_by_doc_id(docs), exact_duplicates(docs, chunker).filter("NOT kept")
    )


def _extract_shared_chunks(
    corpus: DataFrame, manifests: DataFrame, chunker: Chunker
) -> DataFrame:
    """Return the content of every chunk whose fingerprint occurs more than once."""
    chunk_refs = manifests.select(
        "doc_id", posexplode("fingerprints").alias("place", "fingerprint")
    )
    shared_dim = materialize_dimension(
        chunk_refs.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    chunk_refs = shared_dim.join_to(chunk_refs, "fingerprint", "doc_id", "left_semi")
    ranges_dim = materialize_dimension(
        chunk_refs.groupBy("doc_id").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    candidate_docs = ranges_dim.join_to(
        filter_by_ids(corpus, ranges_dim.rows), "doc_id", "doc_id"
    )
    chunks = candidate_docs.mapInArrow(partial(_extract_chunks, chunker), CHUNK_SCHEMA)
    return shared_dim.join_to(stored(chunks), "fingerprint", "doc_id", "left_semi")


def _find_collision_variants(chunks: DataFrame) -> DataFrame:
    """Return, per document, the index and variant number of each chunk that is not variant 0 of its fingerprint."""
    variant = (
        row_number().over(Window.partitionBy("fingerprint").orderBy("content")) - 1
    )
    distinct_chunks = chunks.select("fingerprint", "content").distinct()
    collisions = stored(
        distinct_chunks.withColumn("variant", variant).filter("variant > 0")
    )
    colliding_chunks = chunks.join(collisions, ["fingerprint", "content"])
    return colliding_chunks.groupBy("doc_id").agg(
        sort_array(collect_list(struct("place", "variant"))).alias("variants")
    )


def _remove_whitespace(batch: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, WHITESPACE_BYTES)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]


def _build_manifests(
    chunker: Chunker, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_size=BATCH_BYTES):
        contents = _remove_whitespace(batch)
        fingerprints = [
            chunker.fingerprints(chunker.cut(content)) for content in contents
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": batch["n_chars"],
                "text_sha256": [
                    hashlib.sha256(content).hexdigest() for content in contents
                ],
                "fingerprints": pa.array(fingerprints, pa.list_(pa.int64())),
            }
        )


def _extract_chunks(
    chunker: Chunker, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_size=BATCH_BYTES):
        rows = [
            (chunk_range["doc_id"], chunk_index, chunk)
            for chunk_range, content in zip(
                batch.select(["doc_id", "first", "last"]).to_pylist(),
                _remove_whitespace(batch),
            )
            for chunk_index, chunk in enumerate(chunker.cut(content))
            if chunk_range["first"] <= chunk_index <= chunk_range["last"]
        ]
        doc_ids, chunk_indices, chunks = zip(*rows)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "place": pa.array(chunk_indices, pa.int32()),
                "fingerprint": chunker.fingerprints(chunks),
                "content": pa.array(chunks, pa.binary()),
            }
        )
