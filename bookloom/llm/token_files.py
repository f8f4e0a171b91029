"""ORC storage for a tokenized corpus, supporting parallel scans and single-document lookups.

    <folder>/tokens/part-*.orc   doc_id, shard, offset, n_tokens, ids; sorted by doc_id across files
    <folder>/shards/             per shard: doc_id range, size and global token offset

ORC stores the integers run-length encoded and bit-packed. Each stripe can be read by a separate task and has a
row index and Bloom filters on `doc_id`, so predicate pushdown on ids skips files, stripes and row groups. The
shard manifest is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from bookloom.llm.arrays import build_list_array, lengths_to_offsets, slice_batches
from bookloom.llm.corpus import stored, select_texts
from bookloom.llm.pieces import PieceCache, SharedTokenizer
from bookloom.operators.joins import Dimension
from bookloom.operators.ordering import with_window_columns
from bookloom.runtime import get_shuffle_partitions

TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"

# Use the smallest row index stride that ORC allows, since each row is a whole document.
ROWS_PER_GROUP = 1000

BATCH_BYTES = 10 << 20
CACHE_BYTES = 40 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    n_shards: int | None = None,
) -> None:
    """Encode every text with a `tokenizer.json`, append `end_id`, and write the token ids to a new `folder`.

    Each input row is one document. A null or empty text produces only `end_id`. Null ids sort first, rows with
    the same id are ordered by a hash of their text, and other columns are ignored. By default there is one
    shard per shuffle partition.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_texts(docs)
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(
            n_shards or get_shuffle_partitions(spark), "doc_id", "tie_break"
        )
        .sortWithinPartitions("doc_id", "tie_break", "text")
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    tokens = sorted_docs.mapInArrow(
        partial(_encode_shard, SharedTokenizer(spark, tokenizer), end_id), TOKEN_SCHEMA
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.compression.zstd.level": 1,
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_GROUP,
        "orc.row.index.stride": ROWS_PER_GROUP,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens.write.options(**orc_options).orc(f"{folder}/tokens", compression="zstd")

    shards = (
        _read_tokens(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shards = with_window_columns(
        stored(shards), [], ["shard"], totals={"end": "n_tokens"}
    )
    shards.withColumn("start", expr("end - n_tokens")).drop("end").write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    shards = (
        spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards").select("shard", "start")
    )
    documents = Dimension(shards, shards.count()).join_to(
        _read_tokens(spark, folder), "shard", "doc_id"
    )
    return documents.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace `ids` in `read_token_files` output with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().to_numpy()
            ).tolist()
            checksums = [
                zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
            ]
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return documents.mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).orc(f"{folder}/tokens")


def _cached_tokenizer(definition: str) -> PieceCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return build_list_array(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
        )

    return PieceCache(definition, encode_pieces, CACHE_BYTES)


def _encode_shard(
    tokenizer: SharedTokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_tokens_written = 0
    for batch in slice_batches(batches, max_size=BATCH_BYTES):
        ids = tokenizer.load(_cached_tokenizer).encode(batch["text"])
        raw_offsets = ids.offsets.to_numpy()
        offsets = raw_offsets + np.arange(len(raw_offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": n_tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(
                    offsets, np.insert(ids.values.to_numpy(), raw_offsets[1:], end_id)
                ),
            }
        )
        n_tokens_written += offsets[-1]
