"""Helpers for reading corpus tables, deduplicating and filtering by id, and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    length,
    lit,
    max_by,
    shiftright,
    struct,
    substring,
    to_json,
)

from bookloom.operators.joins import Dimension
from bookloom.runtime import new_run_folder, repartition_small_table

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each Spark bitmap covers 32,768 consecutive ids in 4 KB, so this caps the broadcast at 32 MB (up to 268 million ids).
MAX_BROADCAST_BITMAPS = 8192


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning across all cores if it is a single small file."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_table(df) if len(df.inputFiles()) == 1 else df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def limit_arrow_batches(spark: SparkSession, n_bytes: int) -> None:
    """Limit Arrow batches sent to Python workers to about `n_bytes`, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, and each task holds several copies off-heap.
    The setting is not restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(ARROW_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BATCH_BYTES_CONF, n_bytes)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage, which survives executor loss and allows column pruning.

    The upstream shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_run_folder(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def materialize_dimension(df: DataFrame) -> Dimension:
    """Materialize and count `df`, so that joins broadcast it only if it is small enough."""
    materialized_df = stored(df)
    return Dimension(materialized_df, materialized_df.count())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, dropping rows with a null id.

    Among rows with the same id, the one with the longest text is kept, with ties broken by row content. Duplicate
    detection shuffles only the ids.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicates_dim = materialize_dimension(duplicate_ids)
    df = docs.select("doc_id", text_or_empty().alias("text"), struct("*").alias("row"))
    unique_df = duplicates_dim.join_to(df, "doc_id", "text", "left_anti").select("row")
    longest_row = max_by("row", struct(length("text"), to_json("row"))).alias("row")
    deduped_df = (
        duplicates_dim.join_to(df, "doc_id", "text", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row")
    )
    return unique_df.unionByName(deduped_df).select("row.*")


def flag_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each row of `docs` as a `row` struct, with `is_listed` true if its `doc_id` is in `ids`.

    Null ids never match. Dense ids are broadcast as exact bitmaps, which avoids shuffling text even when the id
    list is far too large to broadcast as rows. Sparse ids fall back to a regular `Dimension` join.
    """
    doc_id = col("doc_id").cast("bigint")
    df = docs.select(doc_id, struct("*").alias("row"))
    ids = stored(ids.select(doc_id).dropna().distinct())
    bucket = bitmap_bucket_number("doc_id").alias("bucket")
    position = bitmap_bit_position("doc_id")
    if ids.select(bucket).distinct().count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = ids.groupBy(bucket).agg(
            bitmap_construct_agg(position).alias("bitmap")
        )
        df = df.withColumn("bucket", bucket).join(broadcast(bitmaps), "bucket", "left")
        byte = substring("bitmap", shiftright(position, 3).cast("int") + 1, 1)
        bit = bit_get(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
    else:
        df = Dimension(ids.withColumn("bit", lit(1)), ids.count()).join_to(
            df, "doc_id", "row.text", "left"
        )
        bit = col("bit")
    return df.select("row", bit.eqNullSafe(1).alias("is_listed"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`."""
    return flag_ids(docs, ids).filter("is_listed").select("row.*")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids`."""
    return flag_ids(docs, ids).filter("NOT is_listed").select("row.*")
