"""Read streams from landing folders and backfill them from stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bookloom.functions.draws import uniform
from bookloom.sources import files
from bookloom.sources.inbox import MAX_TRIGGER_BYTES


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_bytes: int = MAX_TRIGGER_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir`, regardless of age, up to `max_bytes` per trigger."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=max_bytes
    )
    return reader.schema(schema).parquet(landing_dir)


def split_deliveries(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split `df` into batches of roughly equal size using a deterministic pseudo-random assignment."""
    bucket_value = uniform("delivery", *df.columns) * n_batches
    return [
        df.filter((bucket_value >= i) & (bucket_value < i + 1))
        for i in range(n_batches)
    ]


def backfill(
    df: DataFrame,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int,
) -> None:
    """Replay a table through a streaming job in batches, restarting the job from its checkpoint for each.

    Batches that have already landed aren't rewritten, so an interrupted backfill is safe to rerun.
    """
    spark = df.sparkSession
    for i, batch_df in enumerate(split_deliveries(df, n_batches)):
        folder = f"{landing_dir}/delivery-{i}"
        if not files.exists(spark, f"{folder}/_SUCCESS"):
            batch_df.write.mode("append").parquet(folder)
        start_query(
            read_landing_stream(spark, landing_dir, df.schema)
        ).awaitTermination()
