"""Helpers for Spark session setup, checkpointing, partitioning and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, Spark launches one listing task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

REPARTITION_BYTES_PER_CORE = 16 << 20

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("bookloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="bookloom-"))
        return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output path."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating lineage in a way that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which the optimizer can inspect and needs no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 1
        ),
    )


def choose_partition_count(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Return a partition count that uses the whole cluster, unless tasks would get fewer than `min_rows` rows."""
    return max(1, min(get_shuffle_partitions(spark), n_rows // min_rows))


def choose_bounded_partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Like `choose_partition_count`, but add partitions as needed to average at most `max_rows` rows per task."""
    return max(
        choose_partition_count(spark, n_rows, min_rows), math.ceil(n_rows / max_rows)
    )


def repartition_small_table(
    df: DataFrame, join_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small stored table across all cores before expensive per-row work.

    Large tables already have enough input splits. Repartitioning is also skipped if `df` will next be joined to
    a `join_df` that is too large to broadcast, since that join's shuffle redistributes the rows.
    """
    if join_df is not None and not _fits_broadcast(join_df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if _estimate_size_bytes(df) < n_cores * REPARTITION_BYTES_PER_CORE
        else df
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs concurrently, wait for all of them, and return their results in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
