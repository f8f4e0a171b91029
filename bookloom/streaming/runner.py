"""Apply each micro-batch of a stream to a store exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookloom.runtime import cached
from bookloom.sources import files
from bookloom.sources.store import Change, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes and batch ID as one store version.

    Spark replays an interrupted micro-batch on restart. If its batch ID is already committed, the replay is a
    no-op. The query triggers every `interval` or, if none is given, processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > _get_last_applied_batch_id(store, name):
            with cached(batch_df):
                store.publish(
                    *build_changes(batch_df), notes={_progress_key(name): batch_id}
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", _checkpoint_path(store, name)
    )
    return writer.trigger(**trigger).start()


def read_micro_batch_files(store: Store, name: str) -> DataFrame:
    """Return `path` and `modificationTime` for each file in a file stream's current micro-batch, even empty files.

    They are read from the stream's checkpoint to avoid listing the source folder again.
    """
    checkpoint_dir = _checkpoint_path(store, name)
    current_batch_id = _get_last_applied_batch_id(store, name) + 1

    def read_log_offset(batch_id: int) -> int:
        offsets = files.read_text(store.spark, f"{checkpoint_dir}/offsets/{batch_id}")
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    # After a restart, a micro-batch may span several source log files. A compacted log file includes all earlier ones.
    start_offset = read_log_offset(current_batch_id - 1) + 1 if current_batch_id else 0
    end_offset = read_log_offset(current_batch_id)
    log_paths = [
        f"{checkpoint_dir}/sources/0/{{{n},{n}.compact}}"
        for n in range(start_offset, end_offset + 1)
    ]
    entries_df = store.spark.read.json(
        log_paths, "path string, timestamp bigint, batchId bigint"
    )
    return (
        entries_df.filter(f"batchId >= {start_offset}")
        .distinct()
        .selectExpr(
            "regexp_replace(url_decode(replace(path, '+', '%2B')), '^([^:]+):///', '$1:/') AS path",
            "timestamp_millis(timestamp) AS modificationTime",
        )
    )


def _checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def _progress_key(name: str) -> str:
    return f"stream:{name}"


def _get_last_applied_batch_id(store: Store, name: str) -> int:
    return store.notes.get(_progress_key(name), -1)
