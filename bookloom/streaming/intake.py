"""Ingest workbooks into the staging table as they land in the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookloom.etl.loading import UNREADABLE_TABLE
from bookloom.etl.sheets import map_columns, parse_fields
from bookloom.etl.staging import REJECTED_TABLE, STAGING_TABLE, with_validation_errors
from bookloom.runtime import materialize
from bookloom.sources.inbox import stream_inbox, with_empty_uploads
from bookloom.sources.mapping import ColumnMapping
from bookloom.sources.store import Append, Change, Replace, Store
from bookloom.sources.workbooks import decode_uploads
from bookloom.streaming.runner import read_micro_batch_files, start_stream

STREAM_NAME = "intake"
DAILY_INTAKE_TABLE = "daily_intake"
COUNT_COLUMNS = ("n_files", "n_unreadable", "n_rows", "n_rejected")


def read_daily_intake(store: Store) -> DataFrame:
    """Return the counts of files, unreadable files, rows and rejected rows per day received."""
    return store.read_or_empty(
        DAILY_INTAKE_TABLE,
        ", ".join(["day date", *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    )


def start_intake(
    inbox_dir: str, mapping: ColumnMapping, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that stages each new workbook's typed rows and counts files and rows per day received.

    The counts are stored in a table rather than in watermarked state, so a late file still counts toward its own day.
    """

    def build_changes(uploads_df: DataFrame) -> list[Change]:
        workbooks = decode_uploads(
            with_empty_uploads(
                uploads_df, read_micro_batch_files(store, STREAM_NAME), inbox_dir
            )
        )
        staged_df = materialize(
            with_validation_errors(parse_fields(map_columns(workbooks.rows, mapping)))
        )

        day_expr = "date(received_at) AS day"
        counts_df = workbooks.files.selectExpr(
            day_expr,
            "1 AS n_files",
            "int(problem IS NOT NULL) AS n_unreadable",
            "0 AS n_rows",
            "0 AS n_rejected",
        ).union(staged_df.selectExpr(day_expr, "0", "0", "1", "int(size(errors) > 0)"))
        grouped_by_day = counts_df.unionByName(read_daily_intake(store)).groupBy("day")
        return [
            Append(STAGING_TABLE, staged_df, "batch_id"),
            Append(REJECTED_TABLE, staged_df.filter("size(errors) > 0"), "batch_id"),
            Append(UNREADABLE_TABLE, workbooks.unreadable, "batch_id"),
            Replace(
                DAILY_INTAKE_TABLE,
                grouped_by_day.agg(
                    *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
                ),
            ),
        ]

    return start_stream(
        stream_inbox(store.spark, inbox_dir),
        store,
        STREAM_NAME,
        build_changes,
        interval,
    )
