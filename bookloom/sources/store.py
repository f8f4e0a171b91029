"""A versioned store for job outputs, with atomic multi-table commits.

Spark writes every change to a new folder of plain Parquet or CSV files. A small versioned manifest,
written last, lists the folders that make up each table:

    <root>/_versions/0000000007.json
    <root>/bookings/write=000007-3fa85f64/part-00000.parquet
    <root>/month_package_popularity/write=000007-9c1b22d0/month=2025-12/part-00000.parquet

An interrupted job leaves only folders that no manifest references, so it is safe to rerun. Nothing is
overwritten or deleted, and earlier versions stay readable. A store supports only one writer at a time.

CSV tables are for consumers that don't read manifests, so `<root>/<table>` holds only their current version.
Uncommitted and superseded versions are kept in `<root>/_other_versions/<table>`.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from bookloom.operators.joins import upsert_by_key
from bookloom.runtime import run_concurrently, create_local_df, new_run_folder
from bookloom.sources import files
from bookloom.sources.csv_files import read_csv, write_csv

# Upserts are merge-on-read. Once MAX_PENDING_UPSERTS accumulate, they are compacted into one folder, or into the
# base table if they exceed MAX_PENDING_SHARE of its row count. Appended folders are likewise compacted once
# a table, or one of its partitions, has more than MAX_APPENDED_FOLDERS.
MAX_PENDING_UPSERTS = 16
MAX_PENDING_SHARE = 0.25
MAX_APPENDED_FOLDERS = 16

OTHER_VERSIONS = "_other_versions"


@dataclass(frozen=True)
class TableFiles:
    """Manifest entry for one version of a table. Folder paths are relative to the table's root."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    file_format: str = "parquet"
    key: str | None = None
    upserts: list[str] = field(default_factory=list)

    def crowded_folders(self) -> list[str]:
        """Return the folders to compact: all but the first of each partition (or unpartitioned table) with too many."""
        by_partition = defaultdict(list)
        for folder in self.folders:
            by_partition[folder.partition("/")[2]].append(folder)
        return [
            folder
            for folders in by_partition.values()
            if len(folders) > MAX_APPENDED_FOLDERS
            for folder in folders[1:]
        ]

    def added_since(self, previous: TableFiles) -> TableFiles:
        """Return only the folders added since `previous`. They hold all current rows of the keys upserted since."""
        return dataclasses.replace(
            self,
            folders=[
                folder for folder in self.folders if folder not in previous.folders
            ],
            upserts=[
                folder for folder in self.upserts if folder not in previous.upserts
            ],
        )


@dataclass(frozen=True)
class Replace:
    """Replace the whole table with `rows`, optionally partitioned by `partition_by`."""

    table: str
    rows: DataFrame
    partition_by: str | None = None
    file_format: str = "parquet"

    def write(self, store: Store) -> TableFiles:
        folder = store.new_folder(
            f"{OTHER_VERSIONS}/{self.table}"
            if self.file_format == "csv"
            else self.table
        )
        name = folder.rsplit("/", 1)[1]
        folders = [name]
        if self.file_format == "csv":
            write_csv(self.rows, folder)
        elif self.partition_by:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            self.rows.hint("rebalance", self.partition_by).write.parquet(
                folder, partitionBy=self.partition_by
            )
            folders = [
                f"{name}/{partition}"
                for partition in files.list_names(store.spark, folder)
            ]
        else:
            self.rows.write.parquet(folder)
        return TableFiles(
            self.rows.schema.jsonValue(), folders, self.partition_by, self.file_format
        )


@dataclass(frozen=True)
class Append:
    """Append `rows` using the table's existing partitioning and format. `partition_by` applies only to a new table."""

    table: str
    rows: DataFrame
    partition_by: str | None = None

    def write(self, store: Store) -> TableFiles:
        entry = store.tables.get(self.table)
        if entry is None:
            return Replace(self.table, self.rows, self.partition_by).write(store)
        df = self.rows
        folders_to_compact = entry.crowded_folders()
        if folders_to_compact:
            df = store.read_folders(
                self.table, folders_to_compact, StructType.fromJson(entry.schema)
            ).unionByName(df)
        retained_folders = [
            folder for folder in entry.folders if folder not in folders_to_compact
        ]
        new_entry = Replace(
            self.table, df, entry.partition_by, entry.file_format
        ).write(store)
        return dataclasses.replace(entry, folders=retained_folders + new_entry.folders)


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions present in `rows`, and drop any others listed in `also_clear`."""

    table: str
    rows: DataFrame
    partition_by: str
    also_clear: Iterable[Any] = ()

    def write(self, store: Store) -> TableFiles:
        entry = store.tables.get(self.table)
        if entry and entry.partition_by != self.partition_by:
            raise ValueError(
                f"The table {self.table!r} of {store.root} isn't partitioned by {self.partition_by}."
            )
        new_entry = Replace(self.table, self.rows, self.partition_by).write(store)
        replaced_partitions = {folder.split("/")[1] for folder in new_entry.folders}
        replaced_partitions.update(
            f"{self.partition_by}={value}" for value in self.also_clear
        )
        retained_folders = [
            folder
            for folder in (entry.folders if entry else [])
            if folder.split("/")[1] not in replaced_partitions
        ]
        return dataclasses.replace(
            new_entry, folders=retained_folders + new_entry.folders
        )


@dataclass(frozen=True)
class Upsert:
    """Replace all rows of the incoming keys, like `upsert_by_key`, but write only the incoming rows.

    A new or compacted table is sorted by key, so that key filters can skip most of its files.
    """

    table: str
    rows: DataFrame
    key: str
    keys: DataFrame | None = None

    def write(self, store: Store) -> TableFiles:
        entry = store.tables.get(self.table)
        if entry is None:
            return Replace(self.table, self.rows.orderBy(self.key)).write(store)
        schema = StructType.fromJson(entry.schema)
        pending_folders = entry.upserts
        incoming_df = self.rows.to(schema.toNullable())
        upserts_df = incoming_df.withColumn("_present", lit(True))
        if self.keys is not None:
            upserts_df = upserts_df.unionByName(
                self.keys.select(self.key), allowMissingColumns=True
            )
        upserts_df = upserts_df.withColumn("_version", lit(store.version + 1))
        if len(pending_folders) >= MAX_PENDING_UPSERTS:
            pending_df = store.read_upserts(self.table, entry)
            if (
                pending_df.count()
                > MAX_PENDING_SHARE
                * store.read_folders(self.table, entry.folders, schema).count()
            ):
                merged_df = upsert_by_key(
                    store.read(self.table), incoming_df, self.key, self.keys
                )
                return Replace(self.table, merged_df.orderBy(self.key)).write(store)
            pending_folders = []
            upserts_df = pending_df.unionByName(upserts_df).orderBy(self.key)
        new_entry = Replace(self.table, upserts_df).write(store)
        return dataclasses.replace(
            entry, key=self.key, upserts=pending_folders + new_entry.folders
        )


Change = Replace | Append | ReplacePartitions | Upsert


class Store:
    """A table store opened at `version`, or at its latest version. Omitting `root` creates a new, empty store."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root) if root else new_run_folder(spark)
        if version is None:
            manifests = files.list_names(spark, f"{self.root}/_versions")
            version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        manifest = (
            json.loads(files.read_text(spark, self._manifest(version)))
            if version
            else {}
        )
        self.version = version
        self.tables = {
            name: TableFiles(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(
        self,
        table: str,
        prepared: Mapping[str, TableFiles] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of this version, or as `prepared` for the next. Supports partition pruning.

        If `keys` is given, return only matching rows. They are filtered before the upsert merge, which may shuffle.
        """
        if table not in self:
            raise LookupError(f"{self.root} has no table {table!r}.")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else df.join(keys, keys.columns, "left_semi").select(df.columns)
            )

        entry = (prepared or self.tables)[table]
        base_df = filter_by_keys(
            self.read_folders(table, entry.folders, StructType.fromJson(entry.schema))
        )
        if not entry.upserts:
            return base_df
        upserts_df = self.read_upserts(table, entry)
        versioned_df = upserts_df.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(entry.key))
        )
        latest_df = versioned_df.filter("_present AND _version = _newest").select(
            base_df.columns
        )
        return upsert_by_key(
            base_df, filter_by_keys(latest_df), entry.key, keys=upserts_df
        )

    def changed_keys(self, table: str, key: str, since: Store) -> DataFrame | None:
        """Return the `key` of each row appended, upserted or deleted after `since`, using only incremental writes.

        Return None if the changes can't be determined because the table was rewritten or has a different upsert key.
        """
        entry = self.tables[table]
        previous_entry = since.tables[table]
        if not set(previous_entry.folders) <= set(entry.folders) or entry.key not in (
            None,
            key,
        ):
            return None
        added_folders = [
            folder for folder in entry.folders if folder not in previous_entry.folders
        ]
        appended_df = self.read_folders(
            table, added_folders, StructType.fromJson(entry.schema)
        )
        upserted_df = self.read_upserts(table, entry).filter(
            col("_version") > since.version
        )
        return appended_df.select(key).union(upserted_df.select(key))

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it doesn't exist yet."""
        return (
            self.read(table)
            if table in self
            else create_local_df(self.spark, [], schema)
        )

    def prepare(self, *changes: Change) -> dict[str, TableFiles]:
        """Write the data files for `changes` concurrently. They are not visible to readers until `commit`."""
        names = [change.table for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(
                f"A version can change each table only once, but got {names}."
            )
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *(partial(change.write, self) for change in changes)
                ),
            )
        )

    def commit(
        self, prepared: Mapping[str, TableFiles], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Commit prepared tables and small JSON metadata (`notes`) as the next version.

        Fails if another job committed that version first.
        """
        tables = {**self.tables, **prepared}
        notes = {**self.notes, **(notes or {})}
        manifest = {
            "tables": {
                name: dataclasses.asdict(entry) for name, entry in tables.items()
            },
            "notes": notes,
        }
        files.create_text_file(
            self.spark, self._manifest(self.version + 1), json.dumps(manifest)
        )
        self.version, self.tables, self.notes = self.version + 1, tables, notes
        for table in (
            name for name, entry in prepared.items() if entry.file_format == "csv"
        ):
            self._show_only_current(table)

    def publish(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Apply all changes atomically as one new version."""
        self.commit(self.prepare(*changes), notes)

    def save(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace one table and return the stored copy."""
        self.publish(Replace(table, df, partition_by, file_format))
        return self.read(table)

    def folders(self, table: str) -> list[str]:
        """Return the table's current data folders for external readers. Pending upserts are not included."""
        return [self._path(table, folder) for folder in self.tables[table].folders]

    def new_folder(self, table: str) -> str:
        """Return a unique path for the next version's data files."""
        return (
            f"{self.root}/{table}/write={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        )

    def read_folders(
        self, table: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read the given folders of a table without applying its upserts."""
        paths = [self._path(table, folder) for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        if self.tables[table].file_format == "csv":
            return read_csv(self.spark, paths, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*paths).select(schema.names)

    def read_upserts(self, table: str, entry: TableFiles) -> DataFrame:
        """Read the pending upserts with their `_version`. A row without `_present` set is a tombstone for its key."""
        upsert_schema = (
            StructType.fromJson(entry.schema)
            .add("_present", "boolean")
            .add("_version", "integer")
        )
        return self.read_folders(table, entry.upserts, upsert_schema)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _path(self, table: str, folder: str) -> str:
        hidden_path = f"{self.root}/{OTHER_VERSIONS}/{table}/{folder}"
        is_hidden = self.tables[table].file_format == "csv" and files.exists(
            self.spark, hidden_path
        )
        return hidden_path if is_hidden else f"{self.root}/{table}/{folder}"

    def _show_only_current(self, table: str) -> None:
        table_path = f"{self.root}/{table}"
        hidden_path = f"{self.root}/{OTHER_VERSIONS}/{table}"
        current_folders = set(self.tables[table].folders)
        visible_folders = {
            name
            for name in files.list_names(self.spark, table_path)
            if name.startswith("write=")
        }
        for folder in visible_folders - current_folders:
            files.move(self.spark, f"{table_path}/{folder}", f"{hidden_path}/{folder}")
        for folder in current_folders - visible_folders:
            files.move(self.spark, f"{hidden_path}/{folder}", f"{table_path}/{folder}")
