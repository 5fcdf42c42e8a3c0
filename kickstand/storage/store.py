"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A JSON commit file then lists the folders that make up
each table, along with a metadata note such as the last applied batch ID. A job that fails before
committing leaves the tables unchanged. Files are immutable, so readers keep a consistent snapshot.

    <root>/_commits/0000000007.json
    <root>/fct_trips/write=<id>/trip_date=2025-05-01/part-*.parquet

Only one application may write to a store at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from kickstand.concurrency import map_concurrently
from kickstand.storage import files
from kickstand.storage.scratch import materialize_with_metrics, create_scratch_folder

log = logging.getLogger(__name__)

_COMMITS_FOLDER = "_commits"
# Marker repeated in a write folder's name once per compaction level.
_COMPACTED = "z"
# Trip data is mostly digits and hex IDs, which Snappy compresses poorly.
_COMPRESSION = "zstd"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Per session, one entry per active write, each holding the config value from before the first.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_settings_lock = threading.Lock()

Partition = date | int | None


@dataclasses.dataclass(frozen=True)
class Change:
    """A pending write: the rows to add to a table and the existing data they replace."""

    table: str
    rows: DataFrame
    partition_by: str | None = None
    supersedes_all: bool = False
    superseded_partitions: Collection[Partition] = ()
    superseded_folders: Collection[str] = ()
    times_compacted: int = 0
    is_rebalanced: bool = True

    def unshuffled(self) -> Change:
        """Return a copy that skips the rebalance shuffle. Best for a few large partitions."""
        return dataclasses.replace(self, is_rebalanced=False)


def replace(table: str, rows: DataFrame, partition_by: str | None = None) -> Change:
    """Return a change that overwrites the table with ``rows``."""
    return Change(table, rows, partition_by, supersedes_all=True)


def append(table: str, rows: DataFrame, partition_by: str | None = None) -> Change:
    """Return a change that appends ``rows`` to the table."""
    return Change(table, rows, partition_by)


def replace_partitions(
    table: str, rows: DataFrame, partition_by: str, partitions: Collection[Partition]
) -> Change:
    """Return a change that drops ``partitions`` and adds ``rows``, which may be in any partition."""
    return Change(table, rows, partition_by, superseded_partitions=partitions)


def materialize_with_partitions(
    rows: DataFrame, partition_col: Column | str
) -> tuple[DataFrame, list[Partition]]:
    """Materialize ``rows`` and collect their non-null partition values. Assumes low cardinality."""
    materialized_df, metrics = materialize_with_metrics(
        rows, partitions=collect_set(partition_col)
    )
    return materialized_df, sorted(metrics["partitions"])


def bucket_column(key: str, n_buckets: int) -> Column:
    """Return a hash partition column named ``bucket`` for a table queried by ``key``."""
    return expr(f"int(pmod(xxhash64({key}), {n_buckets})) AS bucket")


def _filter_partition_folders(
    folders: list[str], partitions: Collection[Partition]
) -> list[str]:
    labels = {
        "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        for value in partitions
    }
    return [folder for folder in folders if folder.rpartition("=")[2] in labels]


def write_partitioned(rows: DataFrame, partition_col: str, path: str) -> None:
    """Write Parquet partitioned by ``partition_col``, without sorting by it first.

    Enables concurrent output writers, so each task keeps a file open for its first few partitions.
    The config must stay set throughout a write, so the last concurrent write to finish restores it.
    """
    spark = rows.sparkSession
    with _settings_lock:
        saved_values = _saved_settings[spark]
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_OPEN_FILES_SETTING)
        )
        spark.conf.set(_OPEN_FILES_SETTING, int(saved_values[0]) or _MAX_OPEN_FILES)
    try:
        rows.write.option("compression", _COMPRESSION).partitionBy(
            partition_col
        ).parquet(path)
    finally:
        with _settings_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _saved_settings[spark]
                spark.conf.set(_OPEN_FILES_SETTING, original_value)


class Store:
    """The tables under ``root`` as of the latest commit. Defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "store").path
        self._lock = threading.Lock()
        self._last_read: dict[str, tuple[tuple[str, ...], DataFrame]] = {}
        self._state: dict[str, Any] = {"version": 0, "tables": {}}
        names = files.list_names(spark, self.path(_COMMITS_FOLDER))
        commits = [name for name in names if name.endswith(".json")]
        if commits:
            self._state = json.loads(
                files.read_text(spark, self.path(_COMMITS_FOLDER, commits[-1]))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def path(self, *parts: str) -> str:
        """Return a path under the store's root."""
        return posixpath.join(self.root, *parts)

    def note(self, table: str) -> Any:
        """Return the metadata note from the table's latest commit, if any."""
        return self._state["tables"].get(table, {}).get("note")

    def folders(self, table: str) -> list[str]:
        """List the table's current data folders, relative to the table directory."""
        return list(self._state["tables"][table]["folders"]) if table in self else []

    def unused_paths(self, table: str) -> list[str]:
        """List the table's unreferenced write folders: old versions and uncommitted writes.

        They are safe to delete while no job is running on the store.
        """
        in_use = {folder.partition("/")[0] for folder in self.folders(table)}
        write_dirs = files.list_names(self.spark, self.path(table))
        return [
            self.path(table, write_dir)
            for write_dir in write_dirs
            if write_dir not in in_use
        ]

    def read(
        self,
        table: str,
        partitions: Collection[Partition] | None = None,
        empty: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``.

        If the table does not exist, return no rows with schema ``empty``, or raise if it is unset.
        """
        if table not in self:
            if empty is None:
                raise LookupError(f"{self.root} holds no table {table}")
            return self._no_rows(empty)
        folders = self.folders(table)
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        return self.read_folders(table, folders)

    def read_since(
        self, table: str, start_date: date | None, empty: StructType | str
    ) -> DataFrame:
        """Read the date partitions on or after ``start_date``. Return no rows if it is None."""
        stored_dates = {
            date.fromisoformat(name.rpartition("=")[2]) for name in self.folders(table)
        }
        return self.read(
            table,
            [day for day in stored_dates if start_date and day >= start_date],
            empty,
        )

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read specific folders of a table, such as those appended since a previous read."""
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not folders:
            return self._no_rows(schema)
        # Folders are immutable, so reuse the last DataFrame to avoid listing the same files again.
        cached_folders, df = self._last_read.get(table, (None, None))
        if cached_folders != tuple(folders):
            reader = self.spark.read.schema(schema).option("basePath", self.path(table))
            df = reader.parquet(*(self.path(table, name) for name in folders))
            self._last_read[table] = (tuple(folders), df)
        return df.selectExpr(*schema.names)

    def commit(self, *changes: Change, note: Any = None) -> None:
        """Write the changes and commit them atomically, with the JSON value ``note`` on each table."""
        written_folders = map_concurrently(self.spark, self.write, changes)
        with self._lock:
            self._publish(
                {
                    change.table: {
                        "schema": change.rows.schema.jsonValue(),
                        "folders": self._surviving_folders(change) + folders,
                        "note": note,
                    }
                    for change, folders in zip(changes, written_folders)
                }
            )

    def correction(
        self, table: str, old_df: DataFrame, new_df: DataFrame, partition_by: str
    ) -> Change:
        """Build a change from ``old_df`` to ``new_df``, rewriting only partitions that lose rows."""
        deleted_df, partitions = materialize_with_partitions(
            old_df.subtract(new_df), partition_by
        )
        output_df = new_df.subtract(old_df)
        if partitions:
            output_df = output_df.unionByName(
                self.read(table, partitions).subtract(deleted_df)
            )
        return replace_partitions(table, output_df, partition_by, partitions)

    def compact(self, *tables: str, fan_in: int = 16) -> None:
        """Merge a partition's folders once ``fan_in`` of them are at the same compaction level.

        This keeps folder count and write amplification logarithmic in the number of appends.
        """
        folders_by_level = defaultdict(list)
        to_compact = defaultdict(list)
        for table in tables:
            for folder in self.folders(table):
                write_dir, _, partition = folder.partition("/")
                folders_by_level[table, write_dir.count(_COMPACTED), partition].append(
                    folder
                )
        for (table, level, partition), folders in folders_by_level.items():
            if len(folders) >= fan_in:
                to_compact[
                    table, level + 1, partition.partition("=")[0] or None
                ] += folders
        for (table, level, column), folders in to_compact.items():
            df = self.read_folders(table, folders)
            change = Change(
                table, df, column, superseded_folders=folders, times_compacted=level
            )
            self.commit(change, note=self.note(table))

    def truncate(self, *tables: str, note: Any) -> None:
        """Truncate the tables atomically, recording ``note`` on each."""
        self._amend(tables, {"folders": [], "note": note})

    def clear_notes(self, *tables: str) -> None:
        """Clear the tables' notes without changing their data."""
        self._amend(tables, {"note": None})

    def write(self, change: Change) -> list[str]:
        """Write a change's rows without committing them, and return the new folders."""
        folder = f"write=w{_COMPACTED * change.times_compacted}{uuid.uuid4().hex}"
        path = self.path(change.table, folder)
        column = change.partition_by
        if column is None:
            change.rows.write.option("compression", _COMPRESSION).parquet(path)
            return [folder]
        # Rebalance to avoid small files while still splitting skewed partitions.
        df = (
            change.rows.hint("rebalance", column)
            if change.is_rebalanced
            else change.rows
        )
        write_partitioned(df, column, path)
        names = files.list_names(self.spark, path)
        return [f"{folder}/{name}" for name in names if name.startswith(f"{column}=")]

    def save(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.commit(replace(table, rows, partition_by))
        return self.read(table)

    def report(self, table: str, findings_df: DataFrame) -> int:
        """Save rows flagged for review, then log and return their count."""
        n_rows = self.save(table, findings_df).count()
        level = logging.WARNING if n_rows else logging.INFO
        log.log(level, "%s: %d rows, kept in %s", table, n_rows, self.root)
        return n_rows

    def _amend(self, tables: Collection[str], fields: dict[str, Any]) -> None:
        with self._lock:
            entries = self._state["tables"]
            self._publish(
                {name: entries[name] | fields for name in tables if name in entries}
            )

    def _publish(self, entries: dict[str, dict]) -> None:
        version = self._state["version"] + 1
        state = {"version": version, "tables": self._state["tables"] | entries}
        files.create_text(
            self.spark,
            self.path(_COMMITS_FOLDER, f"{version:010d}.json"),
            json.dumps(state),
        )
        self._state = state

    def _surviving_folders(self, change: Change) -> list[str]:
        if change.supersedes_all:
            return []
        current_folders = self.folders(change.table)
        superseded = set(
            _filter_partition_folders(current_folders, change.superseded_partitions)
        )
        superseded.update(change.superseded_folders)
        return [folder for folder in current_folders if folder not in superseded]

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return self.spark.createDataFrame([], schema).limit(0)
