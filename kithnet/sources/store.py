"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. It becomes visible when a versioned manifest, which lists each table's
folders, appears under `_commits`. An interrupted job therefore leaves the tables intact, readers never see a partial
commit, and a stream can commit its batch ID atomically with its rows. Upserts are merge-on-read: only the
incoming rows are written, and readers take each key's row from the latest folder that contains it.

A run deletes the folders it wrote once they have been unreferenced for the retention period. It never deletes
folders written by another run; `Store.unused_folders` lists them.

Concurrent writers are safe on filesystems with atomic folder renames, such as HDFS. Elsewhere, use a single writer.
"""

import json
import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    lit,
    max_by,
    row_number,
    split,
    when,
)
from pyspark.sql.types import StructType

from kithnet.schemas import FLAG
from kithnet.session import disable_unsafe_optimization, run_concurrently
from kithnet.sources.files import empty_dataframe
from kithnet.sources.filesystem import Location, TemporaryFolder
from kithnet.sources.scratch import write_measured

log = logging.getLogger(__name__)

# When a table exceeds this many parts, its small recent parts are compacted.
MAX_PARTS = 16

# How long a snapshot of a table stays readable after it has been superseded.
RETENTION_SETTING = "spark.kithnet.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3_600

# Folders written by this run, and the time each unused one became unreferenced, both keyed by path.
_owned_folders: dict[str, TemporaryFolder] = {}
_unused_since: dict[str, float] = {}


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted by key, or appended if the table has no key.

    In a `deletable` table, a row with `deleted` set to true is a tombstone for its key.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    nullable_key: bool = False
    deletable: bool = False

    @property
    def stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add("deleted", FLAG)
            if self.deletable
            else self.schema
        )

    def undeleted(self, stored: DataFrame) -> DataFrame:
        return (
            stored.filter("deleted IS NOT TRUE").drop("deleted")
            if self.deletable
            else stored
        )

    def not_replaced(self, older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
        join_on = [
            older_df[name].eqNullSafe(newer_df[name]) if self.nullable_key else name
            for name in self.key
        ]
        return older_df.join(newer_df, join_on, "left_anti")


class Part(NamedTuple):
    """An immutable data folder. After a bulk load, `beside` names a second folder with the rows it didn't replace."""

    folder: str
    rows: int
    beside: str | None = None


class TableSubset(NamedTuple):
    """All rows of one table part for a subset of keys."""

    part: Part
    rows: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """The state of the store as of one commit. Tracks which tables were read, for conflict detection."""

    store: "Store"
    version: int = 0
    folders: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    revisions: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)
    tables_read: set[Table] = field(default_factory=set)

    def parts(self, table: Table) -> list[Part]:
        return [Part(*part) for part in self.folders.get(table.name, [])]

    def revision(self, table: Table) -> int:
        """Return the number of commits that have written to a table, excluding compactions."""
        return self.revisions.get(table.name, 0)

    def read(self, table: Table) -> DataFrame:
        self.tables_read.add(table)
        return table.undeleted(self.store.scan(table, self.parts(table)))

    def read_with(self, table: Table, subset: TableSubset | None) -> DataFrame:
        """Return the current rows for at least the subset's keys.

        If the subset's part is still the table's oldest, the subset is read in place of that part.
        """
        parts = self.parts(table)
        if subset is None or parts[:1] != [subset.part]:
            return self.read(table)
        self.tables_read.add(table)
        return table.undeleted(self.store.overlay(table, subset.rows, parts[1:]))


@dataclass(frozen=True)
class Change:
    """The rows to commit to each table, along with the writer's progress metadata."""

    rows: Mapping[Table, DataFrame]
    progress: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """A folder of tables, created on the first commit. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        disable_unsafe_optimization(spark)
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest snapshot by default."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        return Snapshot(
            self,
            version,
            **json.loads((self._commit(version) / "manifest.json").read_text()),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def add(self, updates: Mapping[Table, DataFrame]) -> None:
        """Upsert or append rows to the given tables in one commit. Incoming keys must be unique."""
        self.transact(lambda _: Change(updates))

    def load(self, updates: Mapping[Table, DataFrame]) -> None:
        """Like `add`, but for bulk upserts that replace much of a table. Each resulting row is written only once.

        The commit doesn't read existing rows, so a concurrent stream can never force a long load to retry. Afterwards,
        the few rows that weren't replaced are copied out of the old folders, leaving those folders unreferenced.
        """
        sorted_updates = {
            table: df.sortWithinPartitions(table.key[0])
            for table, df in updates.items()
        }
        written = self._commit_change(lambda _: Change(sorted_updates))
        run_concurrently(
            self.spark,
            *(
                partial(self._shed, table, part)
                for table in updates
                for part in written[table]
            ),
        )

    def transact(self, build_change: Callable[[Snapshot], Change | None]) -> None:
        """Commit the change that `build_change` derives from the latest snapshot, or do nothing if it returns None.

        Uses optimistic concurrency: if another writer modifies what it read, it is retried on the new snapshot.
        """
        written = self._commit_change(build_change)
        latest = self.snapshot()
        for table in written:
            if len(latest.parts(table)) > MAX_PARTS:
                self.compact(table, recent_only=True)

    def compact(self, table: Table, recent_only: bool = False) -> None:
        """Compact a table's parts into one, without changing its rows or blocking other writers.

        Files are sorted by key to enable data skipping on lookups. With `recent_only`, a part with more rows than
        all newer parts combined is skipped, so each row is rewritten only a logarithmic number of times.
        """
        parts = self.snapshot().parts(table)
        skipped, to_compact = [], list(parts)
        while (
            recent_only
            and to_compact
            and 2 * to_compact[0].rows > sum(part.rows for part in to_compact)
        ):
            skipped.append(to_compact.pop(0))
        if len(to_compact) < 2:
            return
        df = (
            self.scan(table, to_compact)
            if skipped
            else table.undeleted(self.scan(table, to_compact))
        )
        compacted = self._write(
            table, df.sortWithinPartitions(table.key[0]) if table.key else df
        )
        self._swap(table, parts, skipped + compacted)

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders that the latest version doesn't reference, for a retention policy to expire later."""
        active_paths = self._paths(table, self.snapshot().parts(table))
        table_dir = Location(self.spark, f"{self.path}/{table.name}")
        return [
            path
            for folder in table_dir.children()
            if (path := f"{table_dir.path}/{folder}") not in active_paths
        ]

    def scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read and merge the given parts, keeping tombstones. `parts` must be ordered oldest first."""

        def read_parts(*selected_parts: Part) -> DataFrame:
            return self.spark.read.schema(table.stored_schema).parquet(
                *self._paths(table, selected_parts)
            )

        if not parts:
            return empty_dataframe(self.spark, table.stored_schema)
        if not table.key or len(parts) == 1:
            return read_parts(*parts)
        column_names = table.stored_schema.names
        newer_df = read_parts(*parts[1:])
        # The oldest part is by far the largest. An anti join avoids shuffling it as long as the others are small.
        unchanged_df = table.not_replaced(read_parts(parts[0]), newer_df)
        if len(parts) > 2:
            folder = element_at(split("_metadata.file_path", "/"), -2)
            recency = array_position(lit([part.folder for part in parts]), folder)
            latest_values = (
                max_by(name, "_recency").alias(name)
                for name in column_names
                if name not in table.key
            )
            newer_df = (
                newer_df.withColumn("_recency", recency)
                .groupBy(*table.key)
                .agg(*latest_values)
            )
        return unchanged_df.unionByName(newer_df).select(*column_names)

    def overlay(
        self, table: Table, base_df: DataFrame, parts: Sequence[Part]
    ) -> DataFrame:
        """Like `scan`, but merge newer `parts` onto a `base_df` small enough to shuffle, reading each part once."""
        if not parts:
            return base_df
        newer_df = self.spark.read.schema(table.stored_schema).parquet(
            *self._paths(table, parts)
        )
        folder = element_at(split("_metadata.file_path", "/"), -2)
        recency = array_position(lit([part.folder for part in parts]), folder)
        versions_df = base_df.withColumn("_recency", lit(0)).unionByName(
            newer_df.withColumn("_recency", recency)
        )
        latest_first = Window.partitionBy(*table.key).orderBy(desc("_recency"))
        # As in `scan`, keys repeated within a part are deduplicated only in newer parts, and only if there are several.
        keep_duplicates = (col("_recency") == 0) | lit(len(parts) == 1)
        rank = when(keep_duplicates, F.rank().over(latest_first)).otherwise(
            row_number().over(latest_first)
        )
        return (
            versions_df.withColumn("_place", rank)
            .filter("_place = 1")
            .select(*table.stored_schema.names)
        )

    def _commit_change(
        self, build_change: Callable[[Snapshot], Change | None]
    ) -> dict[Table, list[Part]]:
        while change := build_change(base := self.snapshot()):
            write_tasks = (
                partial(self._write, table, df) for table, df in change.rows.items()
            )
            written = dict(
                zip(
                    change.rows, run_concurrently(self.spark, *write_tasks), strict=True
                )
            )
            if self._append(base, written, change.progress):
                return written
            log.info("Another writer changed %s; planning again", self.path)
            self._retire(
                path
                for table, parts in written.items()
                for path in self._paths(table, parts)
            )
        return {}

    def _append(
        self,
        base: Snapshot,
        written: Mapping[Table, list[Part]],
        progress: Mapping[str, Any],
    ) -> bool:
        latest = base
        while True:
            folders = {
                table.name: latest.parts(table) + written[table] for table in written
            }
            revisions = {table.name: latest.revision(table) + 1 for table in written}
            if self._publish(
                latest, folders=folders, revisions=revisions, progress=progress
            ):
                return True
            latest = self.snapshot()
            read_conflict = any(
                latest.revision(table) != base.revision(table)
                for table in base.tables_read
            )
            progress_conflict = any(
                latest.progress.get(name) != base.progress.get(name)
                for name in progress
            )
            if read_conflict or progress_conflict:
                return False

    def _shed(self, table: Table, loaded_part: Part) -> None:
        """Rewrite the parts that precede a bulk load, keeping only the rows it didn't replace."""
        parts = self.snapshot().parts(table)
        if loaded_part not in parts[1:]:
            return
        old_parts = parts[: parts.index(loaded_part)]
        unchanged_df = table.not_replaced(
            table.undeleted(self.scan(table, old_parts)),
            self.scan(table, [loaded_part]),
        )
        written = self._write(table, unchanged_df.sortWithinPartitions(table.key[0]))
        combined_parts = [
            Part(loaded_part.folder, loaded_part.rows + part.rows, part.folder)
            for part in written
        ]
        self._swap(table, [*old_parts, loaded_part], combined_parts or [loaded_part])

    def _swap(self, table: Table, old_parts: list[Part], new_parts: list[Part]) -> None:
        """Replace a table's oldest parts with equivalent ones in the manifest, unless they were already replaced."""
        while (latest := self.snapshot()).parts(table)[: len(old_parts)] == old_parts:
            if self._publish(
                latest,
                folders={table.name: new_parts + latest.parts(table)[len(old_parts) :]},
            ):
                break
        active_paths = self._paths(table, self.snapshot().parts(table))
        self._retire(
            path
            for path in self._paths(table, old_parts + new_parts)
            if path not in active_paths
        )

    def _retire(self, paths: Iterable[str]) -> None:
        """Mark folders as unused, and delete those written by this run whose retention period has expired."""
        now = time.monotonic()
        retention_seconds = float(
            self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        _unused_since.update({path: now for path in paths if path in _owned_folders})
        for path, retired_at in _unused_since.copy().items():
            if (
                path.startswith(f"{self.path}/")
                and now - retired_at >= retention_seconds
            ):
                _unused_since.pop(path, None)
                if folder := _owned_folders.pop(path, None):
                    folder.remove()

    def _paths(self, table: Table, parts: Iterable[Part]) -> list[str]:
        return [
            f"{self.path}/{table.name}/{name}"
            for part in parts
            for name in (part.folder, part.beside)
            if name
        ]

    def _write(self, table: Table, df: DataFrame) -> list[Part]:
        folder = TemporaryFolder(self.spark, f"{self.path}/{table.name}", "rows")
        schema = table.stored_schema if "deleted" in df.columns else table.schema
        cast_exprs = (
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in schema
        )
        row_count = write_measured(df.selectExpr(*cast_exprs), folder.path)["rows"]
        if not row_count:
            folder.remove()
            return []
        _owned_folders[folder.path] = folder
        return [Part(folder.path.rpartition("/")[2], row_count)]

    def _publish(self, after: Snapshot, **updates: Mapping[str, Any]) -> bool:
        sections = ("folders", "revisions", "progress")
        manifest = json.dumps(
            {
                name: {**getattr(after, name), **updates.get(name, {})}
                for name in sections
            }
        )
        commit_dir = self._commit(after.version + 1)
        return commit_dir.create_once(
            lambda staging_dir: (staging_dir / "manifest.json").write_text(manifest)
        )

    def _commit(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:012d}")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so there is no need to list them."""
        latest_version, step = self._last_seen, 1
        while self._commit(latest_version + step).exists():
            latest_version = latest_version + step
            step = step * 2
        candidates = range(latest_version + 1, latest_version + step)
        latest_version += bisect_left(
            candidates, True, key=lambda version: not self._commit(version).exists()
        )
        self._last_seen = latest_version
        return latest_version
