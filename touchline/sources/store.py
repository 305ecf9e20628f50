"""A store of named Parquet tables with atomic multi-table commits.

Each table version is written to its own directory, and a small versioned manifest lists the
current directories. A job that fails before committing has no visible effect, and readers get
snapshot isolation. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.session import run_concurrently
from touchline.sources.filesystem import Location

# When appends bring a table to this many directories, the smaller ones are compacted.
MAX_FOLDERS = 16


class MissingTableError(LookupError):
    """Raised when a job requires tables that have not been committed yet."""


@dataclass(frozen=True)
class TableFiles:
    """The data directories (relative to the store root) and schema of one table version."""

    folders: tuple[str, ...]
    schema: StructType

    def followed_by(self, appended: TableFiles) -> TableFiles:
        """Combine both file sets and merge their schemas. New columns are null in older files."""
        types = {field.name: field.dataType for field in self.schema}
        for field in appended.schema:
            if types.get(field.name, field.dataType) != field.dataType:
                raise TypeError(
                    f"Appending would change the type of column {field.name}"
                )
        added = [field for field in appended.schema if field.name not in types]
        return TableFiles(
            self.folders + appended.folders, StructType(self.schema.fields + added)
        )


@dataclass(frozen=True)
class TableAppend:
    """Rows to append to a table.

    Attributes:
        fold: Combines rows with the same key. Reapplied on every compaction.
        order: Columns to sort by, enabling data skipping for range queries.
    """

    rows: DataFrame
    fold: Callable[[DataFrame], DataFrame] | None = None
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """A store's tables and job metadata (``notes``) as of one commit."""

    store: TableStore
    version: int
    tables: Mapping[str, TableFiles]
    notes: Mapping[str, Any]

    def require(self, names: Iterable[str], error_hint: str = "") -> None:
        missing = [name for name in names if name not in self.tables]
        if missing:
            message = f"{self.store.root.path} lacks {', '.join(missing)}. {error_hint}"
            raise MissingTableError(message.strip())

    def read(self, name: str) -> DataFrame:
        self.require([name])
        return self.store.open(self.tables[name])

    def stage_additions(
        self, appends: Mapping[str, TableAppend]
    ) -> dict[str, TableFiles]:
        """Stage appends to new or existing tables and return the files to commit."""

        def stage_append(name: str) -> TableFiles:
            return self.store.stage_addition(name, appends[name], self.tables.get(name))

        return run_concurrently(self.store.spark, stage_append, appends)

    def commit(
        self,
        tables: Mapping[str, TableFiles],
        notes: Mapping[str, Any] | None = None,
        withdraw: Iterable[str] = (),
    ) -> Snapshot:
        """Commit ``tables`` atomically. Other tables are retained unless listed in ``withdraw``.

        Raises ``FileExistsError`` if another job has committed since this snapshot was taken.
        """
        dropped = set(withdraw)
        retained = {
            name: files for name, files in self.tables.items() if name not in dropped
        }
        new_snapshot = Snapshot(
            self.store,
            self.version + 1,
            {**retained, **tables},
            {**self.notes, **(notes or {})},
        )
        table_entries = {
            name: {"folders": files.folders, "schema": files.schema.jsonValue()}
            for name, files in new_snapshot.tables.items()
        }
        manifest = json.dumps({"tables": table_entries, "notes": new_snapshot.notes})
        self.store.manifest(new_snapshot.version).create_text(manifest)
        return new_snapshot


class TableStore:
    """Named tables under ``root``. Stores with the same root share data files, not manifests."""

    def __init__(
        self, spark: SparkSession, root: str, manifests: str = "published"
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._manifests = self.root / f"_{manifests}"

    def manifest(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been committed."""
        names = [
            name for name in self._manifests.child_names() if name.endswith(".json")
        ]
        if not names:
            return Snapshot(self, 0, {}, {})
        version = int(max(names).removesuffix(".json"))
        manifest = json.loads(self.manifest(version).read_text())
        tables = {
            name: TableFiles(
                tuple(table["folders"]), StructType.fromJson(table["schema"])
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableFiles:
        """Write ``df`` to a new directory that is not visible to readers until committed.

        A partitioned table can be replaced but not appended to.
        """
        # Table names can come from input data, so sanitize them to prevent path traversal.
        directory = f"{re.sub(r'[^A-Za-z0-9_]', '_', name)[:100]}/{uuid.uuid4().hex}"
        path = (self.root / directory).path
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
        return TableFiles((directory,), df.schema)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Stage independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )

    def stage_addition(
        self, name: str, batch: TableAppend, existing: TableFiles | None
    ) -> TableFiles:
        """Stage an append to ``existing``, compacting to stay below :data:`MAX_FOLDERS`.

        Compaction is size-tiered to limit write amplification: beyond the two smallest, a
        directory is merged with all smaller ones only once their combined size reaches its own.
        """
        combine = batch.fold or (lambda df: df)
        df = combine(batch.rows)
        files = self.stage(
            name, df.sortWithinPartitions(*batch.order) if batch.order else df
        )
        files = existing.followed_by(files) if existing else files
        if len(files.folders) < MAX_FOLDERS:
            return files

        sizes, dirs = zip(*sorted(((self.root / d).size(), d) for d in files.folders))
        running_totals = list(accumulate(sizes))
        count = max(
            [
                2,
                *(
                    i + 1
                    for i in range(1, len(sizes))
                    if sizes[i] <= running_totals[i - 1]
                ),
            ]
        )
        df = combine(self.open(TableFiles(dirs[:count], files.schema)))
        compacted = df.sort(*batch.order) if batch.order else df.hint("rebalance")
        return TableFiles(
            dirs[count:] + self.stage(name, compacted).folders, files.schema
        )

    def scan(self, files: TableFiles) -> DataFrame:
        """Read a table, with any partition columns discovered from directory names placed last."""
        paths = [(self.root / directory).path for directory in files.folders]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def open(self, files: TableFiles) -> DataFrame:
        df = self.scan(files)
        # Spark moves partition columns to the end, so restore the schema's column order.
        return (
            df if df.columns == files.schema.names else df.select(*files.schema.names)
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically replace the given tables, including their schemas."""
        staged = self.stage_all(tables)
        return self.snapshot().commit(staged)

    def append(self, name: str, df: DataFrame) -> Snapshot:
        """Append rows to a table, creating it if it doesn't exist."""
        snapshot = self.snapshot()
        return snapshot.commit(snapshot.stage_additions({name: TableAppend(df)}))

    def unused_folders(self, *snapshots: Snapshot) -> list[str]:
        """List the data directories not referenced by the latest commit or by ``snapshots``."""
        tables = [
            files
            for snap in (self.snapshot(), *snapshots)
            for files in snap.tables.values()
        ]
        referenced = {directory for files in tables for directory in files.folders}
        names = (name for name in self.root.child_names() if not name.startswith("_"))
        dirs = (
            f"{name}/{subdir}"
            for name in names
            for subdir in (self.root / name).child_names()
        )
        return [
            (self.root / directory).path
            for directory in dirs
            if directory not in referenced
        ]
