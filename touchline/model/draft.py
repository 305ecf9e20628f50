"""Stage and validate model tables before they are committed."""

from __future__ import annotations

from concurrent.futures import Executor, Future

from pyspark.sql import DataFrame

from touchline.model import integrity
from touchline.model.star import TABLES, get_bucket_spec
from touchline.sources.store import Snapshot, TableFiles


class Draft:
    """Uncommitted versions of model tables, staged on top of a base snapshot.

    Writes are asynchronous, and a read blocks only on that table's write, so independent tables are
    written concurrently. Tables are validated together so that a shared parent table is read once.
    """

    def __init__(self, base: Snapshot, executor: Executor) -> None:
        self._base = base
        self._background = executor
        self._writes: dict[str, Future[TableFiles]] = {}
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def write(self, table_name: str, df: DataFrame) -> None:
        """Stage ``df`` asynchronously, using the model table's declared columns and key."""
        self._writes[table_name] = self._background.submit(self._stage, table_name, df)

    def read(self, table_name: str) -> DataFrame:
        """Read the staged version of a table, falling back to the base snapshot."""
        files = (
            self._writes[table_name].result()
            if table_name in self._writes
            else self._base.tables[table_name]
        )
        if files.folders not in self._opened:
            self._opened[files.folders] = self._base.store.open(files)
        return self._opened[files.folders]

    def validated_files(self) -> dict[str, TableFiles]:
        """Wait for all writes and return their files, raising the first error or constraint violation."""
        files = {
            table_name: future.result() for table_name, future in self._writes.items()
        }
        integrity.validate(self._base.store.spark, self.read, files)
        return files

    def _stage(self, table_name: str, df: DataFrame) -> TableFiles:
        table = TABLES[table_name]
        stored_df = table.to_stored(df)
        files = self._base.store.stage(
            table_name, stored_df, table.folder_columns(stored_df)
        )
        return TableFiles(
            files.folders, stored_df.drop(*get_bucket_spec(stored_df)).schema
        )
