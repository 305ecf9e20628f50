"""Warehouse directory layout."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

from touchline.sources.filesystem import Location
from touchline.sources.scratch import get_checkpoint_dir
from touchline.sources.store import TableStore

log = logging.getLogger(__name__)


class Warehouse:
    """The table stores under one root, by default a new subdirectory of the checkpoint directory.

    Attributes:
        raw: Ingested source files, before cleaning.
        streamed_raw: The same raw data, ingested file by file on arrival.
        model: The published star schema.
        rebuild: Staging area for a model rebuild. It shares the published model's files, so
            publishing it copies no data.
        reports: Datasets for the report pages.
        quarantine: Rows rejected by data quality checks.
        maintained: Tables that are updated in place rather than rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None:
            path = (get_checkpoint_dir(spark) / f"warehouse-{uuid.uuid4().hex}").path
            log.info("No warehouse folder was given; using %s", path)
        self.spark = spark
        self.root = Location(spark, str(path))
        self.raw = self._store("raw")
        self.streamed_raw = self.live("landing")
        self.model = self._store("model")
        self.rebuild = TableStore(spark, self.model.root.path, manifests="rebuild")
        self.reports = self._store("reports")
        self.quarantine = self._store("quarantine")
        self.maintained = self._store("maintained")

    def live(self, job_name: str) -> TableStore:
        """Return the store for a streaming job, which is its only writer."""
        return self._store(f"live/{job_name}")

    def unused_folders(self) -> list[str]:
        """List directories left by old table versions and failed runs, across all stores."""
        streaming_stores = map(self.live, (self.root / "live").child_names())
        stores = (
            self.raw,
            self.reports,
            self.quarantine,
            self.maintained,
            *streaming_stores,
        )
        unused = [directory for store in stores for directory in store.unused_folders()]
        return unused + self.model.unused_folders(self.rebuild.snapshot())

    def _store(self, subdir: str) -> TableStore:
        return TableStore(self.spark, (self.root / subdir).path)
