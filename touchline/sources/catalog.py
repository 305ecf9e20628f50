"""Make stored tables available to SQL by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from touchline.sources.filesystem import Location
from touchline.sources.store import Snapshot


def register_views(snapshot: Snapshot) -> list[str]:
    """Offer every table of a snapshot as a temporary view of the same name."""
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    return list(snapshot.tables)


def create_table_as(df: DataFrame, name: str, parent: Location) -> DataFrame:
    """Store a query as a catalog table with the query's schema, replacing one of that name.

    The table is external and gets a new folder inside ``parent``, so no earlier files are touched.
    """
    folder = parent / uuid.uuid4().hex
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=folder.path)
    return df.sparkSession.table(name)
