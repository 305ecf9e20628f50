"""Streaming output tables that can be read while their jobs are running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.model.vocabulary import MATCH_STATISTICS
from touchline.operators.merges import last_per_key
from touchline.sources.store import TableAppend
from touchline.sources.warehouse import Warehouse

SCOREBOARD_COUNTS = ("goals", "shootout_goals", "yellow_cards", "red_cards")
MATCH_TEAM_KEY = ("match_id", "team_id")


def _aggregate_scores(rows: DataFrame) -> DataFrame:
    return rows.groupBy("match_id", "team_name").agg(
        *(F.sum(name).alias(name) for name in SCOREBOARD_COUNTS),
        F.max("last_minute").alias("last_minute"),
    )


def _aggregate_hourly_counts(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("event_count", "without_player"))
    return rows.groupBy("window_start", "event_type").agg(*counts)


def _get_latest_reports(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, MATCH_TEAM_KEY, ["last_updated", *MATCH_STATISTICS])


# Per-table function that merges rows with the same key, or None for append-only tables.
# The merge is applied to each batch and again on read, so it must be associative.
MERGE_FUNCTIONS: dict[str, Callable[[DataFrame], DataFrame] | None] = {
    "event_facts": None,
    "goal_assist_pairs": None,
    "scoreboard": _aggregate_scores,
    "hourly_events": _aggregate_hourly_counts,
    "team_stats": _get_latest_reports,
}


class LiveTable:
    """A merge-on-read table that a stream appends to without a full rewrite per batch."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.store = warehouse.live(name)
        self._name = name
        self._merge = MERGE_FUNCTIONS[name]

    def adding(self, rows: DataFrame) -> dict[str, TableAppend]:
        """Return the append to stage for a batch's rows, keyed by table name."""
        return {self._name: TableAppend(rows, self._merge)}

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        snapshot = self.store.snapshot()
        rows = snapshot.read(self._name)
        has_multiple_folders = len(snapshot.tables[self._name].folders) > 1
        return self._merge(rows) if self._merge and has_multiple_folders else rows


def read_live_table(
    spark: SparkSession, warehouse_dir: str, live_table: str
) -> DataFrame:
    """Read a live table as of its last committed batch, whether or not its job is running."""
    return LiveTable(Warehouse(spark, warehouse_dir), live_table).read()
