"""Write a stream to a table store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.sources.literals import create_literal_df
from touchline.sources.store import Snapshot, TableFiles, TableStore

BatchWriter = Callable[[DataFrame, Snapshot], Mapping[str, TableFiles]]

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the job runs
            until stopped. Otherwise it processes the available input and returns.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame, store: TableStore, write_batch: BatchWriter, trigger_config: Pace
) -> None:
    """Call ``write_batch`` on each micro-batch and commit the tables it stages.

    The batch ID is recorded in the same commit, so an already committed batch that Spark replays
    after a restart is skipped.
    """
    snapshot = store.snapshot()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id > snapshot.notes.get(_LAST_BATCH_KEY, -1):
            snapshot = snapshot.commit(
                write_batch(batch, snapshot), {_LAST_BATCH_KEY: batch_id}
            )

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", (store.root / "_checkpoint").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not snapshot.tables:
        # No input yet. Commit empty tables so readers don't fail on missing ones.
        snapshot.commit(
            write_batch(
                create_literal_df(store.spark, [], stream.schema.toDDL()), snapshot
            )
        )
