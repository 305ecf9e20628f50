"""Incrementally ingest CSV files into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.model.inputs import raw_table_name
from touchline.operators.aggregates import count_by
from touchline.operators.lookups import (
    left_join_dimension,
    filter_matched,
    filter_unmatched,
)
from touchline.operators.projections import project
from touchline.plans.landing import FILE_LOG, open_delivery
from touchline.sources.csv_text import split_records
from touchline.sources.csv_types import storable_schema
from touchline.sources.raw import InputFolder
from touchline.sources.scratch import temporary_table
from touchline.sources.store import TableAppend, Snapshot, TableFiles
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_land_new_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new file to its raw table exactly once and return the full file log.

    Unreadable files are logged and skipped. Columns are stored as strings because a type inferred
    from earlier files may not fit later ones. Downstream builds read these tables unless the
    files have since been batch loaded.
    """
    store = Warehouse(spark, warehouse_dir).streamed_raw
    files = InputFolder(spark, input_dir).stream("source_files", pace.files_per_batch)
    run_stream(files, store, _append_files, pace)
    return store.read(FILE_LOG).drop("fault")


def _append_files(files: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
    spark = snapshot.store.spark
    with temporary_table(
        spark, _find_duplicate_paths(files, snapshot)
    ) as duplicate_paths:
        new_files = files
        if not duplicate_paths.isEmpty():
            batch_duplicates = filter_matched(
                files, duplicate_paths.where("landed IS NULL"), "file_path"
            )
            new_files = filter_unmatched(files, duplicate_paths, "file_path")
            new_files = new_files.union(batch_duplicates.dropDuplicates(["file_path"]))
        with open_delivery(spark, split_records(new_files)) as delivery:
            appends = {FILE_LOG: TableAppend(delivery.file_log())}
            for table, columns in delivery.column_types(infer=False).items():
                name = raw_table_name(*table)
                existing_schema = (
                    snapshot.tables[name].schema if name in snapshot.tables else None
                )
                appends[name] = TableAppend(
                    delivery.rows(table, storable_schema(columns, existing_schema))
                )
            return snapshot.stage_additions(appends)


def _find_duplicate_paths(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Find paths duplicated in the batch or already ``landed``, without shuffling file contents."""
    path_counts = count_by(files, "file_path")
    file_log = (
        snapshot.read(FILE_LOG) if FILE_LOG in snapshot.tables else path_counts.limit(0)
    )
    landed_paths = project(
        filter_matched(file_log, path_counts, "file_path"),
        "file_path",
        landed=lit(True),
    )
    return left_join_dimension(path_counts, landed_paths, "file_path").where(
        "landed OR row_count > 1"
    )
