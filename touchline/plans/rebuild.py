"""Run a full warehouse rebuild from an input folder and verify the result."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.flags import recode
from touchline.model import integrity, star
from touchline.model.settings import load_settings
from touchline.model.stored import SETTINGS_METADATA_KEY, load_published_model
from touchline.plans import landing, transforms
from touchline.quality.acceptance import run_acceptance_checks
from touchline.sources.raw import InputFolder
from touchline.sources.store import Snapshot
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Checkpoint metadata key for the fingerprints of the inputs landed by an unfinished rebuild.
_INPUTS_METADATA_KEY = "inputs"


def build_unpublished(
    input_dir: str, warehouse: Warehouse, through_layer: int = max(star.LAYERS)
) -> Snapshot:
    """Land the files and build the layers without publishing, checkpointing after each step.

    An unfinished rebuild resumes from its checkpoint unless its inputs or settings have changed.
    """
    source = InputFolder(warehouse.spark, input_dir)
    settings = load_settings(warehouse.spark, input_dir)
    run_metadata = {
        _INPUTS_METADATA_KEY: source.fingerprints(),
        SETTINGS_METADATA_KEY: settings.to_json(),
    }
    checkpoint = warehouse.rebuild.snapshot()
    if checkpoint.notes == run_metadata:
        log.info("Resuming a rebuild that has stored %d tables", len(checkpoint.tables))
    else:
        checkpoint = _clear_checkpoint(checkpoint)
        landing.land_files(source["source_files"], warehouse.raw)
        landing.land_awards(source, warehouse.raw, settings.current_edition)
        checkpoint = checkpoint.commit({}, run_metadata)

    raw = transforms.load_raw_layer(source, warehouse, settings)
    for layer in range(star.CORE, through_layer + 1):
        if not checkpoint.tables.keys() >= set(star.table_names(layer)):
            checkpoint = checkpoint.commit(
                transforms.stage_layer(layer, raw, checkpoint, settings)
            )
    return checkpoint


def rebuild_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land and transform all inputs, then atomically publish the complete, validated model.

    Rerun to resume after an interruption. Returns the layer, row count and orphaned row count of
    each published table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    checkpoint = build_unpublished(input_dir, warehouse)
    model = warehouse.model.snapshot().commit(checkpoint.tables, checkpoint.notes)
    _clear_checkpoint(checkpoint)

    counts = integrity.row_and_orphan_counts(cache(model.read), star.TABLES)
    layers = {name: str(table.layer) for name, table in star.TABLES.items()}
    layer = recode(col("table_name"), layers).cast("int").alias("layer")
    return counts.select("table_name", layer, "row_count", "broken_references")


def rebuild_with_restart(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test recovery by stopping a rebuild after the core layer and resuming from its checkpoint."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_unpublished(input_dir, warehouse, through_layer=star.CORE)
    return rebuild_warehouse(spark, input_dir, warehouse.root.path)


def verify_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all acceptance checks on the published model. An existing warehouse is not modified."""
    warehouse = transforms.open_warehouse(spark, input_dir, warehouse_dir)
    return run_acceptance_checks(
        load_published_model(warehouse), InputFolder(spark, input_dir)
    )


def _clear_checkpoint(checkpoint: Snapshot) -> Snapshot:
    """Reset the checkpoint so that the next rebuild starts from scratch."""
    return checkpoint.commit(
        {}, {_INPUTS_METADATA_KEY: None}, withdraw=checkpoint.tables
    )
