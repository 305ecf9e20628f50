"""Select the model implementation that a report reads from."""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchline.model.conformed import conform
from touchline.model.interface import Model
from touchline.model.stored import load_published_model
from touchline.sources.warehouse import Warehouse

Folder = str | None


def open_model(spark: SparkSession, input_dir: Folder, warehouse_dir: Folder) -> Model:
    """Load the published model if ``warehouse_dir`` is set; otherwise derive one from ``input_dir``."""
    if warehouse_dir is not None:
        return load_published_model(Warehouse(spark, warehouse_dir))
    if input_dir is None:
        raise FileNotFoundError("Give an input folder or a warehouse")
    return conform(spark, input_dir)
