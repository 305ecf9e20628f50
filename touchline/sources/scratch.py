"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import is_local_mode
from touchline.sources.filesystem import Location


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="touchline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table that is deleted when the application exits.

    This truncates the lineage like a checkpoint, but also supports column pruning and gives
    downstream joins accurate size statistics for choosing a join strategy.
    """
    temp_dir = get_checkpoint_dir(df.sparkSession).child_until_exit("step")
    return _write_and_read(df, temp_dir, partition_by)


@contextmanager
def temporary_table(
    spark: SparkSession, df: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read through ``spark`` and deleted when the context exits."""
    with get_checkpoint_dir(spark).temporary_child("step") as temp_dir:
        yield _write_and_read(df, temp_dir, partition_by)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_read(
    df: DataFrame, directory: Location, partition_by: str | None
) -> DataFrame:
    path = (directory / "rows").path
    df.write.parquet(path, partitionBy=partition_by)
    return directory.spark.read.schema(df.schema).parquet(path)
