"""Distribute duplicate rows across partitions to avoid skew.

A shuffle sends identical rows to the same partition, and a random salt could drop or duplicate
rows on task retry. Counting duplicates and expanding them again in blocks is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from touchline.session import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000


def group_duplicates_into_blocks(df: DataFrame) -> DataFrame:
    """Return one row per block of duplicates, with offset ``_first_copy`` and size ``_copies``."""
    total = col("_total")
    block_offsets = sequence(lit(0), total - 1, lit(COPIES_PER_BLOCK))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_total"))
        .withColumn("_first_copy", explode(block_offsets))
        .withColumn("_copies", least(total - col("_first_copy"), lit(COPIES_PER_BLOCK)))
        .drop("_total")
    )


def number_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Make every row unique by adding a zero-based index within each set of duplicates."""
    blocks = group_duplicates_into_blocks(df)
    offset = col("_first_copy")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    overflow = blocks.where(offset > 0).repartition(num_partitions, *df.columns, offset)
    indices = explode(sequence(offset, offset + col("_copies") - 1))
    return (
        blocks.where(offset == 0)
        .union(overflow)
        .select(*df.columns, indices.alias(name))
    )
