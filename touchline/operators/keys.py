"""Deterministic surrogate keys that depend on table contents, not row order or partitioning.

A key stores a hash bucket in the low bits and the row's rank within that bucket in the high bits.
Unlike a plain hash it cannot collide, and unlike a sequence it needs no global sort: one shuffle
distributes the buckets evenly. Most keys also remain stable when other rows are added or deleted.
For gapless keys, see :func:`touchline.operators.ordering.number_rows`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from touchline.operators.aggregates import count_by
from touchline.operators.copies import group_duplicates_into_blocks
from touchline.operators.lookups import (
    Keys,
    filter_matched,
    filter_unmatched,
    to_key_list,
)
from touchline.session import get_shuffle_partitions
from touchline.sources.scratch import materialize

BUCKETS = 1 << 31
MAX_FOLDERS = 256
# A parent key with more child rows than this is treated as skewed.
MAX_SIBLINGS = 1 << 15


def with_entity_key(df: DataFrame, name: str, natural_key: Keys) -> DataFrame:
    """Add a positive, unique surrogate key to a table with one row per ``natural_key``."""
    columns = to_key_list(natural_key)
    rank = row_number().over(Window.partitionBy("_bucket").orderBy(*columns)) - 1
    return (
        df.withColumn("_bucket", _bucket(columns))
        .withColumn(name, _key_from_rank(rank))
        .drop("_bucket")
    )


def likely_entity_key(*natural_key: Column) -> Column:
    """Predict the key assigned by :func:`with_entity_key`.

    The prediction is correct for the first entity in each hash bucket, which covers most entities.
    """
    return _bucket(natural_key) + 1


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add a positive, unique surrogate key to each row of a keyless table, including duplicates."""
    block_key = [*df.columns, "_first_copy"]
    blocks = group_duplicates_into_blocks(df).withColumn("_bucket", _bucket(block_key))
    ranked = _rank_duplicates(blocks.repartition("_bucket"), ["_bucket"], block_key)
    return ranked.select(_key_from_rank(col("_rank")).alias(name), *df.columns)


def with_child_key(
    df: DataFrame,
    name: str,
    parent_key: str,
    folders: int,
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`with_row_key`, for tables partitioned by ``parent_key`` modulo ``folders``.

    Each task covers only a few output partitions, so the write needs no extra shuffle and produces
    few files. A key combines the parent key with the row's rank within that parent, which takes
    one shuffle and compresses well. Rows with a skewed parent key are instead distributed across
    hash buckets in blocks of duplicates. Keys are independent of ``folders``, which must divide
    :data:`MAX_FOLDERS`. ``df`` is scanned more than once unless ``skew_candidates`` is provided to
    be counted instead. It must contain all rows of ``df`` for every potentially skewed parent.
    """
    parent = coalesce(parent_key, lit(0)).cast("bigint")
    children = df.withColumn("_parent", parent)
    candidates = (
        children
        if skew_candidates is None
        else skew_candidates.withColumn("_parent", parent)
    )
    child_counts = count_by(candidates, "_parent")
    skewed_keys = materialize(
        child_counts.where(col("row_count") > MAX_SIBLINGS).select("_parent")
    )
    files_per_folder = math.ceil(get_shuffle_partitions(df.sparkSession) / folders)

    def repartition_for_write(subset: DataFrame, key: Column) -> DataFrame:
        shuffle_key = (
            key % folders * files_per_folder
            + floor(key / MAX_FOLDERS) % files_per_folder
        )
        return subset.withColumn("_task", shuffle_key).repartition("_task")

    def assign_keys_by_parent(subset: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("_task", parent_key).orderBy(*df.columns)
        )
        key_prefix = when(isnull(parent_key), 0).otherwise(parent + 1)
        even_key = (key_prefix * MAX_SIBLINGS + rank) * 2
        return repartition_for_write(subset, parent).select(
            even_key.alias(name), *df.columns
        )

    if skewed_keys.isEmpty():
        return assign_keys_by_parent(df)
    block_key = [*df.columns, "_first_copy"]
    bucket = (
        _bucket(block_key) - _bucket(block_key) % MAX_FOLDERS + parent % MAX_FOLDERS
    )
    blocks = group_duplicates_into_blocks(
        filter_matched(children, skewed_keys, "_parent").drop("_parent")
    )
    repartitioned = repartition_for_write(
        blocks.withColumn("_bucket", bucket), col("_bucket")
    )
    odd_key = (_key_from_rank(col("_rank")) * 2 + 1).alias(name)
    keyed = _rank_duplicates(repartitioned, ["_task", "_bucket"], block_key).select(
        odd_key, *df.columns
    )
    return keyed.union(
        assign_keys_by_parent(
            filter_unmatched(children, skewed_keys, "_parent").drop("_parent")
        )
    )


def _rank_duplicates(
    blocks: DataFrame, partition_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Explode blocks of duplicates into rows with a zero-based ``_rank`` within each group."""
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = sequence(col("_end") - col("_copies"), col("_end") - 1)
    with_end_offsets = blocks.withColumn(
        "_end", F.sum("_copies").over(cumulative_window)
    )
    return with_end_offsets.withColumn("_rank", explode(ranks))


def _bucket(columns: Sequence[str | Column]) -> Column:
    return pmod(xxhash64(*columns), lit(BUCKETS))


def _key_from_rank(rank: Column) -> Column:
    return rank.cast("bigint") * BUCKETS + col("_bucket") + 1
