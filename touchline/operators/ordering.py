"""Row numbering, running totals and top-k without moving a table or skewed group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from touchline.operators.copies import group_duplicates_into_blocks, number_duplicates
from touchline.operators.lookups import Keys, to_key_list, lookup_required
from touchline.operators.merges import union_by_name
from touchline.session import get_shuffle_partitions
from touchline.sources.literals import create_literal_df
from touchline.sources.scratch import checkpoint, materialize


def ascending(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(name) for name in names]


def number_rows(
    df: DataFrame, name: str, order: Sequence[Column], has_copies: bool = False
) -> DataFrame:
    """Add a global row number in ``order``, starting at 1.

    Only exact duplicates may tie; set ``has_copies`` if the input can contain them.

    Range partitions are sorted and numbered independently. Their bounds are sampled, so they are
    fixed by a checkpoint before their sizes (one row per partition) are converted to offsets.
    """
    if has_copies:
        order = [*order, col("_copy")]
        num_partitions = get_shuffle_partitions(df.sparkSession)
        repartitioned = number_duplicates(df, "_copy").repartitionByRange(
            num_partitions, *order
        )
    else:
        repartitioned = df.repartitionByRange(*order)
    positions = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    sorted_df = checkpoint(
        repartitioned.sortWithinPartitions(*order).withColumns(positions)
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    offset_rows, next_number = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offset_rows.append((partition_id, next_number - min_row_id))
        next_number += row_count
    offsets = create_literal_df(
        df.sparkSession, offset_rows, "_range int, _shift bigint"
    )
    row_number = (col("_slot") + col("_shift")).alias(name)
    return lookup_required(sorted_df, offsets, "_range").select(row_number, *df.columns)


def running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    partition_by: Keys,
    bucket: Column,
    order: Sequence[Column],
) -> DataFrame:
    """Add the cumulative sum of an integer ``amount`` within each group.

    Rows are sorted by ascending ``bucket``, nulls last, then by ``order``, which must have no ties.
    Buckets are summed independently, so only one subtotal per bucket is sent to a single task,
    even for a large group. ``df`` is scanned twice.
    """
    group_keys = to_key_list(partition_by)
    bucketed = df.withColumns({"_section": bucket, "_amount": amount.cast("bigint")})
    preceding_window = _cumulative_window(group_keys, ascending("_section"), last=-1)
    offsets = (
        bucketed.groupBy(*group_keys, "_section")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn(
            "_amount", coalesce(F.sum("_amount").over(preceding_window), lit(0))
        )
        .withColumn("_is_carry", lit(True))
    )
    bucket_window = _cumulative_window(
        [*group_keys, "_section"], [*ascending("_is_carry"), *order]
    )
    totals = union_by_name([bucketed, offsets]).withColumn(
        name, F.sum("_amount").over(bucket_window)
    )
    return totals.where(col("_is_carry").isNull()).select(*df.columns, name)


def number_within(
    df: DataFrame, name: str, partition_by: Keys, order: Sequence[Column]
) -> DataFrame:
    """Add a row number per group in ``order``, starting at 1. Only exact duplicates may tie.

    Duplicates are counted before the shuffle, so each task sorts only a group's distinct rows. For
    groups that grow with the data, use :func:`running_total`.
    """
    group_keys = to_key_list(partition_by)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    running_count = F.sum("_copies").over(
        _cumulative_window(group_keys, [*order, col("_first_copy")])
    )
    row_numbers = sequence(col("_through") - col("_copies") + 1, "_through")
    blocks = group_duplicates_into_blocks(df).withColumn("_through", running_count)
    repartitioned = blocks.repartition(num_partitions, *group_keys, "_first_copy")
    return repartitioned.select(*df.columns, explode(row_numbers).alias(name))


def top_rows(df: DataFrame, name: str, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows in ``order``, numbered from 1. Each task emits at most ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).withColumn(name, row_number)


def top_ranks_within(
    df: DataFrame, name: str, partition_by: Keys, count_col: str, k: int
) -> DataFrame:
    """Return rows ranked in the top ``k`` by ``count_col`` per non-null group. Ties share a rank.

    Ranks are computed from each group's histogram of counts, which stays small: counts that sum to
    ``n`` have fewer than ``sqrt(2n)`` distinct values.
    """
    group_keys = to_key_list(partition_by)
    materialized = materialize(df)
    preceding_window = _cumulative_window(group_keys, [desc(count_col)], last=-1)
    ranks = (
        materialized.groupBy(*group_keys, count_col)
        .agg(count("*").alias("_tied"))
        .withColumn(name, coalesce(F.sum("_tied").over(preceding_window), lit(0)) + 1)
        .where(col(name) <= k)
        .drop("_tied")
    )
    return lookup_required(materialized, ranks, [*group_keys, count_col])


def _cumulative_window(
    group_keys: Sequence[str], order: Sequence[Column], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )
