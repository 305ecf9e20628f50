"""Aggregations shared by reports and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from touchline.operators.lookups import Keys, to_key_list
from touchline.operators.merges import union_by_name, union_with_tag


def count_by(df: DataFrame, group_by: Keys = (), name: str = "row_count") -> DataFrame:
    """Count rows per group, including null groups, or in total if ``group_by`` is empty."""
    return df.groupBy(*to_key_list(group_by)).agg(count("*").alias(name))


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` (0 if empty) and ``column_count`` for each ``table_name``."""
    sizes = {
        name: count_by(df).withColumn("column_count", lit(len(df.columns)))
        for name, df in tables.items()
    }
    return union_with_tag(sizes, "table_name")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return get_table_sizes(tables).drop("column_count")


def count_by_conditions(
    df: DataFrame, group_by: Keys, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count matching rows per group, with one output column for each named condition."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return df.groupBy(*to_key_list(group_by)).agg(*counts)


def pivot_counts(
    df: DataFrame, group_by: Keys, pivot_col: str, columns: Mapping[str, str | None]
) -> DataFrame:
    """Count rows per group, pivoted on ``pivot_col``.

    ``columns`` maps each output column to its pivot value, which may be null.
    """
    conditions = {
        name: col(pivot_col).eqNullSafe(value) for name, value in columns.items()
    }
    return count_by_conditions(df, group_by, conditions)


def unpivot_shares(
    df: DataFrame,
    id_columns: Keys,
    columns: Mapping[str, str],
    output_names: tuple[str, str, str],
) -> DataFrame:
    """Unpivot count columns into label, count and share columns named by ``output_names``.

    ``columns`` maps each count column to its label. Shares are null if all counts are 0.
    """
    label_col, count_col, share_col = output_names
    total = sum(col(column) for column in columns)
    row_structs = (
        struct(
            lit(label).alias(label_col),
            col(column).alias(count_col),
            try_divide(col(column), total).alias(share_col),
        )
        for column, label in columns.items()
    )
    return df.select(*to_key_list(id_columns), inline(array(*row_structs)))


def drill_across(aggregates: Sequence[DataFrame], group_by: Keys) -> DataFrame:
    """Combine aggregates from different fact tables, each with one row per group.

    A union followed by an aggregation preserves null groups and groups present in only one fact
    table, and avoids join fan-out.
    """
    if len(aggregates) == 1:
        return aggregates[0]
    group_keys = to_key_list(group_by)
    unioned = union_by_name(aggregates)
    measures = (
        F.max(name).alias(name) for name in unioned.columns if name not in group_keys
    )
    return unioned.groupBy(*group_keys).agg(*measures)
