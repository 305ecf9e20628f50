"""Union and deduplicate rows from multiple sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from touchline.operators.filters import any_null
from touchline.operators.lookups import Keys, to_key_list


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )


def first_per_key(df: DataFrame, key: Keys, order: Sequence[str | Column]) -> DataFrame:
    """Return the first row per key by ascending ``order``, nulls last. Tied rows must be identical.

    Uses an aggregation instead of a window so that skewed keys are reduced before the shuffle.
    """
    sort_columns = [
        col(column) if isinstance(column, str) else column for column in order
    ]
    sort_key = struct(
        *(field for column in sort_columns for field in (column.isNull(), column))
    )
    keys = to_key_list(key)
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(values, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(df: DataFrame, key: Keys, order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ascending ``order``, nulls first. Other columns break ties."""
    keys = to_key_list(key)
    tiebreakers = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *tiebreakers)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def merge_first_wins(sources: Sequence[DataFrame], key: Keys) -> DataFrame:
    """Merge sources and deduplicate by key, giving priority to earlier sources.

    Ties are broken by the non-key columns in ascending order, nulls last. As with a SQL unique
    constraint, keys that contain a null never conflict: each source keeps all of its distinct
    rows with such keys.
    """
    keys = to_key_list(key)
    columns = sources[0].columns
    order = ["_priority", *(name for name in columns if name not in keys)]
    candidates = union_by_name(
        df.withColumn("_priority", lit(rank)) for rank, df in enumerate(sources)
    )
    candidates = candidates.withColumn("_apart", when(any_null(keys), struct(*order)))
    return first_per_key(candidates, [*keys, "_apart"], order).select(*columns)
