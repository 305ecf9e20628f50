"""Lookup joins against dimension tables with one row per key.

Every dimension grows with the data, and join keys can be heavily skewed. Each join therefore
checks the dimension's size and chooses between a broadcast join and a shuffle join in which
adaptive query execution (AQE) can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
    when,
)

from touchline.operators.filters import any_null
from touchline.sources.scratch import materialize

Keys = str | Sequence[str]

IS_NON_SKEWED = "_is_uncrowded"

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


@dataclass(frozen=True)
class KeyMap:
    """A dimension that maps each id to a 64-bit key that is usually predictable from the id.

    If it is too large to broadcast, a lookup shuffles only the distinct ids to find mispredicted
    keys, then joins the input against just those exceptions. The input is scanned twice.

    Attributes:
        entries: Two columns: a unique id and its non-null key.
        guess: Predicts the key for an id. Mispredictions affect performance, not correctness.
        most_rows: Optional skew threshold. If set, the exception scan also counts rows per id, and
            the lookup adds the :data:`IS_NON_SKEWED` column, true for ids at or below it.
        exceptions: Precomputed by :func:`prepare_key_maps`. If unset, each lookup computes them.
    """

    entries: DataFrame
    guess: Callable[[Column], Column]
    most_rows: int | None = None
    exceptions: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        return self.entries.columns


Dimension = DataFrame | KeyMap


def rename_dimension_columns(
    dimension: Dimension, renames: dict[str, str]
) -> Dimension:
    """Rename the dimension columns listed in ``renames``."""
    if isinstance(dimension, KeyMap):
        return replace(
            dimension, entries=rename_dimension_columns(dimension.entries, renames)
        )
    return dimension.toDF(*(renames.get(name, name) for name in dimension.columns))


def prepare_key_maps(ids: DataFrame, *key_maps: KeyMap) -> list[KeyMap]:
    """Return the key maps with their exceptions precomputed in a single scan of ``ids``.

    ``ids`` must have one id column per map, in the same order and all of the same type. The
    returned maps must not be used to look up any other ids.
    """
    by_column = dict(zip(ids.columns, key_maps, strict=True))
    large_maps = {
        on: key_map
        for on, key_map in by_column.items()
        if not fits_broadcast(key_map.entries)
    }
    if large_maps:
        all_exceptions = materialize(_find_key_exceptions(ids, large_maps))
        # Materialize per map so a small exception set can be broadcast even if another is large.
        materialize_each = len(large_maps) > 1 and not fits_broadcast(all_exceptions)
        for index, (on, key_map) in enumerate(large_maps.items()):
            exceptions = all_exceptions.where(col("_map") == index).drop("_map")
            by_column[on] = replace(
                key_map,
                exceptions=materialize(exceptions) if materialize_each else exceptions,
            )
    return list(by_column.values())


def filter_possibly_skewed(df: DataFrame) -> DataFrame:
    """Return rows that a :class:`KeyMap` lookup has not flagged as non-skewed."""
    return (
        df.where(~col(IS_NON_SKEWED).eqNullSafe(True))
        if IS_NON_SKEWED in df.columns
        else df
    )


def to_key_list(keys: Keys) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it won't broadcast a dimension
    built by a join until the fact table has been shuffled. A table with one row per key is no
    larger than its combined inputs, so their sum is the appropriate upper bound.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return sum(int(str(size)) for size in sizes) <= threshold


def lookup_required(df: DataFrame, dimension: Dimension, on: Keys) -> DataFrame:
    """Inner join a dimension that is unique on ``on``, dropping unmatched rows.

    Join keys that contain a null never match.
    """
    return _join(df, dimension, on, "inner")


def left_join_dimension(df: DataFrame, dimension: Dimension, on: Keys) -> DataFrame:
    """Left join a dimension that is unique on ``on``.

    If the dimension is aggregated by the join key, Catalyst can infer that the row count is
    unchanged and eliminates the join from queries that use none of the added columns.
    """
    return _join(df, dimension, on, "left")


def shuffle_join_dimension(df: DataFrame, dimension: DataFrame, on: Keys) -> DataFrame:
    """Left join without broadcasting, for a dimension that changes on every loop iteration."""
    return _hide_partitioning(
        df.join(_hide_partitioning(dimension).hint("merge"), to_key_list(on), "left")
    )


def lookup_optional(df: DataFrame, dimension: Dimension, on: Keys) -> DataFrame:
    """Deduplicate a dimension on the join key, then left join it.

    Use this when the dimension may have duplicates or Catalyst cannot infer its uniqueness.
    """
    deduped = (
        dimension
        if isinstance(dimension, KeyMap)
        else dimension.dropDuplicates(to_key_list(on))
    )
    return left_join_dimension(df, deduped, on)


def lookup_roles(
    df: DataFrame, dimension: Dimension, on: str, roles: Sequence[str]
) -> DataFrame:
    """Left join a role-playing dimension on each ``<role>_<on>``, prefixing its columns by role."""
    for role in roles:
        prefixed = rename_dimension_columns(
            dimension, {name: f"{role}_{name}" for name in dimension.columns}
        )
        df = left_join_dimension(df, prefixed, f"{role}_{on}")
    return df


def extend(df: DataFrame, on: Keys, *extensions: DataFrame) -> DataFrame:
    """Left join tables one-to-one. ``df`` and every extension must be unique on ``on``.

    Unique keys cannot be skewed, so the joins can reuse either side's partitioning.
    """
    for extension in extensions:
        df = df.join(extension, to_key_list(on), "left")
    return df


def filter_matched(df: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is in ``lookup_df`` (semi join), which should not be heavily skewed."""
    return _join(df, lookup_df.select(*to_key_list(on)), on, "left_semi").select(
        *df.columns
    )


def filter_unmatched(df: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key contains no nulls and is missing from ``lookup_df`` (anti join)."""
    keys = to_key_list(on)
    non_null_df = df.where(~any_null(keys))
    return _join(non_null_df, lookup_df.select(*keys), on, "left_anti").select(
        *df.columns
    )


def resolve_aliases(
    df: DataFrame, column: str, aliases: DataFrame, into: str | None = None
) -> DataFrame:
    """Map names in ``column`` to their canonical form, in place or in the ``into`` column.

    ``aliases`` maps a unique ``source_name`` to a ``canonical_name``. Matching is exact and
    non-transitive; unmapped names and nulls are left unchanged.
    """
    mapping = aliases.select(
        col("source_name").alias(column), col("canonical_name").alias("_canonical")
    )
    resolved = left_join_dimension(df, mapping, column).select(
        *df.columns, "_canonical"
    )
    return resolved.withColumn(into or column, coalesce("_canonical", column)).drop(
        "_canonical"
    )


def _join(df: DataFrame, dimension: Dimension, on: Keys, how: str) -> DataFrame:
    if isinstance(dimension, KeyMap):
        if not fits_broadcast(dimension.entries):
            return _join_by_predicted_key(df, dimension, *to_key_list(on), how)
        dimension = dimension.entries
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), to_key_list(on), how)
    return _hide_partitioning(
        df.join(_hide_partitioning(dimension), to_key_list(on), how)
    )


def _join_by_predicted_key(
    df: DataFrame, key_map: KeyMap, on: str, how: str
) -> DataFrame:
    """Perform a left or inner join by predicting keys and joining only against the exceptions."""
    if key_map.exceptions is None:
        (key_map,) = prepare_key_maps(df.select(on), key_map)
    (key_col,) = set(key_map.columns) - {on}
    predicted = key_map.guess(col(on))
    error = col("_error")
    exceptions = key_map.exceptions.withColumnRenamed("_id", on).withColumn(
        "_is_listed", lit(True)
    )
    resolved_key = when(col("_is_listed"), predicted.bitwiseXOR(error)).when(
        isnotnull(on), predicted
    )
    keyed = left_join_dimension(df, exceptions, on).withColumn(key_col, resolved_key)
    if key_map.most_rows is not None:
        # A literal lets Spark constant-fold a filter for skewed ids and skip the scan.
        no_skewed_ids = exceptions.where("_is_crowded").isEmpty()
        is_non_skewed = (
            lit(True) if no_skewed_ids else ~col("_is_crowded").eqNullSafe(True)
        )
        keyed = keyed.withColumn(IS_NON_SKEWED, is_non_skewed)
    keyed = keyed.drop("_error", "_is_listed", "_is_crowded")
    return keyed.where(isnotnull(key_col)) if how == "inner" else keyed


def _find_key_exceptions(ids: DataFrame, key_maps: dict[str, KeyMap]) -> DataFrame:
    """Return each unknown, mispredicted or skewed ``_id`` per ``_map``.

    ``_error`` is the XOR of the actual and predicted keys, or null for an unknown id.
    """
    id_rows = ids.select(posexplode(array(*key_maps)).alias("_map", "_id"))
    skew_threshold = lit(None)
    for index, (on, key_map) in enumerate(key_maps.items()):
        (key_col,) = set(key_map.columns) - {on}
        error_mask = col(key_col).bitwiseXOR(key_map.guess(col(on)))
        entries = key_map.entries.select(lit(index), on, error_mask).toDF(
            "_map", "_id", "_error"
        )
        id_rows = id_rows.unionByName(entries, allowMissingColumns=True)
        skew_threshold = when(col("_map") == index, key_map.most_rows).otherwise(
            skew_threshold
        )
    error = col("_error")
    is_skewed = F.max(error).isNotNull() & (count_if(error.isNull()) > skew_threshold)
    id_stats = id_rows.groupBy("_map", "_id").agg(
        F.max(error).alias("_error"), is_skewed.alias("_is_crowded")
    )
    return id_stats.where(~error.eqNullSafe(0) | col("_is_crowded"))


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``df`` from the planner with a no-op coalesce.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on rows being co-located by key.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
