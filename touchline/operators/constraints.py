"""Queries that find key constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
)

from touchline.operators.aggregates import count_by
from touchline.operators.filters import any_null
from touchline.operators.lookups import Keys, extend, filter_unmatched, to_key_list


def find_primary_key_violations(df: DataFrame, key: Keys) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    key_counts = count_by(df, key).withColumn("has_null", any_null(to_key_list(key)))
    return key_counts.where((col("row_count") > 1) | col("has_null"))


def is_primary_key(df: DataFrame, column: str) -> bool:
    """Return whether an integer column is unique and non-null.

    Adjacent values are packed into 64-bit bitmaps, which reduces the shuffle for sequential keys.
    """
    key = col(column).cast("bigint")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
    )
    is_valid = count("*").eqNullSafe(bit_count(bit_or(bitmask))).alias("is_whole")
    return (
        df.groupBy(shiftright(key, 6)).agg(is_valid).where("NOT is_whole").count() == 0
    )


def find_unique_violations(df: DataFrame, key: Keys) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return count_by(df.where(~any_null(to_key_list(key))), key).where(
        col("row_count") > 1
    )


def find_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null values of ``column`` missing from the parent table, with ``row_count``."""
    return filter_unmatched(
        count_by(child, column), parent.select(col(parent_key).alias(column)), column
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``empty_count`` per column in a single scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            (count_if(col(name) == "") if type_name == "string" else lit(0))
            .cast("bigint")
            .alias("empty_count"),
        )
        for name, type_name in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_count_mismatches(
    expected_counts: DataFrame, df: DataFrame, key: str
) -> DataFrame:
    """Return the listed keys whose ``observed`` row count differs from ``expected``."""
    counts = extend(expected_counts, key, count_by(df, key, "observed")).fillna(
        0, "observed"
    )
    return counts.where("observed != expected").select(key, "observed", "expected")
