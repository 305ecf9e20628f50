"""Select, rename and cast source columns to a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def project(df: DataFrame, *kept: str, **derived: str | Column) -> DataFrame:
    """Select the ``kept`` columns, then one aliased column or expression per keyword argument."""
    aliased_columns = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in derived.items()
    )
    return df.select(*kept, *aliased_columns)


def with_constants(df: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """Add literal columns, such as a lineage tag."""
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order. Invalid casts raise an error."""
    fields = StructType.fromDDL(schema).fields
    return df.select(*(col(field.name).cast(field.dataType) for field in fields))


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since file headers can contain arbitrary characters."""
    return df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
