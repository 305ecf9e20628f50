"""Run vectorized functions in Spark tasks, slicing text batches to limit memory use."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from touchline.sources.scratch import get_checkpoint_dir

Arrays = Mapping[str, np.ndarray | pa.Array]

# Soft limit: a slice ends with the text that reaches this size, so texts are never split.
SLICE_BYTES = 1 << 20


def compute_text_column(
    df: DataFrame,
    func: Callable[[pa.Array], Arrays | pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. A returned mapping of arrays becomes a struct.

    Only ``text`` is sent to Python, so other columns may have any name and type.
    """
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                values = func(texts[row_slice])
                if isinstance(values, Mapping):
                    values = _to_record_batch(
                        values, pa.schema(arrow_type)
                    ).to_struct_array()
                yield values

    return arrow_udf(apply_to_slices, return_type)(_sanitize_text())


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Arrays], output_schema: str
) -> DataFrame:
    """Map each slice of ``df``, sized by its ``text`` column, to any number of output rows."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.withColumn("text", _sanitize_text()).mapInArrow(
        apply_to_slices, output_schema
    )


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices that split a string or binary array into chunks of about ``slice_bytes``."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = get_checkpoint_dir(SparkSession.active()).child_until_exit("code")
    target = staging_dir / f"{package_dir.name}-modules.zip"
    target.create_file(buffer.getvalue())
    context.addPyFile(target.uri)


def _sanitize_text() -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: arrays[name] for name in schema.names}).cast(schema)
