"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.raw import SCHEMAS
from touchline.sql_specs import prepend_dependency_ctes

Rows = Sequence[Mapping[str, object]]

_DUCKDB_TO_SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    """Return the directory of generated input tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_part(folder: Path, table: str, rows: Rows) -> None:
    """Append a Parquet part file to an input table. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)


def write_inputs(folder: Path, **tables: Rows) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_part(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(input_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query that can reference the input tables and the library's SQL specs."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(
        query if query.startswith("WITH") else prepend_dependency_ctes(query)
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(_with_float_tolerance, expected_row)
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result."""
    result = run_sql(input_dir, query)
    assert df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPE[str(dtype)])
        for name, dtype, *_ in result.description
    ]
    assert_rows(df, result.fetchall())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    """Return the executed plan's FileScan lines for ``table``, asserting there is at least one."""
    lines = get_executed_plan(df).splitlines()
    scans = [line for line in lines if "FileScan" in line and f"/{table}" in line]
    assert scans
    return scans


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count scans per input or stored table in the block. The counter is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_counts = Counter()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_latest_execution_id()
    yield scan_counts
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        scan_counts.update(
            re.findall(r"Location: .*/(\w+)(?:\.parquet|/[0-9a-f]{32})\]", plan)
        )


def _with_float_tolerance(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, nan_ok=True)
    return value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (2 if value is None else 1, 0)
        return (0, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
