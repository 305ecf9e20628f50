"""Parse CSV files stored as table rows, with one whole file per row in ``csv_text``.

Spark's CSV reader maps columns by position and validates each record independently. Here, each
source file has its own header, and a malformed file must be skipped entirely. The task that reads
a file therefore only splits it into lines and validates it. The lines are then repartitioned
across the cluster and parsed into fields. All parsing uses built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from touchline.functions.flags import classify
from touchline.functions.parsing import parse_as

# Strings treated as null in source files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LOADED = "loaded"
SKIPPED = "skipped"

# File sizes vary widely, so records are repartitioned in blocks of this size to limit skew.
RECORDS_PER_BLOCK = 5_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
_BYTE_ORDER_MARK = "\ufeff"


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with each file's ``fault``, ``header`` and ``lines`` (one per record).

    ``fault`` holds the reason a file failed validation, or null if it is valid. Invalid files
    have a null ``header`` and ``lines``.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    text = col("csv_text")
    lines = col("lines")
    header = col("header")
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    failure_reason = classify(
        {
            "no_text": lines.isNull(),
            "no_header": header.isNull(),
            "ends_inside_quotes": ends_inside_quotes(try_element_at(lines, lit(-1))),
            "too_many_fields": exists(
                lines, lambda line: _exceeds_field_count(line, size(header))
            ),
        }
    )
    is_valid = col("fault").isNull()
    return (
        files.withColumn(
            "lines", _evaluate_once(regexp_extract_all(body, lit(_RECORD_PATTERN), 0))
        )
        .withColumn("header", _evaluate_once(fields(get(lines, 0))))
        .withColumn("fault", _evaluate_once(failure_reason))
        .select(
            *passthrough_columns,
            "fault",
            when(is_valid, rename_duplicate_columns(header)).alias("header"),
            when(is_valid, F.slice(lines, 2, size(lines))).alias("lines"),
        )
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per ``record`` (a field array), with the file's header and status.

    Null tokens become null. Each file has exactly one row with ``starts_file`` set. A file with
    no records, valid or not, produces only that row, with a null ``record``.
    """
    index = coalesce("record_index", lit(0))
    return (
        parse_files(files)
        .withColumns(file_status_columns(array_size("lines")))
        .select("*", posexplode_outer("lines").alias("record_index", "line"))
        .drop("lines")
        .repartition("file_path", floor(index / RECORDS_PER_BLOCK))
        .withColumn("starts_file", index == 0)
        .withColumn("record", parse_record(col("line")))
        .drop("line")
    )


def file_status_columns(record_count: Column) -> dict[str, Column]:
    """Build a file's ingestion log columns from ``fault`` and ``header``, one of which is null."""
    return {
        "status": when(col("fault").isNull(), LOADED).otherwise(SKIPPED),
        "row_count": coalesce(record_count, lit(0)).cast("bigint"),
        "column_count": coalesce(array_size("header"), lit(0)).cast("bigint"),
    }


def parse_record(line: Column) -> Column:
    """Parse a CSV record into an array of fields, converting null tokens to null."""
    return _evaluate_once(transform(fields(line), without_null_token))


def get_field_by_name(column_name: str) -> Column:
    """Return the ``record`` field for ``column_name``, or null if it is not in ``header``."""
    return get("record", array_position("header", column_name).cast("int") - 1)


def _get_field_with_position_hint(position: int, column_name: str) -> Column:
    """Like :func:`get_field_by_name`, but check ``position`` before searching the header."""
    matches_hint = get("header", position) == column_name
    return when(matches_hint, get("record", position)).otherwise(
        get_field_by_name(column_name)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether text starting at a record boundary ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def without_null_token(field: Column) -> Column:
    """Return the field, or null if it is one of :data:`NULL_TOKENS`."""
    return when(~field.isin(*NULL_TOKENS), field)


def get_source_column_name(field: StructField) -> str:
    """Return a column's name in the source files. Renamed columns store it in their metadata."""
    return field.metadata.get("header", field.name)


def cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast :func:`split_records` output to ``schema``. Missing or unparsable fields become null."""
    text_columns, typed_columns = [], []
    for index, field in enumerate(schema):
        text_columns.append(
            _get_field_with_position_hint(index, get_source_column_name(field)).alias(
                f"text_{index}"
            )
        )
        value = parse_as(col(f"text_{index}"), field.dataType.simpleString())
        typed_columns.append(value.alias(field.name, metadata=field.metadata))
    return (
        records.where(col("record").isNotNull())
        .select(*text_columns)
        .select(*typed_columns)
    )


def read_table(
    files: DataFrame, source_tag: str, raw_table: str, schema: str
) -> DataFrame:
    """Read the records from one table's valid files and cast them to ``schema``."""
    selected = files.where(
        (col("source_tag") == source_tag) & (col("raw_table") == raw_table)
    )
    return cast_records(split_records(selected), StructType.fromDDL(schema))


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown cannot duplicate its evaluation."""
    return explode(array(expr))


def fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    quoted = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.contains('"'), transform(quoted, _unquote)).otherwise(
        split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Count the fields that :func:`fields` would return, without building the array."""
    quote_aware_count = regexp_count(concat(lit(","), line), lit(f",{_FIELD_PATTERN}"))
    return when(line.contains('"'), quote_aware_count).otherwise(
        _count_commas(line) + 1
    )


def _count_commas(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(",")))


def _exceeds_field_count(line: Column, limit: Column) -> Column:
    """Check for more than ``limit`` fields. A cheap comma count avoids splitting most lines."""
    return (_count_commas(line) >= limit) & (size(fields(line)) > limit)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PREFIX_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def rename_duplicate_columns(header: Column) -> Column:
    """Rename duplicate columns to ``name.<position>``, leaving the first occurrence unchanged."""

    def make_unique(name: Column, index: Column) -> Column:
        is_first = array_position(header, name) == index + 1
        return when(is_first, name).otherwise(concat_ws(".", name, index + 1))

    return transform(header, make_unique)
