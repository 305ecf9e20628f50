"""Exact-format parsers for dates, numbers and match minutes stored as strings.

Spark's built-in casts are lenient: they accept ``'2026'`` as a date and ``' 7 '`` as a number.
These parsers accept one format per type and return null otherwise, so a malformed value affects
only its own field. Wrap a parser in :func:`make_strict_parser` to fail the job instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, when

from touchline.functions.text import default_blank, split_field

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DOUBLE_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

_MINUTE_PIECE = " *+[0-9]{1,9}+ *+"
MINUTE_PATTERN = rf"\A{_MINUTE_PIECE}(?:\z|\+(?:{_MINUTE_PIECE})?(?:\z|\+))"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double from digits with an optional sign, decimal point and exponent."""
    return when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring ASCII case."""
    return when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_minute(text: Column) -> Column:
    """Parse a match minute and add its stoppage time: ``'90+3'`` is 93 and ``'90+'`` is 90.

    Spaces around either number are allowed, and anything after a second ``+`` is ignored.
    """
    regulation = split_field(text, "+", 1).try_cast("bigint")
    stoppage = default_blank(split_field(text, "+", 2), "0").try_cast("bigint")
    return when(text.rlike(MINUTE_PATTERN), regulation + stoppage)


PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": parse_integer,
    "double": parse_double,
    "boolean": parse_boolean,
    "date": parse_date,
}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as a Spark SQL type, falling back to ``try_cast`` if it has no parser."""
    parser = PARSERS.get(type_name)
    return parser(text) if parser else text.try_cast(type_name)


def is_malformed(text: Column, parser: Callable[[Column], Column]) -> Column:
    """Check whether ``parser`` rejects ``text``. Null counts as missing, not malformed."""
    return text.isNotNull() & parser(text).isNull()


def make_strict_parser(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Wrap ``parser`` so that it fails the job on the first malformed value."""

    def parse_strict(text: Column) -> Column:
        error = raise_error(concat(lit("Malformed value: '"), text, lit("'")))
        return when(is_malformed(text, parser), error).otherwise(parser(text))

    return parse_strict
