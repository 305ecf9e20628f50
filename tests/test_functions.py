"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from touchline.functions import flags, parsing, text
from touchline.sources.literals import create_literal_df

CASES = {
    "minute": (
        parsing.parse_minute,
        {
            "45": 45,
            "90+3": 93,
            "90+": 90,
            "90+3+1": 93,
            "90++3": 90,
            "45 + 2": 47,
            " 07 ": 7,
        }
        | {"999999999+999999999": 1999999998, "1+2+\nx": 3}
        | dict.fromkeys(
            [None, "", "+3", "HT", "90+x", "90+ ", "45'", "12.5", "-1", "4 5", "45\n"]
        )
        | dict.fromkeys(["\t45", "1234567890", "1+1234567890", "٤٥"]),
    ),
    "date": (
        parsing.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            "0001-01-01": date.min,
        }
        | dict.fromkeys(
            [None, "", "2026", "2026-02-30", "1900-02-29", "2026-6-1", "0000-01-01"]
        )
        | dict.fromkeys(
            ["17/06/1974", " 2026-06-11", "2026-06-11\n", "2026-06-11 12:00"]
        ),
    ),
    "integer": (
        parsing.parse_integer,
        {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
        | dict.fromkeys([None, "", " 7", "7.0", "1e3", "+", "7L", str(2**63)]),
    ),
    "double": (
        parsing.parse_double,
        {"1": 1.0, "-1.5": -1.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
        | dict.fromkeys([None, ".", "1e", "1.5d", "inf", "0x10", "1,5"]),
    ),
    "boolean": (
        parsing.parse_boolean,
        {"TRUE": True, "False": False}
        | dict.fromkeys([None, "t", "yes", "1", "true "]),
    ),
    "label": (
        lambda value: text.matches_label(value, "men", "women"),
        {"Men's": True, "WOMEN'S": False, "Tournament": True, "Cup": False, None: None},
    ),
    "literal_fragment": (
        lambda value: text.contains_ignoring_case(value, "u.s (é)"),
        {"The U.S (é)": True, "UxS (é)": False, "U.S (É)": False},
    ),
    "ascii_lower": (text.ascii_lower, {"İSLE É": "İsle É", None: None}),
    "full_name": (
        lambda value: text.full_name(value, lit("Ort")),
        {"": " Ort", None: None},
    ),
    "split_field": (
        lambda value: text.split_field(value, ".", 2),
        {"a.b.c": "b", "a..c": "", ".b": "b", "a": "", None: None},
    ),
    "split_field_long_separator": (
        lambda value: text.split_field(value, " / ", 2),
        {"a / b/c / d": "b/c", "a": ""},
    ),
    "default_blank": (
        lambda value: text.default_blank(value, "-"),
        {None: "-", "": "-", " ": " "},
    ),
    "present": (
        lambda value: flags.is_present(value, non_empty=True),
        {None: False, "": False, " ": True, "x": True},
    ),
    "flag": (
        lambda value: flags.decode_flag(value.cast("int")),
        {"1": True, "2": False, None: None},
    ),
    "recode": (
        lambda value: flags.recode(value, {"a": "A"}, "?"),
        {"a": "A", "A": "?", None: "?"},
    ),
    "classify": (
        lambda value: flags.classify(
            {"first": value.contains("a"), "second": value.contains("b")}
        ),
        {"ba": "first", "b": "second", "c": None, None: None},
    ),
}


def apply_column_function(spark, function, values):
    df = create_literal_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    function, expected = CASES[case]
    assert apply_column_function(spark, function, expected) == expected


def test_strict_parser_allows_nulls_and_raises_on_malformed_value(spark):
    strict_parser = parsing.make_strict_parser(parsing.parse_minute)
    assert apply_column_function(spark, strict_parser, ["90+3", None]) == {
        "90+3": 93,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="Malformed value: 'HT'"):
        apply_column_function(spark, strict_parser, ["HT"])
