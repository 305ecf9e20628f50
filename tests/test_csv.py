"""Tests for CSV parsing and ingestion. The malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from tests.datasets import csv_text, make_source_file
from tests.support import assert_rows
from touchline.sources.csv_text import (
    NULL_TOKENS,
    parse_files,
    read_table,
    split_records,
)
from touchline.sources.literals import create_literal_df
from touchline.sources.raw import SCHEMAS
from touchline.sources.store import TableStore


def make_source_files_df(spark, texts_by_path):
    rows = [
        make_source_file(path, text).values() for path, text in texts_by_path.items()
    ]
    return create_literal_df(spark, rows, SCHEMAS["source_files"])


def make_numbered_files_df(spark, texts):
    return make_source_files_df(
        spark, {f"s/t/{index:04d}": text for index, text in enumerate(texts)}
    )


def parse_csv_texts(spark, texts):
    """Parse each CSV text into a list of rows, starting with the header."""
    tables = {}
    records_df = split_records(make_numbered_files_df(spark, texts))
    for row in records_df.orderBy("file_path", "record_index").collect():
        tables.setdefault(row.file_path, [row.header]).extend(
            [row.record] if row.record else []
        )
    return list(tables.values())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(11)
    tables, texts = [], []
    for _ in range(300):
        num_columns = rng.randint(1, 4)
        table = [[f"column {index}" for index in range(num_columns)]] + [
            [
                "".join(rng.choices('a ,"\n\r\\$é😀', k=rng.randrange(5)))
                for _ in range(num_columns)
            ]
            for _ in range(rng.randrange(6))
        ]
        line_ending = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = csv_text(table, lineterminator=line_ending, quoting=quoting)
        tables.append(table)
        texts.append(
            rng.choice(["", "\ufeff"])
            + rng.choice([text, text.removesuffix(line_ending)])
        )
    expected = [[[field or None for field in row] for row in table] for table in tables]
    assert parse_csv_texts(spark, texts) == expected


def test_reports_error_codes_for_malformed_files(spark):
    expected_errors = {
        None: "no_text",
        "": "no_header",
        "\ufeff\r\n\n": "no_header",
        'a,b\n1,"open\n2,3\n': "ends_inside_quotes",
        'a\n"closed then reopened""': "ends_inside_quotes",
        "a,b\n1,2\n1,2,\n": "too_many_fields",
        'a,b\n5" tall,x\n1': None,
    }
    files = parse_files(make_numbered_files_df(spark, expected_errors)).collect()
    assert [file.fault for file in files] == list(expected_errors.values())


def test_large_fields_and_wide_records_are_not_truncated(spark):
    table = [
        [f"c{index}" for index in range(3000)],
        ['line,"q"\n' * 100_000, *["x"] * 2999],
    ]
    assert parse_csv_texts(spark, [csv_text(table)]) == [table]


def test_quoted_null_tokens_are_parsed_as_null(spark):
    text = csv_text(
        [["a"], *zip(NULL_TOKENS), [" NA"], ["none"]], quoting=csv.QUOTE_ALL
    )
    parsed_df = read_table(
        make_source_files_df(spark, {"s/t/0": text}), "s", "t", "a string"
    )
    assert_rows(parsed_df, [(None,)] * len(NULL_TOKENS) + [(" NA",), ("none",)])
