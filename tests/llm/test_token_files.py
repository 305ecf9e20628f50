"""The length-limited Huffman code is optimal, and token files round-trip losslessly."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    odd_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, session_settings
from touchline.llm.huffman import HuffmanCode, compute_code_lengths
from touchline.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME, stored_tokens
from touchline.llm.ragged import RaggedArray
from touchline.llm.tables import read_table
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokenizer import tokenize, resolve_tokenizer_path

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
COUNTS = st.lists(st.integers(1, 10**6) | st.integers(1, 4), min_size=1, max_size=8)


def write(docs, output_dir, **options):
    write_token_files(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID),
        str(output_dir),
        **options,
    )


@settings(deadline=None, database=None)
@given(COUNTS, st.integers(3, 5))
def test_code_lengths_are_optimal_within_limit(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit).tolist()
    assert lengths[0] == 0 and max(lengths) <= limit
    assert sum(2.0**-length for length in lengths[1:]) <= 1
    candidates = combinations_with_replacement(range(1, limit + 1), len(counts))
    feasible = (
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    )
    counts_desc = sorted(counts, reverse=True)
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts_desc) for candidate in feasible
    )


def test_insufficient_length_limit_raises():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    ids = RaggedArray.of_sizes(np.array([1, 0, 2, 4]), np.array([4]))
    payload, _ = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(ids)
    assert payload.values.tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize("limit", [6, 24])
def test_decodes_variable_length_rows_from_checkpoints(limit):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), limit))
    sizes = np.array([0, 1, 255, 256, 257, 0, 3000])
    ids = RaggedArray.of_sizes(
        np.random.default_rng(0).integers(0, 40, sizes.sum()), sizes
    )
    payload, bit_offsets = code.encode(ids)
    checkpoints = bit_offsets.values + bit_offsets.spread(8 * payload.bounds[:-1])
    assert code.lengths.max() == limit
    decoded = code.decode(payload.values.tobytes(), checkpoints, sizes)
    assert np.array_equal(decoded.values, ids.values)
    tail = code.decode(
        payload.values.tobytes(), checkpoints[-1:], np.array([3000 % 256])
    )
    assert np.array_equal(tail.values, ids.values[-(3000 % 256) :])


def test_edge_case_rows_round_trip_in_order_and_corruption_is_detected(spark, tmp_path):
    output_dir = tmp_path / "token files é"
    docs = with_conflicting_columns(
        make_documents_df(spark, odd_rows()), "ids tokens payload copy content"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        write(docs, output_dir, block_bytes=64)
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [(doc_id, library_ids(text)) for doc_id, text in odd_rows()]
    assert_rows(((row.doc_id, row.ids) for row in stored_rows), expected)
    non_null_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    end_offsets = accumulate(len(row.ids) // 4 for row in stored_rows[:-1])
    assert [row.start for row in stored_rows] == [0, *end_offsets]

    largest_file = max(output_dir.glob("*.huff"), key=lambda file: file.stat().st_size)
    assert largest_file.stat().st_size < 0.3 * max(len(ids) for _, ids in expected)
    content = bytearray(largest_file.read_bytes())
    content[len(content) // 2] ^= 1
    largest_file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write(docs, output_dir)


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    with session_settings(spark, NO_COALESCE_CONF):
        write(make_documents_df(spark, [(1, None)] * 900), tmp_path)
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert max(entry["documents"] for entry in manifest) < 300
    expected = [(1, start, library_ids(None)) for start in range(900)]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_generated_corpus_round_trips(spark, sample_dir):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_docs = [library_ids(text) for _, text in rows]
    start_offsets = [
        0,
        *accumulate(len(token_bytes) // 4 for token_bytes in encoded_docs),
    ]
    expected = [
        (row.doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for row, start, token_bytes in zip(rows, start_offsets, encoded_docs)
    ]
    assert_rows(stored_tokens(spark, sample_dir), expected)
