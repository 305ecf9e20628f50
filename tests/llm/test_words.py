"""Tests for the array helpers shared by all operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex, xxhash64

from tests.llm.corpus import make_documents_df, split_on_whitespace
from tests.support import assert_rows
from touchline.llm.key_filter import might_contain_key
from touchline.llm.selection import sample_labelled_texts
from touchline.llm.tasks import slice_by_bytes, compute_text_column
from touchline.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("aaaab É😀\x00\n\t. ", max_size=60), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.by_text.sizes.tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_normalized_words_map_to_original_character_offsets(texts):
    starts, ends = TokenizedTexts.folded(
        pa.array(texts, pa.string())
    ).character_ranges()
    expected = [match.span() for text in texts for match in re.finditer("[abÉ]+", text)]
    assert list(zip(starts, ends)) == expected


def test_long_word_hashes_depend_on_chunk_order():
    chunks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    words = [a + b + c for a in chunks for b in chunks for c in chunks]
    assert len(set(TokenizedTexts.split(pa.array(words)).hashes)) == len(words)


def test_slices_cover_every_text_once():
    texts = pa.array(["", "a" * 25, "bb", "", "c" * 9, "d"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 10)
    ]
    assert batches == [["", "a" * 25], ["bb", "", "c" * 9], ["d"]]
    assert slice_by_bytes(texts[:0]) == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert_rows(
        invalid_df.select(
            compute_text_column(invalid_df, lambda texts: texts, "string")
        ),
        [("a�b",)],
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 60_000, 3, 2)
    key = xxhash64("id")
    matched_ids = (
        spark.range(0, 60_000, 1, 2)
        .where(might_contain_key(key, members_df, key))
        .toArrow()["id"]
    )
    counts = np.bincount(matched_ids.to_numpy() % 3, minlength=3)
    assert counts[0] == 20_000 and counts[1:].sum() < 10


def test_training_sample_is_bounded_and_resolves_label_conflicts(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    assert_rows(
        sample_labelled_texts(docs, labels_df, "toxic", 10), [("a", 1), ("", 0)]
    )
    assert (
        sample_labelled_texts(docs, labels_df.where("doc_id < 9"), "toxic", 1).count()
        == 1
    )
