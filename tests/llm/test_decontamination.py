"""Tests that spaced-seed matching finds the same overlaps as brute-force alignment."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    odd_rows,
    prose,
    sample_words,
)
from tests.support import assert_rows
from touchline.llm import decontamination
from touchline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, enumerate(texts), 1).withColumnRenamed(
        "doc_id", "item_id"
    )


def brute_force_overlaps(text, item):
    match_matrix = np.array(text.split())[:, None] == np.array(item.split())
    for offset in range(-match_matrix.shape[1], len(match_matrix)):
        match_positions = (
            np.flatnonzero(match_matrix.diagonal(-offset)) + max(offset, 0)
        ).tolist()
        windows = [
            [pos for pos in match_positions if start <= pos < start + 13]
            for start in match_positions
        ]
        overlap = [
            pos
            for window in windows
            if len(window) >= min(10, match_matrix.shape[1])
            for pos in window
        ]
        if overlap and match_matrix.shape[1] >= 8:
            yield min(overlap), min(overlap) - offset, max(overlap) - min(overlap) + 1


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        " ".join(sample_words(rng, size))
        for size in (5, 7, 8, 9, 10, 12, 13, 20, 40, 60)
    ]
    items += [" ".join(rng.choices("ab", k=20))]

    def make_contaminated_text(item):
        prefix, suffix = (sample_words(rng, rng.choice([0, 1, 25])) for _ in range(2))
        return " ".join(
            [
                *prefix,
                mutate_text(rng, item, rng.randrange(len(item) // 14 + 1)),
                *suffix,
            ]
        )

    texts = [make_contaminated_text(item) for item in items * 12] + [
        " ".join(rng.choices("ab", k=80))
    ]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(text, item)
    ]
    assert 50 < len({row[0] for row in expected}) < len(texts) - 24
    overlaps_df = find_overlaps(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_rows(overlaps_df, expected)


def test_detects_obfuscated_passage_with_no_matching_5gram(spark):
    rng = random.Random(2)
    words = sample_words(rng, 39, "so")
    # Obfuscate the passage by changing case and punctuation and replacing every fifth word.
    passage = " — ".join(
        "other" if i % 5 == 4 else word.upper() for i, word in enumerate(words)
    )
    rows = [
        (1, f"{prose(rng, 30)} “{passage}” {prose(rng, 30)}"),
        (2, prose(rng, 5_000, "so")),
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, [" ".join(words)])
    )
    assert_rows(overlaps_df, [(1, 0, 30, 0, 39)])


def count_shuffled_hits(docs, benchmark_df):
    seeds = decontamination._build_benchmark_seeds(benchmark_df, OverlapConfig())
    return decontamination._find_candidate_hits(docs, seeds, OverlapConfig()).count()


def test_boilerplate_phrase_produces_no_shuffled_hits(spark):
    def make_text_with_phrase(prefix):
        words = [f"{prefix}w{i}" for i in range(20)]
        return " ".join(
            [*words[:10], "which of the following is the best answer to", *words[10:]]
        )

    docs = make_documents_df(
        spark, [(n, make_text_with_phrase(f"d{n}")) for n in range(200)]
    )
    assert (
        count_shuffled_hits(
            docs,
            make_benchmark_df(
                spark, [make_text_with_phrase(f"i{n}") for n in range(200)]
            ),
        )
        == 0
    )


def test_shared_passage_is_verified_once_and_reported_per_item(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    docs = make_documents_df(spark, [(n, f"own{n} {passage}") for n in range(5)])
    single_item_df = make_benchmark_df(spark, [passage])
    duplicate_items_df = make_benchmark_df(spark, [passage] * 40)
    assert count_shuffled_hits(docs, duplicate_items_df) == count_shuffled_hits(
        docs, single_item_df
    )
    expected = [
        (doc_id, item_id, 1, 0, 30) for doc_id in range(5) for item_id in range(40)
    ]
    assert_rows(find_overlaps(docs, duplicate_items_df), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask hits"):
        OverlapConfig(masks=("11111",))


def test_edge_case_rows_are_filtered_by_text_not_id(spark):
    rows = odd_rows()
    long_text = dict(rows)[20]
    other_text = dict(rows)[21]
    benchmark_df = make_benchmark_df(
        spark,
        [" ".join(long_text.split()[-20:]), other_text, *corpus.EDGE_CASE_TEXTS[:5]],
    )
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows), "seed item_id position name row"
    )
    overlaps_df = find_overlaps(
        docs,
        corpus.with_conflicting_columns(
            benchmark_df.union(benchmark_df), "doc_id seed"
        ),
    )
    assert_rows(
        overlaps_df, [(20, 0, 179_980, 0, 20), (21, 1, 0, 0, 90), (None, 1, 0, 0, 90)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in (long_text, other_text)],
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)
