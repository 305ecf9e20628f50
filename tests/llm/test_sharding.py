"""The permutation is a bijection with an inverse, and shards are balanced and deterministic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_documents_df,
    odd_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows
from touchline.llm.queries import shuffled_shards
from touchline.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_large_permutation_supports_random_access():
    permutation = Permutation(3 * 10**12)
    indices = np.array([0, 1, 3 * 10**12 - 1])
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.forward(indices + 1)


def test_different_seeds_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    first, second = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_edge_case_rows_get_same_shards_regardless_of_order_and_partitioning(spark):
    def collect_assignments(docs):
        extended_df = with_conflicting_columns(
            docs, "row key tie number position shard _copy _range"
        )
        return (
            assign_shards(extended_df, 4)
            .select("doc_id", "text", "row", "shard", "slot")
            .collect()
        )

    assignments = collect_assignments(make_documents_df(spark, odd_rows()))
    assert_rows(
        (row[:3] for row in assignments), [(*row, "extra") for row in odd_rows()]
    )
    assert sorted(4 * row.slot + row.shard for row in assignments) == list(
        range(len(assignments))
    )
    assert_rows(
        collect_assignments(make_documents_df(spark, odd_rows()[::-1], partitions=1)),
        assignments,
    )


def test_documents_are_sharded_by_permuted_rank(spark, tmp_path):
    rows = [(3 * rank, "é" * rank if rank else None) for rank in range(130)]
    positions = Permutation(len(rows)).forward(np.arange(len(rows)))
    expected = [
        (
            doc_id,
            len(utf8) + 16,
            zlib.crc32(utf8),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        for (doc_id, text), position in zip(rows, positions)
        for utf8 in [(text or "").encode()]
    ]
    assert_rows(
        shuffled_shards(spark, write_corpus(tmp_path, documents=rows[::-1])), expected
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(0, 100, 1, 2), 3, key="id"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(33))
