"""Test surrogate keys and row numbering for correctness, determinism and skew handling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, expr, floor, lit, spark_partition_id

from tests.support import assert_rows, get_executed_plan, session_settings
from touchline.operators import copies, keys, lookups, ordering
from touchline.operators.ordering import ascending
from touchline.sources.literals import create_literal_df

SCHEMA = "team string, minute int"


def nulls_last(row):
    return [(True,) if value is None else (False, value) for value in row]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    teams = ["a", "B", "é", None]
    minutes = [*range(60), None]
    random_rows = [(rng.choice(teams), rng.choice(minutes)) for _ in range(600)]
    return random_rows + [("B", 7)] * 300


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Simulate a large table by forcing many blocks, bucket collisions and multiple tasks."""
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 16)
    monkeypatch.setattr(keys, "BUCKETS", 64)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_keys_are_unique_and_independent_of_partitioning(spark, rows, small_blocks):
    keyed = keys.with_row_key(create_literal_df(spark, rows, SCHEMA), "key")
    actual = keyed.collect()
    assert Counter(row[1:] for row in actual) == Counter(rows)
    assert len({row.key for row in actual if row.key > 0}) == len(rows)
    repartitioned = create_literal_df(spark, rows[::-1], SCHEMA).repartition(7)
    assert_rows(keys.with_row_key(repartitioned, "key"), actual)
    assert max_partition_fraction(keyed) < 1 / 3


def test_entity_keys_are_unique_despite_bucket_collisions(spark, small_blocks):
    keyed = keys.with_entity_key(
        spark.range(500, numPartitions=3), "key", "id"
    ).collect()
    assert len({row.key for row in keyed}) == 500
    assert_rows(keys.with_entity_key(spark.range(499, -1, -1, 5), "key", "id"), keyed)


def test_entity_keys_are_stable_when_rows_are_added(spark):
    before = keys.with_entity_key(spark.range(200, 400), "key", "id").collect()
    assert set(before) <= set(
        keys.with_entity_key(spark.range(600), "key", "id").collect()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_matches_global_sort(spark, rows, small_blocks, partitions):
    df = create_literal_df(spark, rows, SCHEMA).repartition(partitions)
    numbered = ordering.number_rows(
        df, "n", ascending("team", "minute"), has_copies=True
    )
    assert_rows(
        numbered, [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_last), 1)]
    )
    assert max_partition_fraction(numbered) < 1 / 4


def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(
        create_literal_df(spark, [], SCHEMA), "n", ascending("team")
    ).isEmpty()


def test_running_total_accumulates_across_range_buckets(spark, rows):
    numbered = [(*row, number) for number, row in enumerate(rows)]
    df = create_literal_df(spark, numbered, f"{SCHEMA}, number int")
    minute = col("minute")
    totals = ordering.running_total(
        df, "total", minute, "team", floor(minute / 15), ascending("minute", "number")
    )
    expected = []
    for _, group in groupby(sorted(numbered, key=nulls_last), key=lambda row: row[0]):
        group_rows = list(group)
        sums = accumulate(minute or 0 for _, minute, _ in group_rows)
        expected += [(*row, total) for row, total in zip(group_rows, sums, strict=True)]
    assert_rows(totals, expected)


def test_running_total_distributes_skewed_group_across_partitions(spark, small_blocks):
    skewed_df = spark.range(9_000, numPartitions=4).selectExpr("id", "id % 1 AS team")
    range_bucket = expr("id DIV 50")
    totals = ordering.running_total(
        skewed_df, "n", lit(1), "team", range_bucket, ascending("id")
    )
    assert max_partition_fraction(totals.where("n = id + 1")) < 0.3


def test_number_within_assigns_distinct_numbers_to_duplicates(
    spark, rows, small_blocks
):
    df = create_literal_df(spark, rows, SCHEMA)
    groups = groupby(sorted(rows, key=nulls_last), key=lambda row: row[0])
    expected = [(*row, n) for _, group in groups for n, row in enumerate(group, 1)]
    assert_rows(ordering.number_within(df, "n", "team", ascending("minute")), expected)


def test_highly_compressible_duplicates_are_distributed_across_partitions(spark):
    skewed_df = spark.range(240_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS team"
    )
    order = ascending("team")
    for numbered in (
        ordering.number_rows(skewed_df, "n", order, has_copies=True),
        ordering.number_within(skewed_df, "n", "team", order),
    ):
        assert max_partition_fraction(numbered.where("n > 0")) < 0.3


def test_top_ranks_keep_all_ties(spark):
    counts = [("g", "a", 5), ("g", "b", 3), ("g", "c", 3), ("g", "d", 1), ("h", "e", 1)]
    df = create_literal_df(spark, counts, "grp string, name string, n bigint")
    ranked = ordering.top_ranks_within(df, "place", "grp", "n", 3).select(
        "name", "place"
    )
    assert_rows(ranked, [("a", 1), ("b", 2), ("c", 2), ("e", 1)])


def test_child_keys_use_one_shuffle(spark, rows):
    keyed = keys.with_child_key(
        create_literal_df(spark, rows, SCHEMA), "key", "minute", 2
    )
    assert get_executed_plan(keyed).count("Exchange") == 1


@pytest.mark.parametrize("most", [4, 20, 1_000])
def test_child_keys_are_unique_and_independent_of_partitioning(
    spark, rows, monkeypatch, most
):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 16)
    monkeypatch.setattr(keys, "MAX_SIBLINGS", most)
    actual = keys.with_child_key(
        create_literal_df(spark, rows, SCHEMA), "key", "minute", 1
    ).collect()
    assert Counter(row[1:] for row in actual) == Counter(rows)
    assert len({row.key for row in actual if row.key > 0}) == len(rows)
    repartitioned = create_literal_df(spark, rows[::-1], SCHEMA).repartition(7)
    assert_rows(keys.with_child_key(repartitioned, "key", "minute", 4), actual)


@pytest.mark.parametrize(("most", "suspected"), [(2, {10, 20}), (3, {10}), (4, set())])
def test_counting_only_skew_candidates_preserves_child_keys(
    spark, monkeypatch, most, suspected
):
    monkeypatch.setattr(keys, "MAX_SIBLINGS", most)
    ids = create_literal_df(
        spark, enumerate([1] * 4 + [2] * 3 + [3] + [9, None] * 5), "n int, id long"
    )
    entries = create_literal_df(
        spark, [(1, 10), (2, 20), (3, 7)], "id long, parent long"
    )
    parents = lookups.KeyMap(entries, lambda id: id * 10, most_rows=most)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched = lookups.lookup_required(ids, parents, "id").where("n > 0")
    candidates = lookups.filter_possibly_skewed(matched)
    children = matched.select("parent", "n")
    assert {row.parent for row in candidates.collect()} == suspected
    expected = keys.with_child_key(children, "key", "parent", 1).collect()
    assert_rows(keys.with_child_key(children, "key", "parent", 1, candidates), expected)


def test_duplicates_of_skewed_parent_are_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 100)
    skewed_df = spark.range(40_000).selectExpr("id % 1 + 1 AS parent")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            max_partition_fraction(keys.with_child_key(skewed_df, "key", "parent", 1))
            < 0.6
        )
