"""Edge-case tests for lookup, merge, aggregate and constraint operators."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException

from tests.support import assert_rows, get_executed_plan, session_settings
from touchline.operators import aggregates, constraints, lookups, merges, projections
from touchline.sources.literals import create_literal_df


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffle"])
def table(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield lambda schema, *rows: create_literal_df(spark, rows, schema)


def test_alias_resolution_is_case_sensitive_and_not_transitive(table):
    aliases = table("source_name string, canonical_name string", ("A", "B"), ("B", "C"))
    names = table("id int, name string", (1, "A"), (2, "a"), (3, None))
    assert_rows(
        lookups.resolve_aliases(names, "name", aliases), [(1, "B"), (2, "a"), (3, None)]
    )


def test_required_lookup_drops_unmatched_and_partially_null_keys(table):
    df = table("a string, b string", ("x", "y"), ("x", None), ("x", "z"))
    dimension = table("a string, b string, v int", ("x", "y", 1), ("x", None, 2))
    assert_rows(lookups.lookup_required(df, dimension, ["a", "b"]), [("x", "y", 1)])


def test_optional_lookup_preserves_row_count_with_duplicate_dimension_rows(table):
    df = table("id int", (1,), (1,), (2,), (None,))
    dimension = table("id int, v string", (1, "one"), (1, "one"), (None, "none"))
    expected = [(1, "one"), (1, "one"), (2, None), (None, None)]
    assert_rows(lookups.lookup_optional(df, dimension, "id"), expected)


def test_roles_are_looked_up_independently(table):
    df = table("home_id int, away_id int", (1, 2), (1, 1))
    dimension = table("id int, v string", (1, "one"))
    joined = lookups.lookup_roles(df, dimension, "id", ["home", "away"])
    assert_rows(joined.select("home_v", "away_v"), [("one", None), ("one", "one")])


def test_null_key_is_neither_matched_nor_unmatched(table):
    df = table("name string", ("A",), ("B",), (None,))
    reference_df = table("name string", ("A",), ("A",), (None,))
    assert_rows(lookups.filter_matched(df, reference_df, "name"), [("A",)])
    assert_rows(lookups.filter_unmatched(df, reference_df, "name"), [("B",)])


def test_merge_prefers_first_source_and_null_keys_never_conflict(table):
    schema = "name string, city string, country string"
    duplicates = [("S", None, "Z")] * 2
    first = table(
        schema, ("S", "C", None), ("S", "C", "Z"), ("T", "C", None), *duplicates
    )
    second = table(
        schema, ("S", "C", "A"), ("T", "C", "A"), ("S", None, "Z"), ("U", "C", "A")
    )
    assert_rows(
        merges.merge_first_wins([first, second], ["name", "city"]),
        [
            ("S", "C", "Z"),
            ("T", "C", None),
            ("U", "C", "A"),
            ("S", None, "Z"),
            ("S", None, "Z"),
        ],
    )


def test_last_per_key_returns_entire_latest_row(table):
    df = table(
        "k int, v int, at int", (1, 9, 1), (1, None, 2), (1, 5, None), (None, 1, None)
    )
    assert_rows(merges.last_per_key(df, "k", ["at"]), [(1, None, 2), (None, 1, None)])


def test_drill_across_keeps_null_and_unmatched_groups(table):
    goals = table("k int, goals int", (1, 3), (None, 4))
    cards = table("k int, cards int", (2, 5), (None, 6))
    expected = [(1, 3, None), (2, None, 5), (None, 4, 6)]
    assert_rows(aggregates.drill_across([goals, cards], "k"), expected)


def test_shares_are_null_when_total_is_zero(table):
    counts = table("k int, a int, b int", (1, 1, 3), (2, 0, 0))
    shares = aggregates.unpivot_shares(
        counts, "k", {"a": "A", "b": "B"}, ("label", "n", "share")
    )
    expected = [
        (1, "A", 1, 0.25),
        (1, "B", 3, 0.75),
        (2, "A", 0, None),
        (2, "B", 0, None),
    ]
    assert_rows(shares, expected)


def test_constraint_checks_detect_violations(table):
    df = table("id int", (1,), (1,), (2,), (9,), (None,), (None,))
    assert_rows(
        constraints.find_primary_key_violations(df, "id"),
        [(1, 2, False), (None, 2, True)],
    )
    assert_rows(constraints.find_unique_violations(df, "id"), [(1, 2)])
    parent = table("key int", (1,), (2,), (2,), (None,))
    assert_rows(
        constraints.find_foreign_key_violations(df, "id", parent, "key"), [(9, 1)]
    )
    expectations = table("id int, expected int", (1, 2), (2, 2), (3, 2), (9, None))
    assert_rows(
        constraints.find_count_mismatches(expectations, df, "id"),
        [(2, 1, 2), (3, 0, 2)],
    )


def test_empty_table_has_zero_missing_values(table):
    assert_rows(
        constraints.count_missing_values(table("name string")), [("name", 0, 0, 0)]
    )


def test_cast_to_schema_raises_on_overflow(table):
    with pytest.raises(ArithmeticException):
        projections.cast_to_schema(table("n bigint", (2**40,)), "n int").collect()


@pytest.mark.parametrize(
    "guess", [lambda id: id * 10, lambda id: -id], ids=["good", "poor"]
)
def test_key_map_returns_mapped_keys_regardless_of_predicted_keys(table, guess):
    key_map = lookups.KeyMap(
        table("id long, key long", (1, 10), (2, 2**40), (4, 40)), guess
    )
    df = table(
        "id long, note string", (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")
    )
    matched = [(1, "a", 10), (1, "a", 10), (2, "b", 2**40)]
    assert_rows(lookups.lookup_required(df, key_map, "id"), matched)
    unmatched = [(3, "c", None), (None, "d", None)]
    assert_rows(lookups.lookup_optional(df, key_map, "id"), matched + unmatched)


@pytest.mark.parametrize(
    "ids",
    [[], [(1, 1), (1, 1), (2, 3), (3, 2), (None, 1), (2, None)]],
    ids=["empty", "odd"],
)
def test_key_maps_prepared_together_resolve_ids_independently(spark, ids):
    df = create_literal_df(spark, ids, "a long, b long")
    first = {1: 10, 2: 7}
    second = {1: 8, 3: 30}
    key_maps = (
        lookups.KeyMap(
            create_literal_df(spark, entries.items(), schema), lambda id: id * 10
        )
        for entries, schema in ((first, "a long, x long"), (second, "b long, y long"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        map_a, map_b = lookups.prepare_key_maps(df, *key_maps)
        keyed = lookups.lookup_optional(
            lookups.lookup_optional(df, map_a, "a"), map_b, "b"
        )
    assert_rows(
        keyed.select(*"abxy"), [(a, b, first.get(a), second.get(b)) for a, b in ids]
    )


def test_large_key_map_lookup_avoids_shuffle(spark):
    entries = spark.range(50_000).selectExpr("id", "if(id = 7, 1, id * 10) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        key_map = lookups.KeyMap(entries, lambda id: id * 10)
        keyed = lookups.lookup_required(spark.range(50_010), key_map, "id")
        assert "hashpartitioning" not in get_executed_plan(keyed)
    assert_rows(keyed, entries.collect())
