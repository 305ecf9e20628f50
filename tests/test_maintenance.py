"""Test that jobs that modify stored tables are safe to rerun."""

from __future__ import annotations

from tests.datasets import make_records
from tests.support import assert_rows, write_inputs
from touchline.plans import maintenance
from touchline.sources.literals import create_literal_df
from touchline.sources.store import TableStore
from touchline.sources.warehouse import Warehouse

MATCHES_SCHEMA = "source_tag string, source_match_id string, home_score bigint"


def test_merge_inserts_only_new_matches_with_higher_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = create_literal_df(
        spark, [("history", "1", 0), ("current", "2", 0)], MATCHES_SCHEMA
    )
    second = create_literal_df(
        spark, [("current", "2", 9), *[("current", "1", 5)] * 2], MATCHES_SCHEMA
    )
    existing = maintenance.merge_new_matches(first, 1, store).collect()
    merged = maintenance.merge_new_matches(second, 2, store).collect()

    (added,) = [row for row in merged if row not in existing]
    assert len(merged) == 3
    assert (added.source_tag, added.source_match_id, added.first_delivery) == (
        "current",
        "1",
        2,
    )
    assert added.match_key > max(row.match_key for row in existing)
    assert_rows(maintenance.merge_new_matches(second, 2, store), merged)


def test_merge_delivered_matches_is_idempotent(spark, golden_dir, tmp_path):
    first_run = maintenance.merge_delivered_matches(
        spark, golden_dir, str(tmp_path)
    ).collect()
    assert len(first_run) == 5
    assert_rows(
        maintenance.merge_delivered_matches(spark, golden_dir, str(tmp_path), 2),
        first_run,
    )


def test_each_alias_is_applied_once(spark, tmp_path):
    goals = make_records(
        "team_name minute_regulation", ("A", 1), ("B", 2), ("X", 3), (None, 4)
    )
    aliases = make_records(
        "source_name canonical_name", ("A", "B"), ("B", "C"), ("X", "X")
    )
    inputs = write_inputs(tmp_path / "first", hist_goals=goals, team_aliases=aliases)
    warehouse_dir = str(tmp_path / "warehouse")

    def read_team_names():
        goals_df = Warehouse(spark, warehouse_dir).maintained.read("hist_goals")
        return [
            row.team_name for row in goals_df.orderBy("minute_regulation").collect()
        ]

    for _ in range(2):
        changes = maintenance.apply_alias_changes(spark, inputs, warehouse_dir)
        assert_rows(changes.select("old_name", "new_name"), [("A", "B"), ("B", "C")])
        assert read_team_names() == ["B", "C", "X", None]

    aliases[-1]["canonical_name"] = "Y"
    inputs = write_inputs(tmp_path / "second", hist_goals=goals, team_aliases=aliases)
    changes = maintenance.apply_alias_changes(spark, inputs, warehouse_dir)
    assert_rows(changes, [("hist_goals", "team_name", "X", "Y", 1)])
    assert read_team_names() == ["B", "C", "Y", None]


def test_substitutions_are_appended(spark, hostile_dir, tmp_path):
    first_run = maintenance.append_substitutions(
        spark, hostile_dir, str(tmp_path)
    ).collect()
    assert_rows(
        maintenance.append_substitutions(spark, hostile_dir, str(tmp_path)),
        first_run * 2,
    )


def test_only_superseded_folders_are_listed_as_unused(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    (superseded_folder,) = (
        warehouse.model.replace({"a": spark.range(1)}).tables["a"].folders
    )
    warehouse.model.replace({"a": spark.range(2)})
    warehouse.rebuild.replace({"a": spark.range(3)})
    warehouse.live("job").append("a", spark.range(4))
    unused = maintenance.list_unused_folders(spark, str(tmp_path))
    assert_rows(unused, [(str(tmp_path / "model" / superseded_folder),)])
