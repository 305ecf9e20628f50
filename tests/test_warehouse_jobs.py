"""Tests for building, publishing, verifying and reporting from the stored star schema."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.datasets import make_golden_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    recorded_scans,
    get_table_scans,
    session_settings,
)
from touchline.model import layers, star
from touchline.model.conformed import conform
from touchline.model.stored import load_published_model
from touchline.plans import rebuild, refresh, transforms
from touchline.reports import match_explorer, measure_queries, measures
from touchline.reports import queries as reports
from touchline.sources.raw import InputFolder
from touchline.sources.store import MissingTableError, TableFiles, TableStore
from touchline.sources.warehouse import Warehouse


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture(scope="module")
def built(spark, hostile_dir, tmp_path_factory):
    """Return a warehouse rebuilt from the adversarial dataset, with one restart mid-build."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    summary_df = rebuild.rebuild_with_restart(spark, hostile_dir, warehouse_dir)
    assert_matches_sql(summary_df, hostile_dir, "FROM model_row_counts")
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("name", star.TABLES)
def test_stored_keys_resolve_to_conformed_rows(spark, hostile_dir, built, name):
    stored_df = getattr(load_published_model(built), name)
    conformed_df = getattr(conform(spark, hostile_dir), name)
    assert stored_df.dtypes == conformed_df.dtypes
    assert_rows(stored_df, conformed_df.collect())


def test_event_key_lookup_avoids_shuffle(spark, hostile_dir, built):
    written_tables = {}
    stored_df = built.model.read("fact_events").drop("event_key")
    draft = SimpleNamespace(read=built.model.read, write=written_tables.__setitem__)
    raw = InputFolder(spark, hostile_dir)
    settings = load_published_model(built).settings
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        layers.write_deep_dive(draft, raw, settings)
        events_df = written_tables["fact_events"].select(stored_df.columns)
        assert "hashpartitioning" not in get_executed_plan(events_df)
    assert_rows(events_df, stored_df.collect())


def test_fact_build_scans_input_twice_and_produces_stable_keys(
    spark, hostile_dir, built
):
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast), recorded_scans(spark) as scans:
        model = transforms.open_warehouse(spark, hostile_dir, None).model
    assert scans["hist_goals"] == scans["hist_bookings"] == scans["cur_team_stats"] == 2
    # The event log is the source for both the goal and event fact tables.
    assert scans["cur_events"] == 4
    for name in star.TABLES:
        assert_rows(model.read(name), built.model.read(name).collect())


def test_stored_drill_through_pushes_down_match_key_filter(spark, hostile_dir, built):
    model = load_published_model(built)
    df = match_explorer.drill_through(
        model, match_explorer.find_match_with_most_events(model)
    )
    assert_matches_sql(df, hostile_dir, "FROM match_drill_through")
    assert all(
        "EqualTo(match_key" in scan for scan in get_table_scans(df, "fact_events")
    )
    assert all("= current)]" in scan for scan in get_table_scans(df, "fact_goals"))


def test_stored_match_scan_is_pruned_to_one_bucket(built):
    match = load_published_model(built).of_current_match(1)
    for name in ("fact_events", "fact_goals", "fact_bookings", "fact_team_stats"):
        (scan,) = get_table_scans(getattr(match, name), name)
        assert re.search(
            rf"PartitionFilters: [^]]*{star.MATCH_BUCKET}[^]]* = \d+", scan
        )
        assert (
            len({Path(file).parent for file in built.model.read(name).inputFiles()}) > 1
        )


@pytest.mark.parametrize(
    ("query", "choice", "condition"),
    [
        (reports.team_summary, {"team": "B"}, "team_name = 'B'"),
        (reports.team_result_split, {"team": "nobody"}, "false"),
        (reports.editions_won, {"team": "B"}, "team_name = 'B'"),
        (
            reports.match_info,
            {"match_id": 1},
            "source_tag = 'current' AND source_match_id = '1'",
        ),
        (reports.match_timeline, {"match_id": 2}, "match_id = 2"),
        (reports.match_team_comparison, {"match_id": 2}, "match_id = 2"),
        (reports.match_referee_and_player, {"match_id": 999}, "false"),
        (measure_queries.total_cards, {}, "true"),
        (measure_queries.shootout_goals, {}, "true"),
    ],
)
def test_stored_and_conformed_reports_match(
    spark, hostile_dir, built, query, choice, condition
):
    stored_df = query(spark, warehouse_dir=built.root.path, **choice)
    assert all(built.model.root.path in file for file in stored_df.inputFiles())
    for df in (stored_df, query(spark, hostile_dir, **choice)):
        assert_matches_sql(df, hostile_dir, f"FROM {query.__name__} WHERE {condition}")


@pytest.mark.parametrize(
    ("by", "filters"),
    [
        (["team_name", "edition_year"], {}),
        (["team_name", "opponent_name"], {}),
        (["team_name"], {"confederation_name": ["ACFU", "BRC"]}),
        (["team_name"], {"team_name": ["A", "B", "C", "D"]}),
    ],
)
def test_stored_and_conformed_measures_match(spark, hostile_dir, built, by, filters):
    stored_df, conformed_df = (
        measures.evaluate(model, [*measures.RECORD_MEASURES, "total_xg"], by, filters)
        for model in (load_published_model(built), conform(spark, hostile_dir))
    )
    assert_rows(stored_df, conformed_df.collect())


def test_stored_facts_are_aggregated_before_team_dimension_join(built):
    plan = get_executed_plan(
        measures.evaluate(load_published_model(built), ["wins"], "team_name")
    )
    assert plan.count("Join") == 1
    assert plan.index("Join") < plan.index("HashAggregate")


def test_verification_reports_failures_and_is_read_only(spark, hostile_dir, built):
    mtimes_before = get_file_mtimes(built.root.path)
    checks_df = rebuild.verify_warehouse(spark, hostile_dir, built.root.path)
    assert_matches_sql(checks_df, hostile_dir, "FROM acceptance_checks")
    assert get_file_mtimes(built.root.path) == mtimes_before


def test_report_refresh_requires_only_published_model(spark, hostile_dir, built):
    sizes_df = refresh.refresh_report(spark, "no-such-folder", built.root.path)
    assert_matches_sql(sizes_df, hostile_dir, "FROM data_set_sizes")
    for name in refresh.DATA_SETS:
        assert_matches_sql(built.reports.read(name), hostile_dir, f"FROM {name}")


def test_data_sets_reuse_shared_counts_instead_of_scanning_facts(
    spark, built, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    readers = {name: set() for name in star.TABLES}

    def fake_stage(name, df):
        for table in re.findall(r"/model/(\w+)/", " ".join(df.inputFiles())):
            readers[table].add(name)
        return TableFiles((), df.schema)

    store.stage = fake_stage
    refresh.write_data_sets(load_published_model(built), store)
    assert readers["fact_goals"] == set()
    assert readers["fact_bookings"] == {"cards_by_team"}
    assert {refresh.DATA_SETS[name][0] for name in readers["fact_matches"]} == {6, 7}


@pytest.fixture(scope="module")
def counted(built):
    return measures.with_subtotals(load_published_model(built), refresh.SHARED_COUNTS)


@pytest.mark.parametrize(
    ("names", "by", "filters"),
    [
        (["matches_played", "goals_scored", "total_cards"], ["tournament_id"], {}),
        (["shootout_goals"], ["edition_year"], {}),
        (["red_cards"], [], {"tournament_id": ["no such edition"]}),
        (["goals_scored"], ["team_name"], {}),
        (["shootout_goals", "total_cards", "awards"], ["tournament_id"], {}),
        ([*measures.RECORD_MEASURES, "titles"], ["team_name"], {}),
        (measures.RECORD_MEASURES, ["penalty_shootout"], {}),
        (measures.RECORD_MEASURES, [], {"team_name": ["A", "B", "C", "D"]}),
    ],
)
def test_subtotal_results_match_fact_table_results(built, counted, names, by, filters):
    expected_df = measures.evaluate(load_published_model(built), names, by, filters)
    assert_rows(measures.evaluate(counted, names, by, filters), expected_df.collect())


def test_subtotals_from_multiple_facts_use_single_aggregation(counted):
    names = ["matches_played", "goals_scored", "total_cards"]
    assert (
        get_executed_plan(measures.evaluate(counted, names, "tournament_id")).count(
            "Exchange"
        )
        == 1
    )


def test_subtotals_of_empty_facts_are_zero_and_have_no_groups(spark, empty_dir):
    model = measures.with_subtotals(conform(spark, empty_dir), refresh.SHARED_COUNTS)
    assert_rows(measures.evaluate(model, ["matches_played", "total_cards"]), [(0, 0)])
    assert measures.evaluate(model, ["goals_scored"], "edition_year").isEmpty()


def test_subtotals_reject_average_measures(built):
    with pytest.raises(ValueError, match="avg_possession"):
        measures.with_subtotals(
            load_published_model(built), {("match_id",): ["avg_possession"]}
        )


def test_layers_build_in_order_and_rerun_is_idempotent(spark, sample_dir, tmp_path):
    warehouse_dir = str(tmp_path)
    warehouse = Warehouse(spark, warehouse_dir)
    with pytest.raises(MissingTableError, match="dim_team"):
        transforms.build_current_deep_dive(spark, sample_dir, warehouse_dir)
    core_counts_df = transforms.build_core_star(spark, sample_dir, warehouse_dir)
    assert_matches_sql(core_counts_df, sample_dir, "FROM core_counts")
    core_snapshot = warehouse.model.snapshot()

    with pytest.raises(MissingTableError, match="fact_events"):
        transforms.build_awards_bookings(spark, sample_dir, warehouse_dir)
    detail_counts_df = transforms.build_current_deep_dive(
        spark, sample_dir, warehouse_dir
    )
    assert_matches_sql(detail_counts_df, sample_dir, "FROM deep_dive_counts")
    assert_matches_sql(
        spark.table("team_lookup").drop("team_key"), sample_dir, "FROM team_lookup"
    )
    event_counts_df = warehouse.reports.read("event_type_counts")
    assert_matches_sql(event_counts_df, sample_dir, "FROM event_type_counts")
    award_counts_df = transforms.build_awards_bookings(spark, sample_dir, warehouse_dir)
    assert_matches_sql(award_counts_df, sample_dir, "FROM award_and_booking_counts")
    assert core_snapshot.tables.items() <= warehouse.model.snapshot().tables.items()

    transforms.build_core_star(spark, sample_dir, warehouse_dir)
    rerun_snapshot = warehouse.model.snapshot()
    assert rerun_snapshot.tables.keys() == star.TABLES.keys()
    for name in core_snapshot.tables:
        assert_rows(rerun_snapshot.read(name), core_snapshot.read(name).collect())


def test_interrupted_rebuild_starts_over_when_inputs_change(
    spark, golden_dir, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    rebuild.build_unpublished(golden_dir, warehouse, through_layer=star.CORE)
    summary_df = rebuild.rebuild_warehouse(spark, empty_dir, str(tmp_path))
    counts = {row.table_name: row.row_count for row in summary_df.collect()}
    assert counts["fact_matches"] == counts["dim_team"] == 0
