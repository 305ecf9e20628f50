"""Test the conformed model and its measures against hand-computed results for six matches."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows
from touchline.model import dimensions, queries
from touchline.model.conformed import conform
from touchline.quality import queries as quality
from touchline.quality.quarantine import MalformedValueError
from touchline.reports import discipline, match_explorer, overview, teams
from touchline.reports.measures import evaluate
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def merged(spark, golden_dir):
    return conform(spark, golden_dir)


@pytest.fixture(scope="module")
def unmerged(spark, golden_dir):
    return conform(spark, golden_dir, merge_former_names=False)


def test_former_name_results_roll_up_to_canonical_team(merged):
    assert_rows(
        teams.summary(merged),
        [
            ("Aland", 4, 2, 2, 1, 1),
            ("Quelmora", 2, 0, 2, 0, 1),
            ("Cora", 2, 0, 0, 2, 0),
            ("Jorda", 1, 1, 0, 0, 0),
        ],
    )


def test_unmerged_names_keep_their_matches_but_not_their_titles_or_cards(unmerged):
    records = {row[0]: row[1:] for row in teams.summary(unmerged).collect()}
    assert len(records) == 7
    assert records["Aland"] == (1, 0, 1, 0, 1)
    assert records["West Aland"] == (3, 1, 1, 1, 0)
    cards = discipline.cards_by_team(unmerged).select("team_name", "total_cards")
    assert_rows(cards, [("Aland", 1), ("Cora", 4), ("Quelmora", 1)])


@pytest.mark.parametrize("model", ["merged", "unmerged"])
def test_totals_do_not_depend_on_merging(request, model):
    assert_rows(overview.kpis(request.getfixturevalue(model)), [(5, 8, 1, 1, 2, 1)])


def test_confederation_comes_from_teams_own_history_record(merged):
    expected = [
        ("Aland", "North"),
        ("Quelmora", "North"),
        ("Cora", "South"),
        ("Jorda", "S"),
    ]
    assert_rows(merged.dim_team, expected)


def test_match_ids_do_not_collide_across_sources(merged):
    assert_rows(
        match_explorer.match_centre(merged).where("source_match_id = '1'"),
        [
            ("history", "1", "Aland", "Cora", "2 - 0", None, None),
            ("current", "1", "Aland", "Quelmora", "1 - 1", "Ria Tell", "Ard Gul"),
        ],
    )


def test_name_of_player_without_team_resolves_in_goals_only(merged):
    df = match_explorer.drill_through(merged, 1).where(
        "match_minute = 46 AND detail != 'Assist'"
    )
    expected = [("fact_goals", "No Squad"), ("fact_events", None)]
    assert_rows(df.select("table_name", "player_name"), expected)


def test_match_between_two_selected_teams_is_counted_once(merged):
    measures = [
        "matches_played",
        "wins",
        "draws",
        "shootout_matches",
        "goals_scored",
        "titles",
    ]
    team_filter = {"team_name": ["Aland", "Quelmora"]}
    assert_rows(evaluate(merged, measures, filters=team_filter), [(4, 2, 2, 2, 7, 2)])
    by_year = evaluate(
        merged, measures, "edition_year", {"confederation_name": ["North"]}
    )
    assert_rows(by_year, [(1974, 3, 2, 1, 1, 4, 1), (2026, 1, 0, 1, 1, 3, 1)])


def test_measures_over_no_rows_are_zero_or_null(merged):
    measures = [
        "matches_played",
        "total_cards",
        "avg_possession",
        "total_xg",
        "match_score",
    ]
    assert_rows(
        evaluate(merged, measures, filters={"team_name": []}),
        [(0, 0, None, None, None)],
    )


def test_reports_return_default_rows_on_empty_input(spark, empty_dir):
    model = conform(spark, empty_dir)
    assert_rows(overview.kpis(model), [(0, 0, 0, 0, 0, 0)])
    zeros = [(card, 0, None) for card in ("Yellow", "Second Yellow", "Red")]
    assert_rows(discipline.card_distribution(model), zeros)
    assert match_explorer.drill_through(
        model, match_explorer.find_match_with_most_events(model)
    ).isEmpty()


def test_null_and_conflicting_confederation_ids_are_reported(
    spark, golden_dir, merged, caplog
):
    expected = [("007", "North", None), ("7", "Deep South", None)]
    assert_rows(queries.dim_confederation(spark, golden_dir), expected)
    assert "2 records with conflicting_id" in caplog.text
    violations = dimensions.find_confederation_id_violations(merged.raw)
    assert_rows(violations, [(None, "null_id", 1), ("7", "conflicting_id", 2)])


def test_strict_model_raises_only_on_malformed_values(spark, golden_dir, hostile_dir):
    assert len(conform(spark, golden_dir, strict=True).fact_events.collect()) == 8
    with pytest.raises(SparkRuntimeException, match="Malformed value"):
        conform(spark, hostile_dir, strict=True).fact_events.collect()


def test_dropped_rows_are_quarantined_with_all_columns(spark, golden_dir, tmp_path):
    quality.audit_dropped_rows(spark, golden_dir, str(tmp_path))
    dropped = Warehouse(spark, str(tmp_path)).quarantine.read("dropped_hist_goals")
    assert_rows(dropped, [("H4", "Aland", "Ida", "Mor", 5, 0, 0, "out_of_scope")])


def test_strict_check_quarantines_malformed_rows_before_raising(
    spark, golden_dir, hostile_dir, tmp_path
):
    assert quality.quarantine_malformed_values(spark, golden_dir, strict=True).isEmpty()
    with pytest.raises(MalformedValueError):
        quality.quarantine_malformed_values(
            spark, hostile_dir, str(tmp_path), strict=True
        )
    events = (
        Warehouse(spark, str(tmp_path))
        .quarantine.read("malformed_cur_events")
        .collect()
    )
    assert {row.column_name for row in events} == {"minute_text"}
    assert "HT" in {row.minute_text for row in events}
