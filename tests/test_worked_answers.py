"""Test every exploratory and single-measure query against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.datasets import make_golden_tables, make_records
from tests.support import assert_rows, write_inputs
from touchline.cli import discover_commands
from touchline.explore import links, listings, summaries, values
from touchline.model.settings import ModelSettings
from touchline.reports import measure_queries as measures

EDITION = ModelSettings().current_edition
OPENING, MALFORMED = "1974-06-17", "17/06/1974"
GROUP_DAY = date(2026, 6, 12)
FINAL_DAY = date(2026, 7, 19)
SHOOTOUT_GOAL = "Penalty Shootout Goal"


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write the golden tables with extra columns, an unplayed match and duplicate rows."""
    tables = make_golden_tables()
    extra_columns = {
        "hist_tournaments": make_records("host_country", ("Aland",), ("Tala",)),
        "hist_matches": make_records(
            "match_date stadium_name city_name country_name",
            (OPENING, "Arena", "Port", "Aland"),
            (OPENING, "Arena", "Port", "Aland"),
            (MALFORMED, "Bowl", "Hill", "Aland"),
            ("1991-11-16", "Arena", "Port", "Aland"),
        ),
        "team_lists": make_records(
            "elo_rating", *[(None,)] * 6, (1900,), (1800,), (1500,), (None,)
        ),
        "cur_players": make_records(
            "player_position club_team market_value_eur",
            ("FWD", "Port FC", 10),
            ("FWD", "Port FC", 30),
            ("GK", "Lost FC", 5),
        ),
        "cur_matches": make_records(
            "home_xg away_xg result_type",
            (1.5, 0.5, "Penalties"),
            (0.25, 0.75, "Regular"),
        ),
        "cur_team_stats": make_records("data_source", ("feed",), ("",)),
    }
    for name, columns in extra_columns.items():
        tables[name] = [
            row | extra for row, extra in zip(tables[name], columns, strict=True)
        ]
    tables["cur_lookups"] = (
        make_records(
            "list_name entry_id entry_name city country capacity",
            ("venues", 1, "Arena", "Port", "Cora", 500),
            ("venues", 2, "Dome", "Bay", "Jorda", 900),
        )
        + tables["cur_lookups"]
    )
    tables["cur_matches"] += make_records(
        "match_id stage_id home_team_id away_team_id status", (3, 1, 1, 77, "Postponed")
    )
    for name in (
        "hist_matches",
        "hist_goals",
        "cur_events",
        "cur_lookups",
        "team_lists",
    ):
        tables[name].append(tables[name][0])
    return write_inputs(tmp_path_factory.mktemp("worked"), **tables)


# Maps each query to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    links.dated_goals: (
        "minute_regulation match_date",
        [
            (10, OPENING),
            (10, OPENING),
            (50, OPENING),
            (77, OPENING),
            (20, MALFORMED),
            (90, MALFORMED),
        ],
    ),
    links.events_by_position: (
        "*",
        [
            ("Goal", "FWD", 2),
            ("Goal", "GK", 1),
            ("Goal", None, 1),
            ("Assist", "FWD", 1),
            (SHOOTOUT_GOAL, "FWD", 1),
            ("Yellow Card", None, 1),
            ("Red Card", "GK", 1),
            ("VAR Review", None, 1),
        ],
    ),
    links.returning_venues: ("*", [("Arena", "Port", 500, 3)]),
    links.shared_match_ids: ("*", [("history", "1", 3), ("current", "1", 4)]),
    links.rating_gaps: ("*", [(1, 100), (2, None), (3, None)]),
    links.canonical_team_names: (
        "listed_name team_name",
        [
            *[("Aland", "Aland")] * 3,
            ("West Aland", "Aland"),
            ("East Aland", "Aland"),
            ("Zora", "Cora"),
            ("Cora", "Cora"),
            ("Quelmora", "Quelmora"),
            ("FR Quelmora", "Quelmora"),
            ("Tala", "Tala"),
            ("Jorda", "Jorda"),
        ],
    ),
    links.repaired_winners: (
        "tournament_id winner",
        [("T1", "Aland"), ("T2", "Aland")],
    ),
    links.venue_crosswalk: (
        "venue_id city country",
        [(1, "Port", "Aland"), (2, "Bay", "Jorda")],
    ),
    links.all_venues: (
        "stadium_name capacity",
        [("Arena", 500), ("Bowl", None), ("Dome", 900)],
    ),
    links.newcomers: ("*", [("Jorda",)]),
    links.mens_award_records: ("tournament_id family_name", [("T1", "Ort")]),
    links.event_type_coverage: (
        "*",
        [
            ("Goal", 4, "goals"),
            ("Assist", 1, "assists"),
            (SHOOTOUT_GOAL, 1, "shootout_goals"),
            ("Yellow Card", 1, "yellow_cards"),
            ("Red Card", 1, "red_cards"),
            ("VAR Review", 1, None),
        ],
    ),
    listings.mens_matches: ("match_id", [("1",), ("H2",), ("H3",)]),
    listings.mens_teams: ("team_id", [(1,), (1,), (2,), (3,), (4,), (5,)]),
    listings.matches_without_score: ("*", [(3, "Postponed", None, None)]),
    listings.goal_events: ("event_id", [(1,), (1,), (2,), (4,), (8,)]),
    listings.past_results: (
        "*",
        [
            *[("1", "Port", "West Aland", "Zora", 2, 0)] * 2,
            ("H2", "Port", "East Aland", "West Aland", 1, 0),
            ("H3", "Hill", "Quelmora", "West Aland", 1, 1),
            ("H4", "Port", "Aland", "Tala", 1, 0),
        ],
    ),
    listings.current_results: ("*", [("1", 1, 1), ("2", 0, 1), ("3", None, None)]),
    listings.current_squads: (
        "*",
        [
            (*member, "current", EDITION.tournament_id)
            for member in [(1, 1), (2, 2), (99, 3)]
        ],
    ),
    listings.venues_by_source: (
        "source_tag stadium_name country",
        [
            ("history", "Arena", "Aland"),
            ("history", "Bowl", "Aland"),
            ("current", "Arena", "Cora"),
            ("current", "Dome", "Jorda"),
        ],
    ),
    listings.host_cities: (
        "*",
        [("Port", "Aland"), ("Hill", "Aland"), ("Bay", "Jorda")],
    ),
    listings.all_editions: ("edition_year", [(1974,), (1991,), (2026,)]),
    summaries.clubs: ("*", [("Port FC",)]),
    summaries.unresolved_match_count: ("*", [(1,)]),
    summaries.event_type_counts: (
        "*",
        [
            ("Goal", 4),
            ("Assist", 1),
            (SHOOTOUT_GOAL, 1),
            ("Yellow Card", 1),
            ("Red Card", 1),
            ("VAR Review", 1),
        ],
    ),
    summaries.results_by_stage: (
        "*",
        [
            ("group stage", 2, 0, 0, 0),
            ("final", 0, 1, 0, 1),
            ("Group Stage", 0, 0, 1, 0),
            ("Final", 0, 1, 0, 1),
        ],
    ),
    summaries.value_by_position: ("*", [("FWD", 40, 20.0)]),
    summaries.yearly_totals: ("*", [(1974, 3, 5, 4), (2026, 3, 5, 2)]),
    summaries.events_by_team: (
        "team_name goals assists shootout_goals yellow_cards red_cards",
        [
            ("Aland", 2, 0, 0, 0, 0),
            ("Quelmora", 1, 1, 1, 0, 0),
            ("Cora", 0, 0, 0, 1, 1),
            ("Jorda", 1, 0, 0, 0, 0),
        ],
    ),
    summaries.largest_venues: (
        "*",
        [("Dome", "Bay", 900, 1), ("Arena", "Port", 500, 2)],
    ),
    summaries.top_scoring_teams: (
        "*",
        [("Aland", 7, 1), ("Quelmora", 2, 2), ("Jorda", 1, 3)],
    ),
    summaries.matches_per_day: (
        "*",
        [
            (date(1974, 6, 17), 2),
            (GROUP_DAY, 1),
            (FINAL_DAY, 1),
            (None, 2),
        ],
    ),
    values.match_dates: (
        "*",
        [
            (OPENING, date(1974, 6, 17), 3),
            (MALFORMED, None, 1),
            ("1991-11-16", date(1991, 11, 16), 1),
        ],
    ),
    values.event_minutes: (
        "match_minute row_count",
        [
            (48, 2),
            (46, 2),
            (120, 1),
            (30, 1),
            (60, 1),
            (61, 1),
            (93, 1),
        ],
    ),
    values.stoppage_times: ("*", [("3", 3), ("", 6)]),
    values.goal_flags: ("*", [(False, False, 5), (False, True, 1), (True, False, 1)]),
    values.card_flags: (
        "card_type row_count",
        [
            ("Yellow", 2),
            ("Red", 1),
            ("Second Yellow", 1),
            (None, 1),
        ],
    ),
    values.event_cards: (
        "*",
        [
            ("Goal", None, 4),
            ("Assist", None, 1),
            (SHOOTOUT_GOAL, None, 1),
            ("Yellow Card", "Yellow", 1),
            ("Red Card", "Red", 1),
            ("VAR Review", None, 1),
        ],
    ),
    values.shootout_marks: (
        "*",
        [
            ("Penalties", True, True, 1),
            ("Regular", False, False, 1),
            (None, False, False, 1),
        ],
    ),
    values.scorer_names: (
        "*",
        [("Ben Ort", 4), ("Jon Spar", 1), ("Ida Mor", 1), (None, 1)],
    ),
    values.report_origins: ("*", [("feed", 1), ("unknown", 1)]),
    measures.total_matches_played: (
        "*",
        [("North", 5), ("South", 2), ("S", 1), (None, 1)],
    ),
    measures.total_wins: ("*", [("North", 2), ("South", 0), ("S", 1), (None, 0)]),
    measures.total_draws: ("*", [("North", 2), ("South", 0), ("S", 0), (None, 0)]),
    measures.total_losses: ("*", [("North", 1), ("South", 2), ("S", 0), (None, 0)]),
    measures.title_wins: ("*", [("North", 2)]),
    measures.total_goals_scored: ("*", [("Aland", 7), ("Quelmora", 2), ("Jorda", 1)]),
    measures.in_play_penalty_goals: (
        "*",
        [
            ("Aland", 1),
            ("Quelmora", 0),
            ("Cora", 0),
            ("Jorda", 0),
        ],
    ),
    measures.shootout_goals: (
        "*",
        [("Aland", 0), ("Quelmora", 1), ("Cora", 0), ("Jorda", 0)],
    ),
    measures.shootout_matches: ("*", [(1974, 1), (2026, 1)]),
    measures.total_yellow_cards: ("*", [("North", 0), ("South", 2)]),
    measures.total_second_yellow_cards: ("*", [("North", 1), ("South", 0)]),
    measures.total_red_cards: ("*", [("North", 0), ("South", 2)]),
    measures.total_cards: ("*", [("Aland", 4), (EDITION.host_country, 2)]),
    measures.matches_played_current: (
        "*",
        [
            ("Aland", 2),
            ("Quelmora", 1),
            ("Cora", 1),
            ("Jorda", 1),
            (None, 1),
        ],
    ),
    measures.avg_possession: ("*", [("North", 50.0)]),
    measures.avg_shots_per_match: ("*", [("North", 16.0)]),
    measures.avg_xg_per_match: ("*", [("Final", 2.0), ("Group Stage", 1.0)]),
    measures.total_xg: ("*", [(FINAL_DAY, 2.0), (GROUP_DAY, 1.0), (None, None)]),
    measures.total_actual_goals: ("*", [(FINAL_DAY, 2), (GROUP_DAY, 1), (None, None)]),
    measures.match_score: (
        "*",
        [
            ("history", "1", "2 - 0"),
            ("history", "H2", "1 - 0"),
            ("history", "H3", "1 - 1"),
            ("current", "1", "1 - 1"),
            ("current", "2", "0 - 1"),
            ("current", "3", None),
        ],
    ),
}


def test_every_query_in_covered_modules_has_expected_result():
    modules = {query.__module__ for query in EXPECTED_RESULTS}
    assert {
        query for query in discover_commands().values() if query.__module__ in modules
    } == set(EXPECTED_RESULTS)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked_dir, query):
    columns, expected_rows = EXPECTED_RESULTS[query]
    assert_rows(query(spark, worked_dir).select(*columns.split()), expected_rows)


def test_goals_and_cards_can_be_sliced_by_match_attributes(spark, worked_dir):
    expected_by_stage = [
        ("group stage", 4),
        ("final", 1),
        ("Final", 4),
        ("Group Stage", 1),
    ]
    assert_rows(
        measures.total_goals_scored(spark, worked_dir, "stage_name"), expected_by_stage
    )
    cards_df = measures.total_cards(spark, worked_dir, "match_date", {"city": ["Port"]})
    assert_rows(cards_df, [(date(1974, 6, 17), 3)])


def test_counts_and_averages_can_be_sliced_by_edition(spark, worked_dir):
    wins_df = measures.total_wins(
        spark, worked_dir, "team_name", {"edition_year": [1974]}
    )
    assert_rows(wins_df, [("Aland", 2), ("Cora", 0), ("Quelmora", 0)])
    assert_rows(
        measures.total_wins(spark, worked_dir, (), {"edition_year": [1900]}), [(0,)]
    )
    assert_rows(
        measures.avg_possession(spark, worked_dir, "edition_year"), [(2026, 50.0)]
    )
