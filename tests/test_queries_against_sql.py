"""Test SQL-expressible queries against their reference SQL on generated and edge-case data."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, assert_rows, run_sql
from touchline.model import queries as model
from touchline.session import run_concurrently

# Surrogate key column for each query whose keys the reference SQL cannot reproduce.
SURROGATE_KEY_COLUMNS = {
    model.dim_team: "team_key",
    model.dim_venue: "venue_key",
    model.dim_stage: "stage_key",
    model.dim_venue_attributes: "venue_key",
    model.dim_referee: "referee_key",
    model.dim_player: "player_key",
    model.fact_matches: "match_key",
    model.fact_goals: "goal_key",
    model.fact_team_stats: "stat_key",
    model.fact_events: "event_key",
    model.fact_awards: "award_key",
    model.fact_bookings: "booking_key",
}


@pytest.fixture
def on_both_folders(spark, sample_dir, hostile_dir):
    """Return a function that runs a check on the generated and edge-case datasets concurrently."""
    return lambda check: run_concurrently(spark, check, [sample_dir, hostile_dir])


@pytest.mark.parametrize("query", SURROGATE_KEY_COLUMNS)
def test_table_matches_reference_sql_and_has_unique_surrogate_keys(
    spark, on_both_folders, query
):
    def check(input_dir):
        rows = query(spark, input_dir).collect()
        expected = run_sql(input_dir, f"FROM {query.__name__}")
        columns = [name for name, *_ in expected.description]
        assert_rows(
            ([row[name] for name in columns] for row in rows), expected.fetchall()
        )
        assert len({row[SURROGATE_KEY_COLUMNS[query]] for row in rows} - {None}) == len(
            rows
        )

    on_both_folders(check)


def test_team_lookup_matches_reference_sql_and_uses_dim_team_keys(spark, hostile_dir):
    model.team_lookup(spark, hostile_dir)
    lookup = spark.table("team_lookup")
    assert_matches_sql(lookup.drop("team_key"), hostile_dir, "FROM team_lookup")
    teams = model.dim_team(spark, hostile_dir).select("team_name", "team_key").collect()
    assert set(lookup.select("team_name", "team_key").collect()) <= set(teams)
