"""Standalone report queries that read a warehouse's published model or an input directory.

Team pages accept an optional ``team``, and match pages an optional current ``match_id``.
These filters are pushed down to the fact table scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.model.access import Folder, open_model
from touchline.model.conformed import conform
from touchline.model.inputs import filter_by_source
from touchline.model.interface import Model
from touchline.model.vocabulary import CURRENT
from touchline.operators.aggregates import count_table_rows
from touchline.reports import (
    deep_dive,
    discipline,
    editions,
    match_explorer,
    matrices,
    overview,
    penalties,
    slices,
    teams,
)
from touchline.reports.measures import titles

# A single confederation: its name in the historical source and its code in the current source.
DEFAULT_CONFEDERATION = ("Amber Coast Football Union", "ACFU")


def overview_kpis(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return match, goal and card KPIs across both sources."""
    return overview.kpis(open_model(spark, input_dir, warehouse_dir))


def goals_by_year(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count goals scored per edition year."""
    return overview.goals_by_year(open_model(spark, input_dir, warehouse_dir))


def top_teams_by_wins(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return all teams with at least one win, ranked by wins."""
    return overview.top_teams_by_wins(open_model(spark, input_dir, warehouse_dir))


def matches_by_host(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count matches per host country."""
    return overview.matches_by_host(open_model(spark, input_dir, warehouse_dir))


def team_summary(
    spark: SparkSession,
    input_dir: Folder = None,
    team: str | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each team's all-time record and titles."""
    return _run_team_page(
        teams.summary, open_model(spark, input_dir, warehouse_dir), team
    )


def team_summary_unmerged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return team records with matches left under former names and only titles reassigned."""
    return teams.summary(conform(spark, input_dir, merge_former_names=False))


def team_result_split(
    spark: SparkSession,
    input_dir: Folder = None,
    team: str | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each team's win, draw and loss rates."""
    return _run_team_page(
        teams.result_split, open_model(spark, input_dir, warehouse_dir), team
    )


def editions_won(
    spark: SparkSession,
    input_dir: Folder = None,
    team: str | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return the editions won by each team."""
    return _run_team_page(
        teams.editions_won, open_model(spark, input_dir, warehouse_dir), team
    )


def team_profile(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return each team with its current attributes and squad totals."""
    return teams.profile(open_model(spark, input_dir, warehouse_dir))


def penalty_kpis(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count in-play penalty goals and shootout goals."""
    return penalties.kpis(open_model(spark, input_dir, warehouse_dir))


def top_shootout_teams(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the top 10 teams by shootouts played."""
    return penalties.top_shootout_teams(open_model(spark, input_dir, warehouse_dir))


def penalty_trend(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count in-play penalty goals and shootout goals per edition year."""
    return penalties.trend(open_model(spark, input_dir, warehouse_dir))


def cards_by_year(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count cards of each type by edition year and source."""
    return discipline.cards_by_year(open_model(spark, input_dir, warehouse_dir))


def cards_by_source(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the total card count and year range for each source."""
    return discipline.cards_by_source(open_model(spark, input_dir, warehouse_dir))


def cards_by_team(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count each team's cards by type."""
    return discipline.cards_by_team(open_model(spark, input_dir, warehouse_dir))


def card_distribution(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the overall distribution of cards by type."""
    return discipline.card_distribution(open_model(spark, input_dir, warehouse_dir))


def edition_awards(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the current edition's award winners."""
    return editions.awards(open_model(spark, input_dir, warehouse_dir))


def edition_spotlight(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count matches, goals, cards and awards per edition."""
    return editions.spotlight(open_model(spark, input_dir, warehouse_dir))


def match_quality(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return average possession, shots and expected goals per match, by team and overall."""
    return deep_dive.match_quality(open_model(spark, input_dir, warehouse_dir))


def xg_vs_goals(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return expected and actual goals for each current match."""
    return deep_dive.xg_vs_goals(open_model(spark, input_dir, warehouse_dir))


def top_players_by_value(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the top 15 players by market value."""
    return deep_dive.top_players_by_value(open_model(spark, input_dir, warehouse_dir))


def referees_by_cards(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Rank all referees by cards per game."""
    return deep_dive.referees_by_cards(open_model(spark, input_dir, warehouse_dir))


def venue_details(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the current venues with their attributes."""
    return deep_dive.venue_details(open_model(spark, input_dir, warehouse_dir))


def venue_points(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return the current venues that have coordinates."""
    return deep_dive.venue_points(open_model(spark, input_dir, warehouse_dir))


def match_centre(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each match's teams, score, referee and player of the match."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _run_match_page(match_explorer.match_centre, model, match_id)


def match_timeline(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each current match's events, numbered by minute."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _run_match_page(match_explorer.timeline, model, match_id)


def match_team_comparison(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return both teams' statistics for each current match."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _run_match_page(match_explorer.team_comparison, model, match_id)


def team_edition_measures(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Aggregate results, goals, cards and awards by team and edition."""
    return matrices.team_edition_measures(open_model(spark, input_dir, warehouse_dir))


def measure_subtotals(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Aggregate match measures by confederation and year, with subtotals."""
    return matrices.confederation_subtotals(open_model(spark, input_dir, warehouse_dir))


def team_tooltip(
    spark: SparkSession,
    input_dir: Folder = None,
    k: int = 10,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return the records of the top ``k`` teams by wins."""
    return overview.top_teams_by_wins(open_model(spark, input_dir, warehouse_dir), k)


def edition_matches(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count matches in the current edition."""
    model = open_model(spark, input_dir, warehouse_dir)
    return editions.evaluate_for_current_edition(model, ["matches_played"])


def edition_shootout_goals(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Count shootout goals in the current edition."""
    model = open_model(spark, input_dir, warehouse_dir)
    return editions.evaluate_for_current_edition(model, ["shootout_goals"])


def edition_scope(
    spark: SparkSession,
    input_dir: Folder = None,
    tournament_id: str | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count rows per fact table for one edition, defaulting to the current edition."""
    model = open_model(spark, input_dir, warehouse_dir)
    tournament_id = tournament_id or model.settings.current_edition.tournament_id
    edition = model.dim_tournament.where(col("tournament_id") == tournament_id)
    return count_table_rows(slices.filter_facts_by_editions(model, edition))


def goals_since(
    spark: SparkSession,
    input_dir: Folder = None,
    first_year: int = 1970,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return goals from ``first_year`` onward. The default covers the editions with card data."""
    model = open_model(spark, input_dir, warehouse_dir)
    recent_editions = model.dim_tournament.where(col("edition_year") >= first_year)
    return slices.filter_facts_by_editions(model, recent_editions)["fact_goals"]


def matches_of_champions(
    spark: SparkSession, input_dir: Folder = None, warehouse_dir: Folder = None
) -> DataFrame:
    """Return matches in which either team has ever won a title."""
    model = open_model(spark, input_dir, warehouse_dir)
    return slices.filter_matches_by_teams(model.fact_matches, titles(model))


def match_info(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each match's teams and score."""
    match_centre_df = match_centre(spark, input_dir, match_id, warehouse_dir)
    return match_centre_df.drop("referee_name", "player_of_the_match")


def match_referee_and_player(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return each current match's referee and player of the match."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _run_match_page(match_explorer.officials, model, match_id)


def match_drill_through(
    spark: SparkSession,
    input_dir: Folder = None,
    match_id: int | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return all fact rows for one current match, defaulting to the match with the most events."""
    model = open_model(spark, input_dir, warehouse_dir)
    if match_id is None:
        match_id = match_explorer.find_match_with_most_events(model)
    return match_explorer.drill_through(model, match_id)


def matches_of_chosen_teams(
    spark: SparkSession,
    input_dir: Folder = None,
    confederations: Sequence[str] = DEFAULT_CONFEDERATION,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return matches for all teams in the given confederations, with their goals and cards."""
    model = open_model(spark, input_dir, warehouse_dir)
    selected_teams = model.dim_team.where(
        col("confederation_name").isin(*confederations)
    )
    return slices.summarize_team_matches(model, selected_teams)


def _run_team_page(
    report_fn: Callable[[Model], DataFrame], model: Model, team: str | None
) -> DataFrame:
    if team is None:
        return report_fn(model)
    return report_fn(model.of_team(team)).where(col("team_name") == team)


def _run_match_page(
    report_fn: Callable[[Model], DataFrame], model: Model, match_id: int | None
) -> DataFrame:
    if match_id is None:
        return report_fn(model)
    df = report_fn(model.of_current_match(match_id))
    return filter_by_source(df, CURRENT) if "source_tag" in df.columns else df
