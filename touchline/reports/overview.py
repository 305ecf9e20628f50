"""Page 1: summary reports across all editions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from touchline.model.interface import Model
from touchline.operators.ordering import number_rows, top_rows
from touchline.reports.measures import PENALTY_GOAL_MEASURES, evaluate


def kpis(model: Model) -> DataFrame:
    """Return a single row of match, goal and card KPIs across both sources."""
    goal_measures = ["goals_scored", *PENALTY_GOAL_MEASURES]
    return evaluate(
        model, ["matches_played", *goal_measures, "yellow_cards", "second_yellow_cards"]
    )


def goals_by_year(model: Model) -> DataFrame:
    """Count goals by edition year, excluding own goals."""
    return evaluate(model, ["goals_scored"], "edition_year")


def top_teams_by_wins(model: Model, k: int | None = None) -> DataFrame:
    """Return records of teams with a win, ranked by wins then name, limited to ``k`` if given."""
    measure_names = ["wins", "draws", "losses", "matches_played", "titles"]
    teams_with_wins = evaluate(model, measure_names, "team_name").where(
        "team_name IS NOT NULL AND wins > 0"
    )
    sort_order = [desc("wins"), asc("team_name")]
    if k is None:
        ranked = number_rows(teams_with_wins, "place", sort_order)
    else:
        ranked = top_rows(teams_with_wins, "place", sort_order, k)
    return ranked.select("team_name", "place", *measure_names)


def matches_by_host(model: Model) -> DataFrame:
    """Count matches by edition host. Co-hosts are kept as a single string."""
    return evaluate(model, ["matches_played"], "host_country")
