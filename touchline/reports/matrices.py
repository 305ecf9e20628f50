"""Measures grouped by two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, when

from touchline.functions.flags import classify
from touchline.model.interface import Model
from touchline.model.matches import opponent_column, team_column, build_match_sides
from touchline.model.vocabulary import HOME, SIDES
from touchline.operators.lookups import lookup_roles
from touchline.operators.projections import project
from touchline.reports.measures import (
    CARD_MEASURES,
    MEASURES,
    PENALTY_GOAL_MEASURES,
    RECORD_MEASURES,
    evaluate,
    with_edition,
)


def team_edition_measures(model: Model) -> DataFrame:
    """Aggregate results, goals, cards and awards by team and edition."""
    measure_names = [
        *RECORD_MEASURES,
        "shootout_matches",
        "goals_scored",
        *PENALTY_GOAL_MEASURES,
        *CARD_MEASURES,
        "total_cards",
        "awards",
    ]
    aggregated_df = evaluate(model, measure_names, ["team_name", "tournament_id"])
    return aggregated_df.where(col("team_name").isNotNull())


def confederation_subtotals(model: Model) -> DataFrame:
    """Aggregate match measures by confederation and year, with subtotals and a grand total.

    A match between two confederations counts in both, but only once in cross-confederation totals.
    Choosing which side to count at each grain avoids a distinct count over all matches.
    """
    measure_names = ["matches_played", "wins", "draws", "losses", "shootout_matches"]
    teams = project(
        model.dim_team, team="team_name", confederation="confederation_name"
    )
    is_home = col("side") == HOME
    match_sides = build_match_sides(
        lookup_roles(model.fact_matches, teams, "team", SIDES)
    ).withColumns(
        {
            "confederation_name": team_column("confederation"),
            "counts_match": is_home
            | ~team_column("confederation").eqNullSafe(
                opponent_column("confederation")
            ),
        }
    )
    side_counts = match_sides.groupBy(
        "confederation_name", "tournament_id", "side"
    ).agg(*(expr(MEASURES[name].formula).alias(name) for name in measure_names))

    is_confederation_rolled_up = grouping("confederation_name") == 1
    is_year_rolled_up = grouping("edition_year") == 1
    grain = classify(
        {
            "all": is_confederation_rolled_up & is_year_rolled_up,
            "year": is_confederation_rolled_up,
            "confederation": is_year_rolled_up,
        },
        default="confederation_year",
    )
    totals = {name: F.sum(name) for name in measure_names}
    for name in ("matches_played", "draws", "shootout_matches"):
        home_side_total = F.sum(when(is_home, col(name)))
        totals[name] = when(is_confederation_rolled_up, home_side_total).otherwise(
            totals[name]
        )
    return (
        with_edition(model, side_counts, "edition_year")
        .cube("confederation_name", "edition_year")
        .agg(
            grain.alias("grain"), *(total.alias(name) for name, total in totals.items())
        )
        .select("grain", "confederation_name", "edition_year", *measure_names)
    )
