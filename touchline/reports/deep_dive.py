"""Page 6: metrics available only for the current edition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from touchline.model.dimensions import VENUE_KEY
from touchline.model.interface import Model
from touchline.operators.filters import any_null
from touchline.operators.lookups import extend
from touchline.operators.merges import union_by_name
from touchline.operators.ordering import ascending, number_rows, top_rows
from touchline.operators.projections import project
from touchline.reports.measures import evaluate, evaluate_per_member


def match_quality(model: Model) -> DataFrame:
    """Return average possession, shots and xG per team, plus an overall row with a null team.

    Shots are the team's own, while expected goals (xG) include both sides in its matches.
    """
    measure_names = ["avg_possession", "avg_shots_per_match", "avg_xg_per_match"]
    teams = model.dim_team_attributes.select("team_name")
    return union_by_name(
        [
            evaluate_per_member(teams, "team_name", model, measure_names),
            evaluate(model, measure_names),
        ]
    )


def xg_vs_goals(model: Model) -> DataFrame:
    """Return total expected goals and total scoreline goals for each match."""
    return project(
        model.fact_match_detail,
        "match_id",
        "home_team",
        "away_team",
        total_xg=col("home_xg") + col("away_xg"),
        total_actual_goals=col("home_score") + col("away_score"),
    )


def top_players_by_value(model: Model, k: int = 15) -> DataFrame:
    """Return the top ``k`` players by market value, breaking ties by name and ID."""
    sort_order = [
        desc_nulls_last("market_value_eur"),
        *ascending("player_name", "raw_player_id"),
    ]
    return top_rows(model.dim_player, "place", sort_order, k).select(
        "raw_player_id", "place", "player_name", "team_name", "market_value_eur"
    )


def referees_by_cards(model: Model) -> DataFrame:
    """Rank all referees by their career average cards per game, as reported by the source."""
    sort_order = [
        desc_nulls_last("avg_cards_per_game"),
        *ascending("referee_name", "raw_referee_id"),
    ]
    return number_rows(model.dim_referee.drop("country"), "place", sort_order).select(
        "raw_referee_id", "place", "referee_name", "avg_cards_per_game"
    )


def venue_details(model: Model) -> DataFrame:
    """Return each current venue with its country, capacity, elevation and coordinates."""
    return extend(model.dim_venue_attributes, VENUE_KEY, model.dim_venue).select(
        *VENUE_KEY, "country", "capacity", "elevation_meters", "latitude", "longitude"
    )


def venue_points(model: Model) -> DataFrame:
    """Return venues with non-null coordinates, including capacity for sizing map bubbles."""
    geocoded_venues = model.dim_venue_attributes.where(
        ~any_null(["latitude", "longitude"])
    )
    return geocoded_venues.select(*VENUE_KEY, "latitude", "longitude", "capacity")
