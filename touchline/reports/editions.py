"""Page 5: edition-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.model.inputs import filter_by_source
from touchline.model.interface import Model
from touchline.model.vocabulary import MANUAL
from touchline.operators.lookups import left_join_dimension
from touchline.reports.measures import evaluate, evaluate_per_member


def awards(model: Model) -> DataFrame:
    """Return the current edition's manually entered awards with each team's confederation."""
    manual_awards = filter_by_source(model.fact_awards, MANUAL)
    return left_join_dimension(manual_awards, model.dim_team, "team_name").select(
        "award_name", "player_name", "team_name", "confederation_name"
    )


def spotlight(model: Model) -> DataFrame:
    """Count matches, goals, cards and awards per edition. The page shows the current edition."""
    editions = model.dim_tournament.select("tournament_id", "edition_year", "winner")
    measure_names = [
        "matches_played",
        "goals_scored",
        "shootout_goals",
        "total_cards",
        "awards",
    ]
    return evaluate_per_member(editions, "tournament_id", model, measure_names)


def evaluate_for_current_edition(
    model: Model, measure_names: Sequence[str]
) -> DataFrame:
    """Evaluate the given measures for the current edition, returning a single row."""
    current_id = model.settings.current_edition.tournament_id
    return evaluate(model, measure_names, filters={"tournament_id": [current_id]})
