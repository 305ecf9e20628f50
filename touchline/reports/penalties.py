"""Page 3: in-play penalties (historical source only) and shootouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from touchline.model.interface import Model
from touchline.operators.ordering import top_rows
from touchline.reports.measures import PENALTY_GOAL_MEASURES, evaluate


def kpis(model: Model) -> DataFrame:
    """Return a single row with in-play penalty and shootout goal counts."""
    return evaluate(model, PENALTY_GOAL_MEASURES, filters={"penalty": [True]})


def top_shootout_teams(model: Model, k: int = 10) -> DataFrame:
    """Return the top ``k`` teams by shootouts played, breaking ties by name."""
    counts = evaluate(
        model, ["shootout_matches"], "team_name", {"penalty_shootout": [True]}
    )
    sort_order = [desc("shootout_matches"), asc("team_name")]
    ranked = top_rows(
        counts.where(col("team_name").isNotNull()), "place", sort_order, k
    )
    return ranked.select("team_name", "place", "shootout_matches")


def trend(model: Model) -> DataFrame:
    """Count in-play penalty and shootout goals for each year with at least one goal of any kind."""
    return evaluate(model, PENALTY_GOAL_MEASURES, "edition_year")
