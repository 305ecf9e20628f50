"""Filter fact tables by selected teams or editions, mirroring report slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.flags import classify
from touchline.model.interface import Model
from touchline.model.matches import MATCH_KEY
from touchline.model.vocabulary import AWAY, HOME, SIDES
from touchline.operators.aggregates import pivot_counts
from touchline.operators.lookups import extend, filter_matched, lookup_roles
from touchline.operators.merges import union_with_tag
from touchline.operators.projections import project


def filter_matches_by_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per match involving any of ``teams``, with a ``chosen_side`` column.

    The selection is a DataFrame, so it can be as large as the team dimension.
    """
    selected_teams = project(teams, team="team_name", chosen=lit(True)).distinct()
    home = col("home_chosen")
    away = col("away_chosen")
    chosen_side = classify({"both": home & away, HOME: home, AWAY: away})
    flagged = lookup_roles(matches, selected_teams, "team", SIDES)
    return project(
        flagged.where(home | away), *matches.columns, chosen_side=chosen_side
    )


def summarize_team_matches(model: Model, teams: DataFrame) -> DataFrame:
    """Return the matches of ``teams`` with their goal and card counts, excluding opponents'."""
    events = {
        "chosen_goals": model.fact_goals.where(~col("own_goal")).select(
            *MATCH_KEY, "team_name"
        ),
        "chosen_cards": model.fact_bookings.select(*MATCH_KEY, "team_name"),
    }
    team_events = filter_matched(union_with_tag(events, "kind"), teams, "team_name")
    counts = pivot_counts(
        team_events, MATCH_KEY, "kind", {kind: kind for kind in events}
    )
    matches = model.fact_matches.select(*MATCH_KEY, "home_team", "away_team")
    team_matches = filter_matches_by_teams(matches, teams)
    return extend(team_matches, MATCH_KEY, counts).fillna(0, list(events))


def filter_facts_by_editions(model: Model, editions: DataFrame) -> dict[str, DataFrame]:
    """Filter each multi-edition fact table to the given ``tournament_id`` values."""
    facts = {
        "fact_matches": model.fact_matches,
        "fact_goals": model.fact_goals,
        "fact_bookings": model.fact_bookings,
        "fact_awards": model.fact_awards,
    }
    return {
        name: filter_matched(fact, editions, "tournament_id")
        for name, fact in facts.items()
    }
