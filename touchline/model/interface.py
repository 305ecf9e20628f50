"""The model interface for reports and checks, shared by the on-the-fly and stored models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from touchline.model.dimensions import TEAM_ATTRIBUTES, VENUE_ATTRIBUTES, VENUE_KEY
from touchline.model.matches import DETAIL_COLUMNS, MATCH_COLUMNS, MATCH_KEY
from touchline.model.settings import ModelSettings
from touchline.model.vocabulary import MATCH_STATISTICS

_MATCH_CONTEXT_COLUMNS = (*MATCH_KEY, "tournament_id", "team_name")

# Tables expose names and source ids, and every child fact of a match includes its tournament id.
PUBLIC_COLUMNS = {
    "dim_team": ("team_name", "confederation_name"),
    "dim_venue": (*VENUE_KEY, "country"),
    "dim_stage": ("stage_name", "is_knockout"),
    "dim_team_attributes": ("team_name", *TEAM_ATTRIBUTES),
    "dim_venue_attributes": (*VENUE_KEY, *VENUE_ATTRIBUTES),
    "dim_referee": ("raw_referee_id", "referee_name", "country", "avg_cards_per_game"),
    "dim_player": (
        "raw_player_id",
        "team_name",
        "player_name",
        "player_position",
        "club_team",
        "market_value_eur",
        "caps",
        "date_of_birth",
        "height_cm",
        "career_goals",
    ),
    "fact_matches": MATCH_COLUMNS,
    "fact_match_detail": (
        "match_id",
        *MATCH_COLUMNS,
        *DETAIL_COLUMNS,
        "raw_referee_id",
        "referee_name",
        "raw_player_id",
        "player_name",
    ),
    "fact_goals": (
        *_MATCH_CONTEXT_COLUMNS,
        "player_name",
        "match_minute",
        "own_goal",
        "penalty",
    ),
    "fact_bookings": (
        *_MATCH_CONTEXT_COLUMNS,
        "player_name",
        "match_minute",
        "card_type",
    ),
    "fact_events": (
        "match_id",
        *_MATCH_CONTEXT_COLUMNS,
        "raw_player_id",
        "player_name",
        "match_minute",
        "event_type",
    ),
    "fact_team_stats": (
        "match_id",
        *_MATCH_CONTEXT_COLUMNS,
        *MATCH_STATISTICS,
        "was_player_of_the_match",
        "data_source",
    ),
    "fact_awards": (
        "source_tag",
        "tournament_id",
        "award_name",
        "player_name",
        "team_name",
    ),
}


def select_public_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Select the public columns of model table ``table_name`` from ``df``."""
    return df.select(*PUBLIC_COLUMNS[table_name])


class Model(Protocol):
    """The seventeen model tables as lazy DataFrames, with the columns in ``PUBLIC_COLUMNS``.

    Lookups for columns that a query doesn't use are pruned from its plan.
    """

    settings: ModelSettings
    # Precomputed counts; see :func:`touchline.reports.measures.with_subtotals`.
    subtotals: Sequence[DataFrame]

    team_name_overrides: DataFrame
    dim_confederation: DataFrame
    dim_tournament: DataFrame
    dim_team: DataFrame
    dim_venue: DataFrame
    dim_stage: DataFrame
    fact_matches: DataFrame
    fact_goals: DataFrame

    dim_team_attributes: DataFrame
    dim_venue_attributes: DataFrame
    dim_referee: DataFrame
    dim_player: DataFrame
    fact_match_detail: DataFrame
    fact_team_stats: DataFrame
    fact_events: DataFrame

    fact_awards: DataFrame
    fact_bookings: DataFrame

    def of_current_match(self, match_id: int | None) -> Model:
        """Return a model excluding other current matches, pushing the filter down to fact scans."""

    def of_team(self, team_name: str) -> Model:
        """Return a model scoped to one team to read less data. Other teams' data is incomplete."""

    def per_team(self, aggregate: Callable[[Model], DataFrame]) -> DataFrame:
        """Run a fact aggregation that uses ``team_name`` only as a grouping key.

        This lets the model group by a surrogate key and look up team names after aggregating.
        """
