"""Conform matches from both sources to one schema and unpivot them to one row per side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from touchline.functions.flags import classify, decode_flag, is_present
from touchline.model import inputs
from touchline.model.inputs import RawTables
from touchline.model.settings import ModelSettings
from touchline.model.vocabulary import (
    CURRENT,
    DRAW,
    HISTORY,
    HOME,
    LOSS,
    SIDES,
    STAGE_LIST,
    VENUE_LIST,
    WIN,
)
from touchline.operators.filters import any_null
from touchline.operators.lookups import (
    Dimension,
    lookup_optional,
    rename_dimension_columns,
)
from touchline.operators.projections import project

MATCH_KEY = ("source_tag", "source_match_id")
MATCH_COLUMNS = (
    *MATCH_KEY,
    "tournament_id",
    "match_date",
    "stage_name",
    "stadium_name",
    "city",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "extra_time",
    "penalty_shootout",
)
DETAIL_COLUMNS = (
    "home_xg",
    "away_xg",
    "home_penalty_score",
    "away_penalty_score",
    "status",
    "result_type",
)
TEAM_ROLES = {"home_team_name": "home_team", "away_team_name": "away_team"}


def history_matches(
    raw: RawTables, tournaments: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return historical men's matches, with teams left unresolved as ``<side>_listed_name``.

    Matches whose edition is not in ``tournaments`` are kept with a null ``tournament_id``.
    """
    matches = project(
        inputs.get_mens_matches(raw),
        "match_id",
        "stage_name",
        source_tag=lit(HISTORY),
        source_match_id="match_id",
        listed_edition="tournament_id",
        match_date=settings.read_date(col("match_date")),
        **_venue_key_or_null("stadium_name", "city_name"),
        home_listed_name="home_team_name",
        away_listed_name="away_team_name",
        home_score="home_team_score",
        away_score="away_team_score",
        extra_time=decode_flag(col("extra_time")),
        penalty_shootout=decode_flag(col("penalty_shootout")),
    )
    editions = project(tournaments, "tournament_id", listed_edition="tournament_id")
    return lookup_optional(matches, editions, "listed_edition").drop("listed_edition")


def current_match_id_columns(settings: ModelSettings) -> dict[str, Column]:
    """Return the cross-source natural key and tournament id columns for a current ``match_id``."""
    return {
        "source_tag": lit(CURRENT),
        "source_match_id": col("match_id").cast("string"),
        "tournament_id": lit(settings.current_edition.tournament_id),
    }


def current_matches(raw: RawTables, settings: ModelSettings) -> DataFrame:
    """Return all current matches, played or not, with teams left unresolved as ``<side>_team_id``.

    This source has no extra time flag, and a shootout is inferred from the presence of its score.
    """
    matches = raw["cur_matches"].withColumns(
        {
            **current_match_id_columns(settings),
            "match_date": settings.read_date(col("match_date")),
            "extra_time": lit(None).cast("boolean"),
            "penalty_shootout": is_present(col("home_penalty_score")),
        }
    )
    stages = project(
        inputs.get_reference_list(raw, STAGE_LIST),
        stage_id="entry_id",
        stage_name="entry_name",
    )
    venues = project(
        inputs.get_reference_list(raw, VENUE_LIST),
        venue_id="entry_id",
        **_venue_key_or_null("entry_name", "city"),
    )
    return lookup_optional(
        lookup_optional(matches, stages, "stage_id"), venues, "venue_id"
    )


def with_referee_and_player_of_match(
    matches: DataFrame, referee_ids: Dimension, player_ids: Dimension
) -> DataFrame:
    """Add each current match's referee and player of the match, null where unknown."""
    with_referee = lookup_optional(matches, referee_ids, "referee_id")
    player_of_match_ids = rename_dimension_columns(
        player_ids, {"player_id": "player_of_the_match_id"}
    )
    return lookup_optional(with_referee, player_of_match_ids, "player_of_the_match_id")


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one per ``side``.

    Use :func:`team_column` and :func:`opponent_column` to read side-specific columns.
    """
    return matches.withColumn("side", explode(lit(list(SIDES))))


def team_column(suffix: str) -> Column:
    """Select ``home_<suffix>`` or ``away_<suffix>`` for the row's side."""
    is_home = col("side") == HOME
    return when(is_home, col(f"home_{suffix}")).otherwise(col(f"away_{suffix}"))


def opponent_column(suffix: str) -> Column:
    """Select ``home_<suffix>`` or ``away_<suffix>`` for the opposing side."""
    is_home = col("side") == HOME
    return when(is_home, col(f"away_{suffix}")).otherwise(col(f"home_{suffix}"))


def build_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot matches to one row per team, so team measures avoid a home-or-away join.

    The outcome depends only on the scores: a shootout is a draw, and a missing score yields null.
    """
    goals_for = team_column("score")
    goals_against = opponent_column("score")
    return explode_sides(matches).withColumns(
        {
            "team_name": team_column("team"),
            "opponent_name": opponent_column("team"),
            "goals_for": goals_for,
            "goals_against": goals_against,
            "outcome": classify(
                {
                    WIN: goals_for > goals_against,
                    DRAW: goals_for == goals_against,
                    LOSS: goals_for < goals_against,
                }
            ),
        }
    )


def filter_valid_results(matches: DataFrame) -> DataFrame:
    """Keep matches between two distinct, known teams where both scores are non-null."""
    has_distinct_teams = col("home_team") != col("away_team")
    return matches.where(has_distinct_teams & ~any_null(["home_score", "away_score"]))


def _venue_key_or_null(stadium_col: str, city_col: str) -> dict[str, Column]:
    """Return the composite venue key (stadium, city), with both parts null if either is null."""
    is_complete = ~any_null([stadium_col, city_col])
    return {
        "stadium_name": when(is_complete, col(stadium_col)),
        "city": when(is_complete, col(city_col)),
    }
