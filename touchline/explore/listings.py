"""Queries that filter raw rows or project them to a common schema, before any lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.model import dimensions, inputs
from touchline.model.settings import load_settings
from touchline.model.vocabulary import CURRENT, GOAL_EVENT, SHOOTOUT_GOAL_EVENT
from touchline.operators.filters import any_null
from touchline.operators.merges import merge_first_wins, union_with_tag
from touchline.operators.projections import cast_to_schema, project, with_constants
from touchline.sources.raw import InputFolder


def mens_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the deduplicated historical men's matches, identified by tournament name."""
    return inputs.get_mens_matches(InputFolder(spark, input_dir))


def mens_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the entries in the historical team list that are flagged as men's teams."""
    entries = inputs.get_history_team_entries(InputFolder(spark, input_dir))
    return entries.select("team_id", "listed_name", "confederation_name")


def matches_without_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current matches with a null home or away score, and their source status."""
    score_columns = ["home_score", "away_score"]
    matches = InputFolder(spark, input_dir)["cur_matches"]
    return matches.where(any_null(score_columns)).select(
        "match_id", "status", *score_columns
    )


def goal_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the event log to goals and scored shootout kicks."""
    events = InputFolder(spark, input_dir)["cur_events"]
    return events.where(col("event_type").isin(GOAL_EVENT, SHOOTOUT_GOAL_EVENT))


def past_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all historical results with columns renamed to match the model."""
    return project(
        InputFolder(spark, input_dir)["hist_matches"],
        source_match_id="match_id",
        city="city_name",
        home_team="home_team_name",
        away_team="away_team_name",
        home_score="home_team_score",
        away_score="away_team_score",
    )


def current_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all current results with string ids, as in the historical source, and int scores."""
    matches = InputFolder(spark, input_dir)["cur_matches"]
    return cast_to_schema(matches, "match_id string, home_score int, away_score int")


def current_squads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the squad list, adding the source tag and tournament id that the raw table lacks."""
    squads = InputFolder(spark, input_dir)["cur_players"].select("team_id", "player_id")
    edition = load_settings(spark, input_dir).current_edition
    return with_constants(
        squads, {"source_tag": CURRENT, "tournament_id": edition.tournament_id}
    )


def venues_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each source's distinct venues before they are merged."""
    candidates = dimensions.get_venue_candidates(InputFolder(spark, input_dir))
    return union_with_tag(candidates, "source_tag").distinct()


def host_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each host city and its country, preferring the historical source on conflicts."""
    candidates = dimensions.get_venue_candidates(InputFolder(spark, input_dir)).values()
    return merge_first_wins(
        [df.select("city", "country").distinct() for df in candidates], "city"
    )


def all_editions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all historical editions, including women's, with the current edition upserted."""
    historical_editions = InputFolder(spark, input_dir)["hist_tournaments"]
    return dimensions.upsert_current_edition(
        historical_editions, load_settings(spark, input_dir)
    )
