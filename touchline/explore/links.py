"""Queries that explore joins between source tables and with the conformed dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.model import dimensions, inputs
from touchline.model.conformed import conform
from touchline.model.inputs import filter_by_source
from touchline.model.matches import MATCH_KEY
from touchline.model.vocabulary import CURRENT, EVENT_COUNTS, HISTORY, SIDES, VENUE_LIST
from touchline.operators import lookups
from touchline.operators.aggregates import count_by
from touchline.operators.constraints import find_unique_violations
from touchline.operators.projections import project
from touchline.sources.literals import create_literal_df
from touchline.sources.raw import InputFolder


def dated_goals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join historical goals to their raw match date, keeping only goals from men's matches."""
    raw = InputFolder(spark, input_dir)
    goals = raw["hist_goals"].select("match_id", "team_name", "minute_regulation")
    dates = inputs.get_mens_matches(raw).select("match_id", "match_date")
    return lookups.lookup_required(goals, dates, "match_id")


def events_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events by type and playing position; the position is null for unmatched players."""
    raw = InputFolder(spark, input_dir)
    positions = raw["cur_players"].select("player_id", "player_position")
    events = lookups.lookup_optional(raw["cur_events"], positions, "player_id")
    return count_by(events, ["event_type", "player_position"])


def returning_venues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count historical matches at venues found in both sources, joined on stadium and city."""
    raw = InputFolder(spark, input_dir)
    matches = project(
        raw["hist_matches"], "match_id", "stadium_name", city="city_name"
    ).distinct()
    match_counts = count_by(matches, dimensions.VENUE_KEY, "past_matches")
    venues = dimensions.build_venue_attributes(raw).select(
        *dimensions.VENUE_KEY, "capacity"
    )
    return lookups.lookup_required(venues, match_counts, dimensions.VENUE_KEY)


def shared_match_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the match ids used by both sources, with the goal count of each source's match."""
    model = conform(spark, input_dir)
    matches = model.fact_matches.select(*MATCH_KEY)
    duplicate_ids = find_unique_violations(matches, "source_match_id")
    goal_counts = count_by(model.fact_goals, MATCH_KEY, "goals")
    colliding_matches = lookups.filter_matched(
        matches, duplicate_ids, "source_match_id"
    )
    return lookups.left_join_dimension(
        colliding_matches, goal_counts, MATCH_KEY
    ).fillna(0)


def rating_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pre-match Elo rating difference (home minus away) for each current match."""
    raw = InputFolder(spark, input_dir)
    ratings = (
        inputs.get_current_team_entries(raw).select("team_id", "elo_rating").distinct()
    )
    matches_with_ratings = lookups.lookup_roles(
        raw["cur_matches"], ratings, "team_id", SIDES
    )
    rating_gap = col("home_elo_rating") - col("away_elo_rating")
    return project(matches_with_ratings, "match_id", rating_gap=rating_gap)


def canonical_team_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every entry in both team lists with its canonical name."""
    raw = InputFolder(spark, input_dir)
    entries = project(
        raw["team_lists"], "source_tag", "team_id", listed_name="team_name"
    )
    return lookups.resolve_aliases(
        entries, "listed_name", raw["team_aliases"], into="team_name"
    )


def repaired_winners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the historical editions with each winner resolved to its canonical name."""
    raw = InputFolder(spark, input_dir)
    return lookups.resolve_aliases(
        raw["hist_tournaments"], "winner", raw["team_aliases"]
    )


def venue_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each current venue id to its row in the conformed venue dimension."""
    model = conform(spark, input_dir)
    venues = inputs.get_reference_list(model.raw, VENUE_LIST)
    ids = project(
        venues, venue_id="entry_id", stadium_name="entry_name", city="city"
    ).distinct()
    return lookups.lookup_required(ids, model.dim_venue, dimensions.VENUE_KEY)


def all_venues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all conformed venues, with capacity and location where the current source has them."""
    model = conform(spark, input_dir)
    return lookups.left_join_dimension(
        model.dim_venue, model.dim_venue_attributes, dimensions.VENUE_KEY
    )


def newcomers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current teams missing from the historical source after alias resolution."""
    candidates = dimensions.get_team_candidates(InputFolder(spark, input_dir))
    current_teams, historical_teams = (
        filter_by_source(candidates, tag).select("team_name").distinct()
        for tag in (CURRENT, HISTORY)
    )
    return lookups.filter_unmatched(current_teams, historical_teams, "team_name")


def mens_award_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the source award records for men's editions, regardless of team."""
    model = conform(spark, input_dir)
    records = inputs.AWARD_WINNERS.read(model.raw)
    return lookups.filter_matched(records, model.dim_tournament, "tournament_id")


def event_type_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each logged event type to the metric that counts it. A null often indicates a typo."""
    mapping = create_literal_df(
        spark, EVENT_COUNTS.items(), "counted_as string, event_type string"
    )
    event_counts = count_by(InputFolder(spark, input_dir)["cur_events"], "event_type")
    return lookups.left_join_dimension(event_counts, mapping, "event_type")
