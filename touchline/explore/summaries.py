"""Counts, totals and top-k rankings for exploring the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, desc_nulls_last

from touchline.model.conformed import conform
from touchline.model.vocabulary import EVENT_COUNTS
from touchline.operators.aggregates import count_by_conditions, count_by, pivot_counts
from touchline.operators.filters import any_null
from touchline.operators.ordering import ascending, top_rows
from touchline.reports.measures import evaluate


def clubs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct clubs of the current players."""
    return conform(spark, input_dir).dim_player.select("club_team").dropna().distinct()


def unresolved_match_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row count of matches with a null home or away team; zero in a valid model."""
    matches = conform(spark, input_dir).fact_matches
    return count_by(matches.where(any_null(["home_team", "away_team"])))


def event_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the conformed events by type."""
    return count_by(conform(spark, input_dir).fact_events, "event_type")


def results_by_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count home wins, draws, away wins and shootouts per stage."""
    margin = col("home_score") - col("away_score")
    conditions = {
        "home_wins": margin > 0,
        "draws": margin == 0,
        "away_wins": margin < 0,
        "shootouts": col("penalty_shootout"),
    }
    return count_by_conditions(
        conform(spark, input_dir).fact_matches, "stage_name", conditions
    )


def value_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total and mean market value per playing position, ignoring null values."""
    players = conform(spark, input_dir).dim_player
    return players.groupBy("player_position").agg(
        F.sum("market_value_eur").alias("total_value_eur"),
        avg("market_value_eur").alias("avg_value_eur"),
    )


def yearly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return match, goal and card totals for each edition year."""
    measure_names = ["matches_played", "goals_scored", "total_cards"]
    return evaluate(conform(spark, input_dir), measure_names, "edition_year")


def events_by_team(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each current team's events, pivoted to one column per tracked event type."""
    events = conform(spark, input_dir).fact_events
    return pivot_counts(events, "team_name", "event_type", EVENT_COUNTS)


def largest_venues(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` current venues by capacity."""
    venues = conform(spark, input_dir).dim_venue_attributes
    order_by = [desc_nulls_last("capacity"), *ascending("stadium_name", "city")]
    return top_rows(
        venues.select("stadium_name", "city", "capacity"), "place", order_by, k
    )


def top_scoring_teams(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` teams by goals scored."""
    goals = evaluate(conform(spark, input_dir), ["goals_scored"], "team_name")
    return top_rows(goals, "place", [desc("goals_scored"), asc("team_name")], k)


def matches_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matches per day, sorted by date with nulls last."""
    daily_counts = count_by(
        conform(spark, input_dir).fact_matches, "match_date", "matches_played"
    )
    return daily_counts.orderBy(*ascending("match_date"))
