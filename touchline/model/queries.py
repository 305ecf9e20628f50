"""Queries that derive model tables and per-source facts directly from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.model import crosswalks, dimensions
from touchline.model.conformed import conform
from touchline.model.inputs import filter_by_source
from touchline.model.matches import DETAIL_COLUMNS, MATCH_KEY, build_match_sides
from touchline.model.star import TABLES
from touchline.model.vocabulary import CURRENT, HISTORY, MANUAL


def team_name_overrides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mapping from team name aliases to canonical names."""
    return conform(spark, input_dir).team_name_overrides


def dim_confederation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the confederations from their CSV file, logging null and conflicting ids."""
    model = conform(spark, input_dir)
    dimensions.log_confederation_id_violations(model.raw)
    return model.dim_confederation


def dim_tournament(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return historical men's editions and the current edition, with canonical winner names."""
    return conform(spark, input_dir).dim_tournament


def dim_team(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per team across both sources."""
    return _with_surrogate_key("dim_team", conform(spark, input_dir).dim_team)


def dim_venue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stadium and city across both sources."""
    return TABLES["dim_venue"].with_key(conform(spark, input_dir).dim_venue)


def dim_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stage name across both sources."""
    return TABLES["dim_stage"].with_key(conform(spark, input_dir).dim_stage)


def team_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map current team ids to conformed teams and register the temp view ``team_lookup``."""
    model = conform(spark, input_dir)
    teams = TABLES["dim_team"].with_key(model.dim_team)
    lookup = crosswalks.team_lookup(model.raw, model.team_name_overrides, teams)
    lookup.createOrReplaceTempView(crosswalks.TEAM_LOOKUP_VIEW)
    return spark.table(crosswalks.TEAM_LOOKUP_VIEW)


def dim_team_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the code, group, ranking, rating and manager of each current team."""
    return conform(spark, input_dir).dim_team_attributes


def dim_venue_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the surrogate key, capacity, coordinates and elevation of each current venue."""
    model = conform(spark, input_dir)
    venues = TABLES["dim_venue"].with_key(model.dim_venue).drop("country")
    return venues.join(model.dim_venue_attributes, list(dimensions.VENUE_KEY))


def dim_referee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per current referee."""
    return _with_surrogate_key("dim_referee", conform(spark, input_dir).dim_referee)


def dim_player(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per current player whose team is known."""
    return _with_surrogate_key("dim_player", conform(spark, input_dir).dim_player)


def fact_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per men's match in either source. Failed lookups keep the row, with nulls."""
    return _with_surrogate_key("fact_matches", conform(spark, input_dir).fact_matches)


def fact_match_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return expected goals, shootout score, referee and player of the match per current match."""
    details = conform(spark, input_dir).fact_match_detail
    return details.select(
        "match_id", *DETAIL_COLUMNS, "raw_referee_id", "raw_player_id"
    )


def fact_goals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per goal in either source."""
    return _with_surrogate_key(
        "fact_goals", conform(spark, input_dir).fact_goals.drop("tournament_id")
    )


def fact_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per booking in either source."""
    return _with_surrogate_key(
        "fact_bookings", conform(spark, input_dir).fact_bookings.drop("tournament_id")
    )


def fact_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per logged event with a known match and team."""
    events = conform(spark, input_dir).fact_events
    return _with_surrogate_key(
        "fact_events", events.drop(*MATCH_KEY, "tournament_id", "player_name")
    )


def fact_team_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per statistics report with a known match and team."""
    stats = conform(spark, input_dir).fact_team_stats
    return _with_surrogate_key(
        "fact_team_stats", stats.drop(*MATCH_KEY, "tournament_id")
    )


def fact_awards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per award winner, historical or manually entered."""
    return _with_surrogate_key("fact_awards", conform(spark, input_dir).fact_awards)


def history_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return historical men's matches, with teams resolved by name."""
    return filter_by_source(conform(spark, input_dir).fact_matches, HISTORY)


def current_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return current matches, with teams, stages and venues resolved by id."""
    return filter_by_source(conform(spark, input_dir).fact_matches, CURRENT)


def history_goals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return goals from the historical goals table."""
    return filter_by_source(conform(spark, input_dir).fact_goals, HISTORY)


def current_goals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return goals extracted from the current event log."""
    return filter_by_source(conform(spark, input_dir).fact_goals, CURRENT)


def history_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return historical bookings, with card types derived from flags."""
    return filter_by_source(conform(spark, input_dir).fact_bookings, HISTORY)


def current_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bookings extracted from the current event log."""
    return filter_by_source(conform(spark, input_dir).fact_bookings, CURRENT)


def history_awards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the award winners of historical men's editions."""
    return filter_by_source(conform(spark, input_dir).fact_awards, HISTORY)


def manual_awards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return manually entered awards whose team name exactly matches a team in the model."""
    return filter_by_source(conform(spark, input_dir).fact_awards, MANUAL)


def match_sides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return two rows per match: each team with its opponent, goals and outcome."""
    return build_match_sides(conform(spark, input_dir).fact_matches).select(
        *MATCH_KEY,
        "side",
        "match_date",
        "team_name",
        "opponent_name",
        "goals_for",
        "goals_against",
        "outcome",
        "penalty_shootout",
    )


def _with_surrogate_key(name: str, df: DataFrame) -> DataFrame:
    """Add the table's surrogate key, placing it after the natural key columns, if any."""
    table = TABLES[name]
    other_columns = (column for column in df.columns if column not in table.unique)
    return table.with_key(df).select(*table.unique, table.primary_key, *other_columns)
