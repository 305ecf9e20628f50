"""Page 7: match-level reports. Each dataset covers all matches and is keyed by match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from touchline.functions.flags import classify
from touchline.model.inputs import filter_by_source
from touchline.model.interface import Model
from touchline.model.matches import MATCH_KEY, opponent_column
from touchline.model.vocabulary import AWAY, CURRENT, HISTORY, HOME
from touchline.operators.aggregates import count_by
from touchline.operators.lookups import lookup_required
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.ordering import ascending, number_within
from touchline.operators.projections import project
from touchline.reports.measures import MATCH_SCORE


def match_centre(model: Model) -> DataFrame:
    """Return teams and score per match, plus referee and player of the match for current ones."""
    historical_matches = filter_by_source(model.fact_matches, HISTORY)
    return project(
        union_by_name([historical_matches, model.fact_match_detail]),
        *MATCH_KEY,
        "home_team",
        "away_team",
        match_score=expr(MATCH_SCORE),
        referee_name="referee_name",
        player_of_the_match="player_name",
    )


def officials(model: Model) -> DataFrame:
    """Return each current match's referee and player of the match, or null where unknown."""
    details = model.fact_match_detail
    return project(
        details, "match_id", "referee_name", player_of_the_match="player_name"
    )


def timeline(model: Model) -> DataFrame:
    """Number each match's events by minute. Stoppage time is included, so 45+3 sorts after 46."""
    columns = ("match_minute", "event_type", "team_name", "player_name")
    events = model.fact_events.select("match_id", *columns)
    numbered_events = number_within(
        events, "event_number", "match_id", ascending(*columns)
    )
    return numbered_events.select("match_id", "event_number", *columns)


def team_comparison(model: Model) -> DataFrame:
    """Return team statistics with side and opponent, both null if the team is not in the match."""
    match_teams = model.fact_match_detail.select("match_id", "home_team", "away_team")
    team = col("team_name")
    side = classify({HOME: team == col("home_team"), AWAY: team == col("away_team")})
    return (
        lookup_required(model.fact_team_stats, match_teams, "match_id")
        .withColumn("side", side)
        .withColumn(
            "opponent_name", when(col("side").isNotNull(), opponent_column("team"))
        )
        .select(
            "match_id",
            "team_name",
            "side",
            "opponent_name",
            "possession_pct",
            "total_shots",
            "shots_on_target",
            "corners",
        )
    )


def find_match_with_most_events(model: Model) -> int | None:
    """Return the ID of the current match with the most events, or None if there are no events.

    Ties are broken by the lowest ID.
    """
    event_counts = count_by(model.fact_events, "match_id")
    top_match = event_counts.orderBy(desc("row_count"), "match_id").first()
    return top_match.match_id if top_match else None


def drill_through(model: Model, match_id: int | None) -> DataFrame:
    """Union the event, goal, booking and team statistics rows for one current match."""
    match_model = model.of_current_match(match_id)
    detail_specs = {
        "fact_events": (match_model.fact_events, col("event_type")),
        "fact_goals": (
            match_model.fact_goals,
            when(col("penalty"), "shootout").otherwise("play"),
        ),
        "fact_bookings": (match_model.fact_bookings, col("card_type")),
        "fact_team_stats": (match_model.fact_team_stats, col("data_source")),
    }
    fact_dfs = {
        name: df.withColumn("detail", detail)
        for name, (df, detail) in detail_specs.items()
    }
    return filter_by_source(union_with_tag(fact_dfs, "table_name"), CURRENT).select(
        lit(match_id).cast("bigint").alias("match_id"),
        "table_name",
        "team_name",
        "player_name",
        "match_minute",
        "detail",
    )
