"""Team and player records, rankings and standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide

from touchline.model import inputs
from touchline.model.facts import is_shootout_goal
from touchline.model.inputs import RawTables
from touchline.model.interface import Model
from touchline.model.matches import (
    MATCH_KEY,
    filter_valid_results,
    opponent_column,
    team_column,
    build_match_sides,
)
from touchline.model.vocabulary import DRAW, EVENT_COUNTS, GROUP_STAGE, HOME, LOSS, WIN
from touchline.operators.aggregates import count_by, pivot_counts
from touchline.operators.filters import any_null
from touchline.operators.lookups import extend, resolve_aliases
from touchline.operators.merges import first_per_key
from touchline.operators.ordering import ascending, running_total, top_ranks_within
from touchline.operators.projections import project
from touchline.sources.scratch import materialize

POINTS_PER_WIN = 3


def compute_records_by_listed_name(raw: RawTables) -> DataFrame:
    """Compute historical win/draw/loss records by listed team name and add the canonical name."""
    matches = project(
        inputs.get_mens_matches(raw),
        home_team="home_team_name",
        away_team="away_team_name",
        home_score="home_team_score",
        away_score="away_team_score",
    )
    is_counted_side = (col("side") == HOME) | ~_is_self_match()
    records = (
        build_match_sides(matches)
        .groupBy(col("team_name").alias("listed_name"))
        .agg(
            count_if(is_counted_side).alias("matches_played"),
            count_if(_has_outcome(WIN)).alias("wins"),
            count_if(is_counted_side & _has_outcome(DRAW)).alias("draws"),
            count_if(_has_outcome(LOSS)).alias("losses"),
        )
    )
    listed_names = inputs.get_history_team_entries(raw).select("listed_name").distinct()
    teams = resolve_aliases(
        listed_names, "listed_name", raw["team_aliases"], into="team_name"
    )
    return extend(teams, "listed_name", records).fillna(0)


def compute_head_to_head(model: Model) -> DataFrame:
    """Compute the record for each pair of teams that have met; ``team_a`` sorts first by name."""
    team_a_sides = build_match_sides(filter_valid_results(model.fact_matches)).where(
        "team_name < opponent_name"
    )
    pair_key = col("team_name").alias("team_a"), col("opponent_name").alias("team_b")
    return team_a_sides.groupBy(*pair_key).agg(
        count("*").alias("meetings"),
        count_if(_has_outcome(WIN)).alias("wins_a"),
        count_if(_has_outcome(DRAW)).alias("draws"),
        count_if(_has_outcome(LOSS)).alias("wins_b"),
        F.sum("goals_for").alias("goals_a"),
        F.sum("goals_against").alias("goals_b"),
        F.max("match_date").alias("last_date"),
    )


def rank_edition_top_scorers(model: Model, max_rank: int = 3) -> DataFrame:
    """Rank each edition's top scorers, keeping ties and excluding own goals and shootout kicks."""
    scorer_key = ["tournament_id", "team_name", "player_name"]
    goals = model.fact_goals.where(
        ~col("own_goal") & ~is_shootout_goal() & ~any_null(scorer_key)
    )
    goal_counts = count_by(goals, scorer_key, "goals")
    top_scorers = top_ranks_within(
        goal_counts, "place", "tournament_id", "goals", max_rank
    )
    return top_scorers.select(*scorer_key, "goals", "place")


def compute_player_contributions(model: Model) -> DataFrame:
    """Return each current player's goals, assists, cards, match awards and market value."""
    join_key = "raw_player_id"
    event_counts = pivot_counts(model.fact_events, join_key, "event_type", EVENT_COUNTS)
    award_counts = count_by(model.fact_match_detail, join_key, "match_awards")
    players = model.dim_player.select(
        join_key, "player_name", "team_name", "market_value_eur"
    )
    contributions = extend(players, join_key, event_counts, award_counts)
    return contributions.fillna(0, [*EVENT_COUNTS, "match_awards"])


def compute_group_standings(model: Model) -> DataFrame:
    """Compute the current group standings, ranked by points, goal difference, goals and name."""
    group_matches = model.fact_match_detail.where(col("stage_name") == GROUP_STAGE)
    results = (
        build_match_sides(group_matches)
        .where(col("outcome").isNotNull())
        .groupBy("team_name")
        .agg(
            count("*").alias("played"),
            count_if(_has_outcome(WIN)).alias("wins"),
            count_if(_has_outcome(DRAW)).alias("draws"),
            count_if(_has_outcome(LOSS)).alias("losses"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )
    results = results.withColumn("points", POINTS_PER_WIN * col("wins") + col("draws"))
    teams = model.dim_team_attributes.select("team_name", "group_letter").dropna()
    standings = extend(teams, "team_name", results).fillna(0)
    goal_difference = col("goals_for") - col("goals_against")
    sort_key = struct(-col("points"), -goal_difference, -col("goals_for"))
    ranked = running_total(
        standings, "place", lit(1), "group_letter", sort_key, ascending("team_name")
    )
    return ranked.select(*teams.columns, "place", *results.drop("team_name").columns)


def compute_xg_performance(model: Model) -> DataFrame:
    """Compare each current team's goals for and against with its expected goals (xG)."""
    has_scores_and_xg = ~any_null(["home_score", "away_score", "home_xg", "away_xg"])
    valid_sides = build_match_sides(
        model.fact_match_detail.where(has_scores_and_xg)
    ).where("team_name IS NOT NULL")
    totals = valid_sides.groupBy("team_name").agg(
        count("*").alias("played"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum(team_column("xg")).alias("xg_for"),
        F.sum(opponent_column("xg")).alias("xg_against"),
    )
    return totals.withColumn("finishing_ratio", try_divide("goals_for", "xg_for"))


def find_longest_unbeaten_runs(model: Model) -> DataFrame:
    """Find each team's longest run of wins and draws, keeping the earliest on a tie.

    Matches without a date or result neither extend nor break a run. Runs are identified by
    grouping on the running count of defeats (gaps and islands).
    """
    match_date = col("match_date")
    tiebreakers = ascending(*MATCH_KEY)
    results = materialize(
        build_match_sides(model.fact_matches)
        .where(~any_null(["team_name", "outcome", "match_date"]) & ~_is_self_match())
        .select("team_name", "outcome", match_date, *MATCH_KEY)
    )
    runs = (
        running_total(
            results, "defeats", _has_outcome(LOSS), "team_name", match_date, tiebreakers
        )
        .where(~_has_outcome(LOSS))
        .groupBy("team_name", "defeats")
        .agg(
            count("*").alias("run_length"),
            count_if(_has_outcome(WIN)).alias("wins"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
    return first_per_key(runs, "team_name", [-col("run_length"), "defeats"]).drop(
        "defeats"
    )


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _is_self_match() -> Column:
    return col("team_name").eqNullSafe(col("opponent_name"))
