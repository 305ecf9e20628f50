"""Entry points that run each analysis on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import aliases, predictions, ratings, records, sketches
from touchline.model.conformed import conform
from touchline.sources.raw import InputFolder


def records_by_listed_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return historical win/draw/loss records by listed team name, without merging aliases."""
    return records.compute_records_by_listed_name(InputFolder(spark, input_dir))


def head_to_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams that have met."""
    return records.compute_head_to_head(conform(spark, input_dir))


def edition_top_scorers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scorers ranked in the top three of each edition, including ties."""
    return records.rank_edition_top_scorers(conform(spark, input_dir))


def player_contributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count goals, assists, cards and match awards for each current player."""
    return records.compute_player_contributions(conform(spark, input_dir))


def group_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the group standings for the current edition."""
    return records.compute_group_standings(conform(spark, input_dir))


def team_xg_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare actual goals with expected goals (xG) for each current team."""
    return records.compute_xg_performance(conform(spark, input_dir))


def unbeaten_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's longest unbeaten run."""
    return records.find_longest_unbeaten_runs(conform(spark, input_dir))


def opponent_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group teams into the connected components of the opponent graph."""
    return ratings.find_opponent_components(conform(spark, input_dir))


def team_strength_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each team's strength with PageRank over match results."""
    return ratings.compute_team_page_rank(conform(spark, input_dir))


def yearly_elo_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's Elo rating after every year in which it played."""
    return ratings.compute_yearly_elo(conform(spark, input_dir))


def resolve_alias_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each alias chain to its final name and detect cycles."""
    return aliases.resolve_aliases(InputFolder(spark, input_dir)["team_aliases"])


def suggest_team_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the closest historical name for each unmatched current team."""
    return aliases.suggest_aliases(InputFolder(spark, input_dir))


def approx_distinct_scorers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct scorers, per year and overall."""
    return sketches.estimate_distinct_scorers(conform(spark, input_dir))


def approx_stat_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of each match statistic per stage."""
    return sketches.estimate_stat_quantiles(conform(spark, input_dir))


def approx_frequent_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most frequent player ids in the event log, with estimated counts."""
    return sketches.estimate_frequent_players(
        InputFolder(spark, input_dir)["cur_events"]
    )


def predict_match_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict outcome probabilities for the matches after the group stage."""
    return predictions.predict_match_outcomes(conform(spark, input_dir))


def estimate_missing_xg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate expected goals from team statistics, including where the source has no xG."""
    model = conform(spark, input_dir)
    return predictions.predict_expected_goals(
        model.raw, cutoff=model.settings.knockout_start
    )


def estimate_market_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a market value for every player, including those with no listed value."""
    return predictions.predict_market_values(conform(spark, input_dir))


def cluster_team_styles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the current teams into four playing styles."""
    return predictions.cluster_teams_by_style(conform(spark, input_dir))
