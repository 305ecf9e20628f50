"""Standalone queries for each measure, with configurable grouping and filters.

Queries read the published model if a warehouse is given; otherwise they read the input directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.model.access import Folder, open_model
from touchline.model.interface import Model
from touchline.model.matches import MATCH_KEY
from touchline.operators.aggregates import drill_across
from touchline.operators.lookups import Keys, to_key_list
from touchline.reports.measures import Filters, evaluate


def total_matches_played(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count matches played. A match between two teams in the same group is counted once."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["matches_played"], by, filters
    )


def total_wins(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count matches won, excluding shootout wins."""
    return evaluate(open_model(spark, input_dir, warehouse_dir), ["wins"], by, filters)


def total_draws(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count drawn matches, including those decided by a shootout."""
    return evaluate(open_model(spark, input_dir, warehouse_dir), ["draws"], by, filters)


def total_losses(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count matches lost, excluding shootout losses."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["losses"], by, filters
    )


def title_wins(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count editions won."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["titles"], by, filters
    )


def total_goals_scored(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "team_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count goals, excluding own goals and including the current edition's shootout goals."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["goals_scored"], by, filters
    )


def in_play_penalty_goals(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "team_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count in-play penalty goals, which are flagged only in the historical source."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _evaluate_single_source_count(model, "in_play_penalty_goals", by, filters)


def shootout_goals(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "team_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count shootout goals, which are recorded only in the current source."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _evaluate_single_source_count(model, "shootout_goals", by, filters)


def shootout_matches(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "edition_year",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count matches that went to a shootout."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["shootout_matches"], by, filters
    )


def total_yellow_cards(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count first yellow cards."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["yellow_cards"], by, filters
    )


def total_second_yellow_cards(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count second yellow cards that are not also flagged as a sending-off."""
    model = open_model(spark, input_dir, warehouse_dir)
    return evaluate(model, ["second_yellow_cards"], by, filters)


def total_red_cards(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count red cards and other sendings-off."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["red_cards"], by, filters
    )


def total_cards(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "host_country",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count all cards, including those with a null type."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["total_cards"], by, filters
    )


def matches_played_current(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "team_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Count matches played in the current edition."""
    model = open_model(spark, input_dir, warehouse_dir)
    return _evaluate_single_source_count(model, "current_matches_played", by, filters)


def avg_possession(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return average possession across team statistics rows."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["avg_possession"], by, filters
    )


def avg_shots_per_match(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "confederation_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return average shots per match, counting only matches with team statistics."""
    model = open_model(spark, input_dir, warehouse_dir)
    return evaluate(model, ["avg_shots_per_match"], by, filters)


def avg_xg_per_match(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "stage_name",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return average combined home and away expected goals per match."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["avg_xg_per_match"], by, filters
    )


def total_xg(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "match_date",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Sum home and away expected goals."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["total_xg"], by, filters
    )


def total_actual_goals(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = "match_date",
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Sum home and away scores for current matches."""
    model = open_model(spark, input_dir, warehouse_dir)
    return evaluate(model, ["total_actual_goals"], by, filters)


def match_score(
    spark: SparkSession,
    input_dir: Folder = None,
    by: Keys = MATCH_KEY,
    filters: Filters | None = None,
    warehouse_dir: Folder = None,
) -> DataFrame:
    """Return the score as a string for groups with exactly one match, otherwise null."""
    return evaluate(
        open_model(spark, input_dir, warehouse_dir), ["match_score"], by, filters
    )


def _evaluate_single_source_count(
    model: Model, name: str, by: Keys, filters: Filters | None
) -> DataFrame:
    """Evaluate a single-source count, zero-filling missing teams in unfiltered per-team results."""
    counts = evaluate(model, [name], by, filters)
    if filters or to_key_list(by) != ["team_name"]:
        return counts
    return drill_across([counts, model.dim_team.select("team_name")], by).fillna(0)
