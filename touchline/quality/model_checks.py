"""Checks for failed lookups and count mismatches in the conformed model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from touchline.model.conformed import ConformedModel
from touchline.model.facts import is_shootout_goal
from touchline.model.interface import Model
from touchline.model.matches import (
    MATCH_KEY,
    explode_sides,
    team_column,
    build_match_sides,
)
from touchline.operators.aggregates import count_by
from touchline.operators.constraints import find_count_mismatches
from touchline.operators.lookups import extend, filter_matched, filter_unmatched
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.projections import project

SQUAD_SIZE = 26
REPORTS_PER_MATCH = 2


def find_unresolved_sides(model: ConformedModel) -> DataFrame:
    """Return match sides with no resolved team, including the raw value needed to fix them."""
    sources = (
        (model.history_matches, "listed_name"),
        (model.current_matches, "team_id"),
    )
    unresolved = union_by_name(
        project(
            explode_sides(matches).where(team_column("team").isNull()),
            *MATCH_KEY,
            "side",
            raw_team=team_column(raw_column).cast("string"),
        )
        for matches, raw_column in sources
    )
    reason = when(col("raw_team").isNull(), "missing").otherwise("unknown")
    return unresolved.withColumn("reason", reason)


def find_unexpected_counts(model: Model, squad_size: int = SQUAD_SIZE) -> DataFrame:
    """Return squads of the wrong size and matches without exactly one stats report per team."""

    def find_mismatches(
        parent_df: DataFrame, child_df: DataFrame, key: str, expected: int
    ) -> DataFrame:
        expected_df = project(parent_df, key, expected=lit(expected).cast("bigint"))
        subject = col(key).cast("string").alias("subject")
        return find_count_mismatches(expected_df, child_df, key).select(
            subject, "observed", "expected"
        )

    violations = {
        "squad_size": find_mismatches(
            model.dim_team_attributes, model.dim_player, "team_name", squad_size
        ),
        "stats_per_match": find_mismatches(
            model.fact_match_detail,
            model.fact_team_stats,
            "match_id",
            REPORTS_PER_MATCH,
        ),
    }
    return union_with_tag(violations, "check_name")


def find_edition_size_mismatches(model: Model) -> DataFrame:
    """Return editions where the number of known teams in matches differs from the declared count."""
    participants = (
        build_match_sides(model.fact_matches)
        .select("tournament_id", "team_name")
        .dropna()
        .distinct()
    )
    expected_df = project(model.dim_tournament, "tournament_id", expected="count_teams")
    return find_count_mismatches(expected_df, participants, "tournament_id")


def get_retired_names(model: Model) -> DataFrame:
    """Return each ``team_name`` that an alias maps to a different canonical name."""
    renames = model.team_name_overrides.where(
        col("source_name") != col("canonical_name")
    )
    return project(renames, team_name="source_name")


def find_canonical_name_violations(model: Model) -> DataFrame:
    """Return retired names still in use, and canonical names or winners not in ``dim_team``."""

    def count_occurrences(df: DataFrame, column: str) -> DataFrame:
        return count_by(project(df, team_name=column), "team_name", "occurrences")

    retired_names = get_retired_names(model)
    teams = count_occurrences(model.dim_team, "team_name")
    winners = count_occurrences(model.dim_tournament, "winner")
    canonical_names = count_occurrences(model.team_name_overrides, "canonical_name")
    violations = {
        "retired_team": filter_matched(teams, retired_names, "team_name"),
        "retired_winner": filter_matched(winners, retired_names, "team_name"),
        "missing_canonical": filter_unmatched(
            canonical_names, model.dim_team, "team_name"
        ),
        "unknown_winner": filter_unmatched(winners, model.dim_team, "team_name"),
    }
    return union_with_tag(violations, "problem")


def find_goal_discrepancies(model: Model) -> DataFrame:
    """Return matches whose goal row count, excluding shootout kicks, differs from the scoreline."""
    goal_counts = count_by(
        model.fact_goals.where(~is_shootout_goal()), MATCH_KEY, "logged_goals"
    )
    scores = project(
        model.fact_matches,
        *MATCH_KEY,
        score_goals=col("home_score") + col("away_score"),
    )
    return (
        extend(scores, MATCH_KEY, goal_counts)
        .fillna(0, "logged_goals")
        .withColumn("difference", col("logged_goals") - col("score_goals"))
        .where(col("difference") != 0)
    )
