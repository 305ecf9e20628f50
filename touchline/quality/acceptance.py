"""Acceptance checks that reconcile a built model's row counts against the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.model import inputs
from touchline.model.inputs import RawTables, filter_by_source
from touchline.model.interface import Model
from touchline.model.vocabulary import CURRENT, HISTORY, MANUAL, VENUE_LIST
from touchline.operators.aggregates import count_by, drill_across
from touchline.operators.filters import any_null
from touchline.operators.lookups import filter_matched
from touchline.operators.merges import union_with_tag
from touchline.operators.projections import project
from touchline.quality.model_checks import REPORTS_PER_MATCH, get_retired_names
from touchline.sources.literals import create_literal_df

MANUAL_AWARD_COUNT = 6


def run_acceptance_checks(model: Model, raw: RawTables) -> DataFrame:
    """Return the ``observed`` and ``expected`` count per check. Failed checks do not raise."""
    counts = [_get_observed_counts(model), *_get_expected_counts(model, raw)]
    checks = drill_across(counts, "check_name")
    return checks.withColumn("passed", col("observed") == col("expected"))


def _get_observed_counts(model: Model) -> DataFrame:
    retired_names = get_retired_names(model)
    winners = project(model.dim_tournament, team_name="winner")
    rows_by_check = {
        "history_matches": filter_by_source(model.fact_matches, HISTORY),
        "current_matches": filter_by_source(model.fact_matches, CURRENT),
        "unresolved_matches": model.fact_matches.where(
            any_null(["home_team", "away_team"])
        ),
        "retired_teams": filter_matched(model.dim_team, retired_names, "team_name"),
        "retired_winners": filter_matched(winners, retired_names, "team_name"),
        "team_attributes": model.dim_team_attributes,
        "venue_attributes": model.dim_venue_attributes,
        "players": model.dim_player,
        "match_details": model.fact_match_detail,
        "team_stats": model.fact_team_stats,
        "manual_awards": filter_by_source(model.fact_awards, MANUAL),
    }
    counts = {name: count_by(df, name="observed") for name, df in rows_by_check.items()}
    return union_with_tag(counts, "check_name")


def _get_expected_counts(model: Model, raw: RawTables) -> list[DataFrame]:
    def count_distinct(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count_distinct(column).alias("expected"))

    in_scope_matches = filter_matched(
        raw["hist_matches"], model.dim_tournament, "tournament_id"
    )
    match_count = count_by(raw["cur_matches"], name="expected")
    source_counts = {
        "history_matches": count_distinct(in_scope_matches, "match_id"),
        "current_matches": match_count,
        "team_attributes": count_distinct(
            filter_by_source(raw["team_lists"], CURRENT), "team_id"
        ),
        "venue_attributes": count_distinct(
            inputs.get_reference_list(raw, VENUE_LIST), "entry_id"
        ),
        "players": count_by(raw["cur_players"], name="expected"),
        "match_details": match_count,
        "team_stats": project(
            match_count, expected=col("expected") * REPORTS_PER_MATCH
        ),
    }
    fixed_counts = {
        "unresolved_matches": 0,
        "retired_teams": 0,
        "retired_winners": 0,
        "manual_awards": MANUAL_AWARD_COUNT,
    }
    return [
        union_with_tag(source_counts, "check_name"),
        create_literal_df(
            match_count.sparkSession,
            fixed_counts.items(),
            "check_name string, expected bigint",
        ),
    ]
