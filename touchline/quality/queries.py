"""Entry points that run each data-quality check on an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.model.conformed import conform
from touchline.quality import model_checks, quarantine, raw_checks
from touchline.sources.raw import InputFolder
from touchline.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate and null primary keys in the raw tables."""
    return raw_checks.find_invalid_keys(InputFolder(spark, input_dir))


def check_unique_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return teams, venues and stages with conflicting entries within a source."""
    return raw_checks.find_name_conflicts(InputFolder(spark, input_dir))


def check_required_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in every column of the main raw tables."""
    return raw_checks.profile_missing_values(InputFolder(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the raw tables."""
    return raw_checks.find_orphaned_foreign_keys(InputFolder(spark, input_dir))


def check_unresolved_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return match sides whose team is missing or unknown."""
    return model_checks.find_unresolved_sides(conform(spark, input_dir))


def check_expected_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return squads without exactly 26 players and matches without exactly two stats reports."""
    return model_checks.find_unexpected_counts(conform(spark, input_dir))


def check_edition_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return editions where the number of teams in matches differs from the declared count."""
    return model_checks.find_edition_size_mismatches(conform(spark, input_dir))


def check_canonical_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return retired names still in the model and canonical names missing from it."""
    return model_checks.find_canonical_name_violations(conform(spark, input_dir))


def reconcile_goals_with_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return matches whose goal row count differs from the scoreline."""
    return model_checks.find_goal_discrepancies(conform(spark, input_dir))


def audit_dropped_rows(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that the model keeps or drops, and quarantine the dropped rows."""
    store = Warehouse(spark, warehouse_dir).quarantine
    return quarantine.quarantine_dropped_rows(conform(spark, input_dir), store)


def quarantine_malformed_values(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rows with a malformed date or minute. With ``strict``, raise if any are found."""
    store = Warehouse(spark, warehouse_dir).quarantine
    return quarantine.quarantine_malformed_rows(
        InputFolder(spark, input_dir), store, strict
    )
