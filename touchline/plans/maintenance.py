"""Incremental jobs that append to or update stored tables without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.model.conformed import conform
from touchline.model.inputs import RawTables
from touchline.model.matches import MATCH_KEY
from touchline.model.vocabulary import HISTORY
from touchline.operators.aggregates import count_by
from touchline.operators.keys import with_entity_key
from touchline.operators.lookups import (
    filter_unmatched,
    lookup_required,
    resolve_aliases,
)
from touchline.operators.merges import union_with_tag
from touchline.operators.ordering import ascending, number_rows
from touchline.operators.projections import project
from touchline.sources.csv_text import read_table
from touchline.sources.literals import create_literal_df
from touchline.sources.raw import InputFolder
from touchline.sources.store import TableAppend, TableStore
from touchline.sources.warehouse import Warehouse

MATCH_FACT = "fact_matches"
APPLIED_ALIASES = "applied_aliases"
ALIAS_CHANGES = "alias_changes"
SUBSTITUTIONS = "substitutions"

# All raw columns that hold a denormalized team name.
TEAM_NAME_COLUMNS = {
    "hist_tournaments": ["winner"],
    "hist_matches": ["home_team_name", "away_team_name"],
    "hist_goals": ["team_name"],
    "hist_bookings": ["team_name"],
}

SUBSTITUTIONS_SCHEMA = """
    key_id bigint, match_id string, match_date date, team_name string, given_name string,
    family_name string, minute_regulation bigint, coming_on bigint, shirt_number bigint"""

GOAL_ORDER = (
    "match_id",
    "minute_regulation",
    "team_name",
    "family_name",
    "given_name",
    "own_goal",
    "penalty",
)


def merge_new_matches(
    delivery: DataFrame, delivery_number: int, store: TableStore
) -> DataFrame:
    """Insert a delivery's new matches into the stored fact table and return the full table.

    Existing rows are never updated, and new keys are greater than all existing keys. New rows are
    committed atomically, so the merge is idempotent across reruns and restarts.
    """
    snapshot = store.snapshot()
    new_matches = delivery.dropDuplicates(list(MATCH_KEY))
    max_key = 0
    if MATCH_FACT in snapshot.tables:
        existing_matches = snapshot.read(MATCH_FACT)
        new_matches = filter_unmatched(new_matches, existing_matches, MATCH_KEY)
        max_key = existing_matches.agg(F.max("match_key")).first()[0] or 0
    inserts = with_entity_key(new_matches, "match_key", MATCH_KEY).withColumns(
        {
            "match_key": col("match_key") + max_key,
            "first_delivery": lit(delivery_number),
        }
    )
    files = store.stage_addition(
        MATCH_FACT, TableAppend(inserts), snapshot.tables.get(MATCH_FACT)
    )
    return snapshot.commit({MATCH_FACT: files}).read(MATCH_FACT)


def rename_teams(raw: RawTables, store: TableStore) -> DataFrame:
    """Apply aliases to the stored tables that contain team names and return the changes.

    Each table is copied from ``raw`` on the first run. Applied aliases are committed with the
    tables and skipped afterwards, so a rerun cannot resolve them transitively. If there are no new
    aliases, the previous run's changes are returned.
    """
    snapshot = store.snapshot()
    pending = applied = raw["team_aliases"].where("source_name != canonical_name")
    if APPLIED_ALIASES in snapshot.tables:
        pending = pending.subtract(snapshot.read(APPLIED_ALIASES))
        if pending.isEmpty():
            return snapshot.read(ALIAS_CHANGES)
        applied = snapshot.read(APPLIED_ALIASES).unionByName(pending)

    updated, old_names_by_table = {}, {}
    for name, columns in TEAM_NAME_COLUMNS.items():
        df = snapshot.read(name) if name in snapshot.tables else raw[name]
        old_names_by_table[name] = df.unpivot([], columns, "column_name", "old_name")
        for column in columns:
            df = resolve_aliases(df, column, pending)
        updated[name] = df

    old_names = union_with_tag(old_names_by_table, "table_name")
    renames = project(pending, old_name="source_name", new_name="canonical_name")
    changes = lookup_required(
        count_by(old_names, old_names.columns, "rows_changed"), renames, "old_name"
    )
    changes = changes.select(*old_names.columns, "new_name", "rows_changed")
    staged = store.stage_all(
        {**updated, APPLIED_ALIASES: applied, ALIAS_CHANGES: changes}
    )
    return snapshot.commit(staged).read(ALIAS_CHANGES)


def apply_alias_changes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update all stored team names and return the number of rows changed per name."""
    return rename_teams(
        InputFolder(spark, input_dir), Warehouse(spark, warehouse_dir).maintained
    )


def merge_delivered_matches(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    delivery_number: int = 1,
) -> DataFrame:
    """Merge the matches from an input folder into the stored match fact table."""
    store = Warehouse(spark, warehouse_dir).maintained
    return merge_new_matches(
        conform(spark, input_dir).fact_matches, delivery_number, store
    )


def append_substitutions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the delivered substitution files to their typed table, and return that table."""
    files = InputFolder(spark, input_dir)["source_files"]
    substitutions = read_table(files, HISTORY, SUBSTITUTIONS, SUBSTITUTIONS_SCHEMA)
    store = Warehouse(spark, warehouse_dir).maintained
    return store.append(SUBSTITUTIONS, substitutions).read(SUBSTITUTIONS)


def assign_dense_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to historical goals, starting at 1."""
    goals = InputFolder(spark, input_dir)["hist_goals"]
    return number_rows(goals, "goal_key", ascending(*GOAL_ORDER), has_copies=True)


def list_unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the unreferenced table folders that a retention policy can remove.

    Run this only while no job is writing, since uncommitted tables are also unreferenced.
    """
    folders = Warehouse(spark, warehouse_dir).unused_folders()
    return create_literal_df(spark, zip(folders), "folder string")
