"""Checks on the raw tables, which have no enforced key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.model import dimensions, inputs
from touchline.model.inputs import RawTables
from touchline.model.vocabulary import CURRENT, REFEREE_LIST, STAGE_LIST, VENUE_LIST
from touchline.operators import constraints
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.projections import project

PRIMARY_KEYS = {
    "hist_matches": ("match_id",),
    "cur_events": ("event_id",),
    "cur_team_stats": ("match_id", "team_id"),
    "team_lists": ("source_tag", "team_id"),
    "cur_lookups": ("list_name", "entry_id"),
}

# Tables to profile for missing values, mapped to the columns that the model requires.
REQUIRED_COLUMNS = {
    "team_lists": ["team_name"],
    "hist_matches": ["match_id"],
    "hist_goals": [],
    "hist_bookings": [],
    "cur_players": [],
    "cur_matches": ["match_id"],
    "cur_team_stats": [],
    "cur_events": [],
}

# Each table's foreign key columns, mapped to the parents they reference.
FOREIGN_KEYS = {
    "hist_matches": {"tournament_id": "editions"},
    "hist_goals": {"match_id": "past_matches"},
    "hist_bookings": {"match_id": "past_matches"},
    "cur_events": {"match_id": "matches", "team_id": "teams", "player_id": "players"},
    "cur_team_stats": {"match_id": "matches", "team_id": "teams"},
    "cur_players": {"team_id": "teams"},
    "cur_matches": {
        "home_team_id": "teams",
        "away_team_id": "teams",
        "player_of_the_match_id": "players",
        "stage_id": "stages",
        "venue_id": "venues",
        "referee_id": "referees",
    },
}


def find_invalid_keys(raw: RawTables) -> DataFrame:
    """Return primary keys that are duplicated or contain nulls, which could cause join fan-out."""
    violations = {
        name: constraints.find_primary_key_violations(raw[name], key).select(
            *_key_as_text(key), "row_count", "has_null"
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_tag(violations, "table_name")


def find_name_conflicts(raw: RawTables) -> DataFrame:
    """Return teams, venues and stages with conflicting entries within a source.

    The dimensions deduplicate these entries silently; this check reports the affected keys.
    """
    teams = dimensions.get_team_candidates(raw)
    venues = union_with_tag(dimensions.get_venue_candidates(raw), "source_tag")
    stages = union_with_tag(dimensions.get_stage_candidates(raw), "source_tag")
    candidates = {
        "dim_team": (
            teams.select("source_tag", "team_name", "team_id"),
            ("team_name",),
        ),
        "dim_venue": (venues, dimensions.VENUE_KEY),
        "dim_stage": (stages, ("stage_name",)),
    }
    conflicts = {
        name: constraints.find_unique_violations(
            df.distinct(), ["source_tag", *key]
        ).select("source_tag", *_key_as_text(key), col("row_count").alias("claims"))
        for name, (df, key) in candidates.items()
    }
    return union_with_tag(conflicts, "dimension_name")


def profile_missing_values(raw: RawTables) -> DataFrame:
    """Count nulls and empty strings per column. A required column fails if it contains a null."""
    profiles = {
        name: constraints.count_missing_values(raw[name]).withColumn(
            "is_required", col("column_name").isin(required_columns)
        )
        for name, required_columns in REQUIRED_COLUMNS.items()
    }
    passed = ~col("is_required") | (col("null_count") == 0)
    return union_with_tag(profiles, "table_name").withColumn("passed", passed)


def find_orphaned_foreign_keys(raw: RawTables) -> DataFrame:
    """Return foreign key values with no parent row, and the row count for each."""
    parent_sources = {
        "editions": (raw["hist_tournaments"], "tournament_id"),
        "past_matches": (raw["hist_matches"], "match_id"),
        "matches": (raw["cur_matches"], "match_id"),
        "teams": (inputs.filter_by_source(raw["team_lists"], CURRENT), "team_id"),
        "players": (raw["cur_players"], "player_id"),
        "stages": (inputs.get_reference_list(raw, STAGE_LIST), "entry_id"),
        "venues": (inputs.get_reference_list(raw, VENUE_LIST), "entry_id"),
        "referees": (inputs.get_reference_list(raw, REFEREE_LIST), "entry_id"),
    }
    # Deduplicate raw parent keys, since the join cannot split a skewed key on the parent side.
    parents = {
        name: (df.select(key).distinct(), key)
        for name, (df, key) in parent_sources.items()
    }
    return union_by_name(
        project(
            constraints.find_foreign_key_violations(
                raw[table], column, *parents[parent]
            ),
            child_table=lit(table),
            child_column=lit(column),
            missing_value=col(column).cast("string"),
            row_count="row_count",
        )
        for table, columns in FOREIGN_KEYS.items()
        for column, parent in columns.items()
    )


def _key_as_text(key: tuple[str, ...]) -> list[Column]:
    """Cast a one- or two-column key to the string columns ``key_1`` and ``key_2``."""
    second_col = col(key[1]) if len(key) > 1 else lit(None)
    return [
        col(key[0]).cast("string").alias("key_1"),
        second_col.cast("string").alias("key_2"),
    ]
