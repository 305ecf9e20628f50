"""Crosswalks that map source team ids and names to the model's team identifiers.

A crosswalk has one row per source id or name. Its other columns identify the team in the
target: the canonical name in ad-hoc queries and the surrogate key in the stored star schema. The
small lookup tables are pre-joined here, so a fact table needs one join even for multi-step mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from touchline.model import inputs
from touchline.model.inputs import RawTables
from touchline.model.settings import ModelSettings
from touchline.operators.lookups import lookup_required, resolve_aliases
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project

TEAM_LOOKUP_VIEW = "team_lookup"


def resolve_current_team_names(raw: RawTables, aliases: DataFrame) -> DataFrame:
    """Map each current ``team_id`` to its ``listed_name`` and canonical ``team_name``."""
    entries = inputs.get_current_team_entries(raw).select("team_id", "listed_name")
    return resolve_aliases(entries, "listed_name", aliases, "team_name").dropDuplicates(
        ["team_id"]
    )


def build_identity_name_map(teams: DataFrame) -> DataFrame:
    """Build a crosswalk without aliases, where ``listed_name`` equals ``team_name``."""
    return teams.withColumn("listed_name", col("team_name"))


def aliased_names(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each name or alias (``listed_name``) to its canonical team, dropping unmatched names."""
    name_variants = union_by_name([project(teams, source_name="team_name"), aliases])
    canonical_names = name_variants.groupBy(
        col("source_name").alias("listed_name")
    ).agg(coalesce(F.max("canonical_name"), "source_name").alias("team_name"))
    return lookup_required(canonical_names, teams, "team_name")


def history_names(
    teams: DataFrame, aliases: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Build the team name crosswalk for historical matches and goals."""
    return (
        aliased_names(teams, aliases)
        if settings.merge_former_names
        else build_identity_name_map(teams)
    )


def team_lookup(
    raw: RawTables, aliases: DataFrame, keyed_teams: DataFrame
) -> DataFrame:
    """Map each current team id to its source name, canonical name and surrogate key."""
    team_keys = keyed_teams.select("team_name", "team_key")
    resolved = lookup_required(
        resolve_current_team_names(raw, aliases), team_keys, "team_name"
    )
    return resolved.select(
        col("team_id").alias("raw_team_id"), "listed_name", "team_name", "team_key"
    )
