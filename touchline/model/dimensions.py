"""Build conformed dimensions with one row per entity, deduplicated across sources and aliases."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.functions.flags import decode_flag
from touchline.model import inputs
from touchline.model.inputs import RawTables
from touchline.model.settings import ModelSettings
from touchline.model.vocabulary import (
    CURRENT,
    HISTORY,
    MENS_COMPETITION,
    REFEREE_LIST,
    STAGE_LIST,
    VENUE_LIST,
)
from touchline.operators.constraints import find_primary_key_violations
from touchline.operators.filters import any_null
from touchline.operators.lookups import lookup_required, resolve_aliases
from touchline.operators.merges import first_per_key, merge_first_wins, union_by_name
from touchline.operators.projections import project, with_constants
from touchline.sources.literals import create_literal_df

log = logging.getLogger(__name__)

VENUE_KEY = ("stadium_name", "city")
TEAM_ATTRIBUTES = (
    "team_code",
    "group_letter",
    "ranking_pre_tournament",
    "elo_rating",
    "manager_name",
)
VENUE_ATTRIBUTES = ("capacity", "latitude", "longitude", "elevation_meters")

_EDITION_SCHEMA = """
    tournament_id string, tournament_name string, edition_year bigint, start_date date,
    end_date date, host_country string, winner string, count_teams bigint"""


def build_confederations(raw: RawTables) -> DataFrame:
    """Return one row per non-null confederation id, keeping the first by name and code."""
    records = inputs.CONFEDERATIONS.read(raw).where(col("confederation_id").isNotNull())
    return first_per_key(
        records, "confederation_id", ["confederation_name", "confederation_code"]
    )


def find_confederation_id_violations(raw: RawTables) -> DataFrame:
    """Return null or conflicting confederation ids with their distinct record counts."""
    records = inputs.CONFEDERATIONS.read(raw).distinct()
    return project(
        find_primary_key_violations(records, "confederation_id"),
        "confederation_id",
        problem=when(col("has_null"), "null_id").otherwise("conflicting_id"),
        distinct_records="row_count",
    )


def log_confederation_id_violations(raw: RawTables) -> None:
    """Log the number of confederation records with null or conflicting ids."""
    violations_by_type = find_confederation_id_violations(raw).groupBy("problem")
    summary = violations_by_type.agg(
        F.sum("distinct_records"), F.min("confederation_id")
    )
    for violation_type, record_count, example_id in summary.collect():
        log.warning(
            "Confederations: %d records with %s, such as %r",
            record_count,
            violation_type,
            example_id,
        )


def upsert_current_edition(editions: DataFrame, settings: ModelSettings) -> DataFrame:
    """Parse edition dates and upsert the current edition by ``tournament_id``."""
    current = settings.current_edition
    parsed_dates = {
        name: settings.read_date(col(name)) for name in ("start_date", "end_date")
    }
    past_editions = editions.where(
        col("tournament_id") != current.tournament_id
    ).withColumns(parsed_dates)
    return union_by_name(
        [
            past_editions,
            create_literal_df(
                editions.sparkSession, [astuple(current)], _EDITION_SCHEMA
            ),
        ]
    )


def build_tournaments(raw: RawTables, settings: ModelSettings) -> DataFrame:
    """Return the men's editions and the current edition, with canonical winner names."""
    mens_editions = raw["hist_tournaments"].where(inputs.is_mens_edition())
    resolved = resolve_aliases(
        upsert_current_edition(mens_editions, settings), "winner", raw["team_aliases"]
    )
    return with_constants(resolved, {"competition_type": MENS_COMPETITION})


def get_team_candidates(raw: RawTables, merge_former_names: bool = True) -> DataFrame:
    """Return team entries from both sources with their ``listed_name`` and resolved ``team_name``."""
    entries = inputs.get_team_entries(raw)
    candidates = resolve_aliases(
        entries, "listed_name", raw["team_aliases"], into="team_name"
    )
    if merge_former_names:
        return candidates
    historical_name = when(col("source_tag") == HISTORY, col("listed_name"))
    return candidates.withColumn(
        "team_name", historical_name.otherwise(col("team_name"))
    )


def build_teams(raw: RawTables, settings: ModelSettings) -> DataFrame:
    """Return one row per team, preferring the historical entry that uses the canonical name."""
    precedence = [
        col("source_tag") != HISTORY,
        col("listed_name") != col("team_name"),
        "listed_name",
        "confederation_name",
    ]
    candidates = (
        get_team_candidates(raw, settings.merge_former_names).select(
            "team_name", "source_tag", "listed_name", "confederation_name"
        )
        # Downstream joins would each add this filter; applying it here lets them reuse one shuffle.
        .where("team_name IS NOT NULL")
    )
    return first_per_key(candidates, "team_name", precedence).drop(
        "source_tag", "listed_name"
    )


def get_venue_candidates(raw: RawTables) -> dict[str, DataFrame]:
    """Return venues by source. The historical source has no venue list, so all its matches are used."""
    matches_with_venue = raw["hist_matches"].where(col("stadium_name").isNotNull())
    current_venues = inputs.get_reference_list(raw, VENUE_LIST)
    return {
        HISTORY: project(
            matches_with_venue, "stadium_name", city="city_name", country="country_name"
        ),
        CURRENT: project(
            current_venues, stadium_name="entry_name", city="city", country="country"
        ),
    }


def build_venues(raw: RawTables) -> DataFrame:
    """Return one row per stadium and city, preferring the historical source's country."""
    return merge_first_wins(
        [df.distinct() for df in get_venue_candidates(raw).values()], VENUE_KEY
    )


def get_stage_candidates(raw: RawTables) -> dict[str, DataFrame]:
    """Return stages by source. The historical source has no stage list, so all its matches are used."""
    is_knockout = decode_flag(col("knockout_stage"))
    current_stages = inputs.get_reference_list(raw, STAGE_LIST)
    return {
        HISTORY: project(raw["hist_matches"], "stage_name", is_knockout=is_knockout),
        CURRENT: project(
            current_stages, stage_name="entry_name", is_knockout="is_knockout"
        ),
    }


def build_stages(raw: RawTables) -> DataFrame:
    """Return one row per exact stage name, preferring the historical source's knockout flag."""
    return merge_first_wins(
        [df.distinct() for df in get_stage_candidates(raw).values()], "stage_name"
    )


def build_team_attributes(raw: RawTables, team_ids: DataFrame) -> DataFrame:
    """Return team attributes specific to the current source, keeping the lowest-id row per team."""
    entries = inputs.get_current_team_entries(raw).select("team_id", *TEAM_ATTRIBUTES)
    key_columns = [name for name in team_ids.columns if name != "team_id"]
    resolved = lookup_required(entries, team_ids, "team_id")
    return first_per_key(resolved, key_columns, ["team_id"]).drop("team_id")


def build_venue_attributes(raw: RawTables) -> DataFrame:
    """Return venue attributes specific to the current source, keeping the lowest-id row per venue."""
    current_venues = inputs.get_reference_list(raw, VENUE_LIST)
    entries = project(
        current_venues, "entry_id", "city", *VENUE_ATTRIBUTES, stadium_name="entry_name"
    )
    valid_entries = entries.where(~any_null(VENUE_KEY))
    return first_per_key(valid_entries, VENUE_KEY, ["entry_id"]).drop("entry_id")


def build_referees(raw: RawTables) -> DataFrame:
    """Return one row per referee id. Referees who share a name are not merged."""
    return project(
        inputs.get_reference_list(raw, REFEREE_LIST),
        raw_referee_id="entry_id",
        referee_name="entry_name",
        country="country",
        avg_cards_per_game="avg_cards_per_game",
    ).dropDuplicates(["raw_referee_id"])


def build_players(
    raw: RawTables, team_ids: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Build the player dimension, dropping players with no matching team."""
    players = project(
        raw["cur_players"],
        "team_id",
        "player_name",
        "player_position",
        "club_team",
        "market_value_eur",
        "caps",
        "height_cm",
        raw_player_id="player_id",
        date_of_birth=settings.read_date(col("date_of_birth")),
        career_goals="goals",
    )
    return lookup_required(players, team_ids, "team_id").drop("team_id")
