"""Writers for the star schema's three layers, built from raw and previously stored tables.

The builders are shared with the conformed model. Here their crosswalks come from stored tables
and include surrogate keys, so a single lookup both filters a fact and assigns its foreign key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.model import crosswalks, dimensions, facts, matches, star
from touchline.model.draft import Draft
from touchline.model.inputs import RawTables, filter_by_source
from touchline.model.settings import ModelSettings
from touchline.model.vocabulary import CURRENT, HISTORY, SIDES
from touchline.operators.keys import MAX_SIBLINGS, likely_entity_key
from touchline.operators.lookups import (
    KeyMap,
    left_join_dimension,
    lookup_required,
    lookup_roles,
    prepare_key_maps,
    rename_dimension_columns,
)
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.projections import project, with_constants
from touchline.sources.scratch import materialize


def write_core(draft: Draft, raw: RawTables, settings: ModelSettings) -> None:
    """Write the shared dimensions and the match and goal facts for both sources."""
    aliases = raw["team_aliases"]
    draft.write("team_name_overrides", aliases)
    draft.write("dim_team", dimensions.build_teams(raw, settings))
    draft.write("dim_venue", dimensions.build_venues(raw))
    draft.write("dim_stage", dimensions.build_stages(raw))
    draft.write("dim_tournament", dimensions.build_tournaments(raw, settings))
    draft.write("dim_confederation", dimensions.build_confederations(raw))

    team_names = _team_names(
        crosswalks.history_names(_read_team_keys(draft), aliases, settings)
    )
    team_ids = _materialize_team_ids(draft, raw)
    history_matches = matches.history_matches(
        raw, draft.read("dim_tournament"), settings
    )
    current_matches = matches.current_matches(raw, settings)
    listed_names = project(
        matches.explode_sides(history_matches),
        listed_name=matches.team_column("listed_name"),
    )
    (match_team_names,) = prepare_key_maps(listed_names, team_names)
    all_matches = union_by_name(
        [
            lookup_roles(
                history_matches.drop("match_id"), match_team_names, "listed_name", SIDES
            ),
            lookup_roles(current_matches.drop("match_id"), team_ids, "team_id", SIDES),
        ]
    )
    all_matches = left_join_dimension(
        all_matches, draft.read("dim_stage"), "stage_name"
    )
    draft.write(
        "fact_matches",
        left_join_dimension(all_matches, draft.read("dim_venue"), dimensions.VENUE_KEY),
    )

    history_goals = facts.build_history_goals(
        raw, *_prepare_history_key_maps(draft, raw["hist_goals"], team_names)
    )
    current_goals = facts.build_current_goals(
        raw, _match_ids(draft, CURRENT), team_ids, settings
    )
    draft.write(
        "fact_goals",
        union_with_tag({HISTORY: history_goals, CURRENT: current_goals}, "source_tag"),
    )


def write_deep_dive(draft: Draft, raw: RawTables, settings: ModelSettings) -> None:
    """Write the current-source-only data: attributes, referees, players, statistics and events."""
    team_ids = _materialize_team_ids(draft, raw)
    draft.write("dim_player", dimensions.build_players(raw, team_ids, settings))
    draft.write("dim_referee", dimensions.build_referees(raw))
    draft.write("dim_team_attributes", dimensions.build_team_attributes(raw, team_ids))
    venues = dimensions.build_venue_attributes(raw)
    keyed_venues = lookup_required(
        venues, draft.read("dim_venue"), dimensions.VENUE_KEY
    )
    draft.write("dim_venue_attributes", keyed_venues)

    match_ids, player_ids = _prepare_deep_dive_key_maps(draft, raw)
    draft.write("fact_team_stats", facts.build_team_stats(raw, match_ids, team_ids))
    events = facts.build_events(
        raw["cur_events"], match_ids, team_ids, player_ids, settings
    )
    draft.write("fact_events", events)

    referee_ids = project(
        draft.read("dim_referee"), "referee_key", referee_id="raw_referee_id"
    )
    player_of_match_ids = rename_dimension_columns(
        player_ids, {"player_key": "player_of_the_match_key"}
    )
    keyed_matches = lookup_required(raw["cur_matches"], match_ids, "match_id")
    draft.write(
        "fact_match_detail",
        matches.with_referee_and_player_of_match(
            keyed_matches, referee_ids, player_of_match_ids
        ),
    )


def write_awards_and_bookings(
    draft: Draft, raw: RawTables, settings: ModelSettings
) -> None:
    """Write awards and bookings for all sources. Current bookings come from the stored events."""
    teams = _read_team_keys(draft)
    team_names = _team_names(
        crosswalks.aliased_names(teams, draft.read("team_name_overrides"))
    )

    player_names = draft.read("dim_player").select("player_key", "player_name")
    booking_key_maps = _prepare_history_key_maps(
        draft, raw["hist_bookings"], team_names
    )
    history_bookings = facts.build_history_bookings(raw, *booking_key_maps)
    history_bookings = with_constants(history_bookings, {"source_tag": HISTORY})
    booking_events = facts.build_current_bookings(draft.read("fact_events"))
    current_bookings = left_join_dimension(booking_events, player_names, "player_key")
    draft.write("fact_bookings", union_by_name([history_bookings, current_bookings]))

    history_awards = facts.build_history_awards(
        raw, draft.read("dim_tournament"), team_names
    )
    manual_awards = facts.build_manual_awards(
        raw, crosswalks.build_identity_name_map(teams), settings
    )
    draft.write("fact_awards", union_by_name([history_awards, manual_awards]))


WRITERS: dict[int, Callable[[Draft, RawTables, ModelSettings], None]] = {
    star.CORE: write_core,
    star.DEEP_DIVE: write_deep_dive,
    star.AWARDS_AND_BOOKINGS: write_awards_and_bookings,
}


def _read_team_keys(draft: Draft) -> DataFrame:
    return draft.read("dim_team").select("team_name", "team_key")


def _team_names(crosswalk: DataFrame) -> KeyMap:
    return KeyMap(
        materialize(crosswalk.select("listed_name", "team_key")), likely_entity_key
    )


def _materialize_team_ids(draft: Draft, raw: RawTables) -> DataFrame:
    """Materialize the team id lookup so broadcast planning uses its size, not its inputs' size."""
    lookup = crosswalks.team_lookup(
        raw, draft.read("team_name_overrides"), _read_team_keys(draft)
    )
    return materialize(project(lookup, "team_key", team_id="raw_team_id"))


def _prepare_history_key_maps(
    draft: Draft, df: DataFrame, team_names: KeyMap
) -> list[KeyMap]:
    """Prepare match and team key maps in one pass over the historical goals or bookings."""
    join_keys = project(df, "match_id", listed_name="team_name")
    return prepare_key_maps(join_keys, _match_ids(draft, HISTORY), team_names)


def _prepare_deep_dive_key_maps(draft: Draft, raw: RawTables) -> list[KeyMap]:
    """Prepare match and player key maps for the deep-dive layer in one pass over its inputs."""
    join_keys = union_by_name(
        [
            raw["cur_events"].select("match_id", "player_id"),
            raw["cur_team_stats"].select("match_id"),
            project(raw["cur_matches"], "match_id", player_id="player_of_the_match_id"),
        ]
    )
    players = project(draft.read("dim_player"), "player_key", player_id="raw_player_id")
    return prepare_key_maps(
        join_keys, _match_ids(draft, CURRENT), KeyMap(players, likely_entity_key)
    )


def _match_ids(draft: Draft, source_tag: str) -> KeyMap:
    """Map one source's match ids to surrogate keys. Ids may overlap between sources."""
    id_type = "bigint" if source_tag == CURRENT else "string"
    entries = project(
        filter_by_source(draft.read("fact_matches"), source_tag),
        "match_key",
        match_id=col("source_match_id").try_cast(id_type),
    )

    def likely_match_key(match_id: Column) -> Column:
        return likely_entity_key(lit(source_tag), match_id.cast("string"))

    return KeyMap(entries, likely_match_key, most_rows=MAX_SIBLINGS)
