"""Builders for match-level facts (goals, cards, events, statistics) and tournament awards.

Each builder conforms one source's rows to the shared schema and replaces the source ids with the
columns of the given crosswalks. Rows with an unknown match or team are dropped; an unknown player
yields a null. Rows are not deduplicated, since these sources have no key to identify duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.flags import classify, decode_flag, is_present, recode
from touchline.functions.text import full_name
from touchline.model import inputs
from touchline.model.inputs import RawTables
from touchline.model.settings import ModelSettings
from touchline.model.vocabulary import (
    CURRENT,
    GOAL_EVENT,
    HISTORY,
    MANUAL,
    MATCH_STATISTICS,
    RED,
    RED_CARD_EVENT,
    SECOND_YELLOW,
    SHOOTOUT_GOAL_EVENT,
    YELLOW,
    YELLOW_CARD_EVENT,
)
from touchline.operators.lookups import (
    Dimension,
    filter_matched,
    lookup_optional,
    lookup_required,
)
from touchline.operators.projections import project

CARD_FLAGS = ("yellow_card", "second_yellow_card", "red_card", "sending_off")
CARD_TYPE_BY_EVENT = {YELLOW_CARD_EVENT: YELLOW, RED_CARD_EVENT: RED}


def build_history_goals(
    raw: RawTables, match_ids: Dimension, team_names: Dimension
) -> DataFrame:
    """Build historical goals. ``penalty`` marks an in-play penalty; shootout kicks are absent."""
    flags = {name: decode_flag(col(name)) for name in ("own_goal", "penalty")}
    return _conform_history_rows(raw["hist_goals"], flags, match_ids, team_names)


def build_current_goals(
    raw: RawTables, match_ids: Dimension, team_ids: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Extract current goals from the event log. Here ``penalty`` marks a shootout kick.

    The log doesn't flag own goals. Scorer names come from the unfiltered player list, so a player
    whose own team is unknown is still credited.
    """
    event_type = col("event_type")
    goals = project(
        raw["cur_events"].where(event_type.isin(GOAL_EVENT, SHOOTOUT_GOAL_EVENT)),
        "match_id",
        "team_id",
        "player_id",
        match_minute=settings.read_minute(col("minute_text")),
        own_goal=lit(False),
        penalty=decode_flag(event_type, SHOOTOUT_GOAL_EVENT),
    )
    player_names = raw["cur_players"].select("player_id", "player_name")
    return lookup_optional(
        _conform_current_rows(goals, match_ids, team_ids), player_names, "player_id"
    )


def is_shootout_goal() -> Column:
    """Return whether a goal is a shootout kick, which is excluded from the score. Never null."""
    return (col("source_tag") == CURRENT) & col("penalty")


def card_type_from_flags() -> Column:
    """Derive a historical card's type from its flags, using the most severe if several are set."""
    yellow, second_yellow, red, sent_off = (
        decode_flag(col(name)) for name in CARD_FLAGS
    )
    return classify({RED: red | sent_off, SECOND_YELLOW: second_yellow, YELLOW: yellow})


def build_history_bookings(
    raw: RawTables, match_ids: Dimension, team_names: Dimension
) -> DataFrame:
    """Build historical bookings. Rows with no flag set are kept with a null card type."""
    extra_columns = {"card_type": card_type_from_flags()}
    return _conform_history_rows(
        raw["hist_bookings"], extra_columns, match_ids, team_names
    )


def build_current_bookings(conformed_events: DataFrame) -> DataFrame:
    """Extract bookings from conformed events. The log doesn't distinguish second yellows."""
    event_type = col("event_type")
    return conformed_events.where(event_type.isin(*CARD_TYPE_BY_EVENT)).withColumns(
        {
            "source_tag": lit(CURRENT),
            "card_type": recode(event_type, CARD_TYPE_BY_EVENT),
        }
    )


def build_events(
    event_log: DataFrame,
    match_ids: Dimension,
    team_ids: DataFrame,
    player_ids: Dimension,
    settings: ModelSettings,
) -> DataFrame:
    """Build the event fact, keeping all event types and parsing minutes to numbers."""
    team_events = build_team_events(event_log, match_ids, team_ids, settings)
    return lookup_optional(team_events, player_ids, "player_id").drop("player_id")


def build_team_events(
    event_log: DataFrame,
    match_ids: Dimension,
    team_ids: DataFrame,
    settings: ModelSettings,
) -> DataFrame:
    """Build events as in :func:`build_events`, but without the player lookup."""
    parsed_events = event_log.withColumn(
        "match_minute", settings.read_minute(col("minute_text"))
    )
    return _conform_current_rows(parsed_events.drop("minute_text"), match_ids, team_ids)


def build_team_stats(
    raw: RawTables, match_ids: Dimension, team_ids: DataFrame
) -> DataFrame:
    """Build per-match team statistics, keeping every report, including corrections."""
    stats = project(
        raw["cur_team_stats"],
        "match_id",
        "team_id",
        *MATCH_STATISTICS,
        was_player_of_the_match=is_present(col("player_of_the_match"), non_empty=True),
        data_source="data_source",
    )
    return _conform_current_rows(stats, match_ids, team_ids)


def build_history_awards(
    raw: RawTables, tournaments: DataFrame, team_names: Dimension
) -> DataFrame:
    """Build historical awards for the given tournaments, which excludes women's editions."""
    winners = project(
        inputs.AWARD_WINNERS.read(raw),
        "tournament_id",
        "award_name",
        source_tag=lit(HISTORY),
        player_name=_player_name(),
        listed_name="team_name",
    )
    matched_df = filter_matched(winners, tournaments, "tournament_id")
    return lookup_required(matched_df, team_names, "listed_name").drop("listed_name")


def build_manual_awards(
    raw: RawTables, team_names: Dimension, settings: ModelSettings
) -> DataFrame:
    """Build the current edition's awards, entered manually because no source provides them."""
    winners = project(
        inputs.get_manual_awards(raw, settings.current_edition),
        "tournament_id",
        "award_name",
        "player_name",
        source_tag=lit(MANUAL),
        listed_name="team_name",
    )
    return lookup_required(winners, team_names, "listed_name").drop("listed_name")


def _player_name() -> Column:
    return full_name(col("given_name"), col("family_name"))


def _conform_history_rows(
    df: DataFrame,
    extra_columns: dict[str, Column],
    match_ids: Dimension,
    team_names: Dimension,
) -> DataFrame:
    projected_df = project(
        df,
        "match_id",
        listed_name="team_name",
        player_name=_player_name(),
        match_minute="minute_regulation",
        **extra_columns,
    )
    matched_df = lookup_required(projected_df, match_ids, "match_id").drop("match_id")
    return lookup_required(matched_df, team_names, "listed_name").drop("listed_name")


def _conform_current_rows(
    df: DataFrame, match_ids: Dimension, team_ids: DataFrame
) -> DataFrame:
    matched_df = lookup_required(df, match_ids, "match_id")
    return lookup_required(matched_df, team_ids, "team_id").drop("team_id")
