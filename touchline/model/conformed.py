"""Derive the model on demand from raw tables, for ad-hoc queries without a warehouse build."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from touchline.model import crosswalks, dimensions, facts, matches
from touchline.model.inputs import RawTables
from touchline.model.interface import Model, select_public_columns
from touchline.model.settings import ModelSettings, load_settings
from touchline.model.vocabulary import SIDES
from touchline.operators.filters import any_of
from touchline.operators.lookups import lookup_roles
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.sources.raw import InputFolder


class ConformedModel:
    """A :class:`~touchline.model.interface.Model` backed by raw tables.

    Tables join on natural keys (names and source ids), so no surrogate keys are generated.
    """

    subtotals = ()

    def __init__(self, raw: RawTables, settings: ModelSettings) -> None:
        self.raw = raw
        self.settings = settings

    @cached_property
    def team_name_overrides(self) -> DataFrame:
        return self.raw["team_aliases"]

    @cached_property
    def dim_confederation(self) -> DataFrame:
        return dimensions.build_confederations(self.raw)

    @cached_property
    def dim_tournament(self) -> DataFrame:
        return dimensions.build_tournaments(self.raw, self.settings)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.build_teams(self.raw, self.settings)

    @cached_property
    def dim_venue(self) -> DataFrame:
        return dimensions.build_venues(self.raw)

    @cached_property
    def dim_stage(self) -> DataFrame:
        return dimensions.build_stages(self.raw)

    @cached_property
    def dim_team_attributes(self) -> DataFrame:
        return dimensions.build_team_attributes(self.raw, self.team_ids)

    @cached_property
    def dim_venue_attributes(self) -> DataFrame:
        return dimensions.build_venue_attributes(self.raw)

    @cached_property
    def dim_referee(self) -> DataFrame:
        return dimensions.build_referees(self.raw)

    @cached_property
    def dim_player(self) -> DataFrame:
        return select_public_columns(
            "dim_player",
            dimensions.build_players(self.raw, self.team_ids, self.settings),
        )

    @cached_property
    def fact_matches(self) -> DataFrame:
        return _union_sources(
            "fact_matches", self.history_matches, self.current_matches
        )

    @cached_property
    def fact_match_detail(self) -> DataFrame:
        referee_ids = project(
            self.dim_referee,
            "raw_referee_id",
            "referee_name",
            referee_id="raw_referee_id",
        )
        details = matches.with_referee_and_player_of_match(
            self.current_matches, referee_ids, self._player_ids
        )
        return select_public_columns("fact_match_detail", details)

    @cached_property
    def fact_goals(self) -> DataFrame:
        return _union_sources(
            "fact_goals",
            facts.build_history_goals(
                self.raw, self._history_match_ids, self.history_names
            ),
            facts.build_current_goals(
                self.raw, self._current_match_ids, self.team_ids, self.settings
            ),
        )

    @cached_property
    def fact_bookings(self) -> DataFrame:
        return _union_sources(
            "fact_bookings",
            facts.build_history_bookings(
                self.raw, self._history_match_ids, self.aliased_names
            ),
            facts.build_current_bookings(self.fact_events),
        )

    @cached_property
    def fact_events(self) -> DataFrame:
        lookups = self._current_match_ids, self.team_ids, self._player_ids
        events = facts.build_events(self.raw["cur_events"], *lookups, self.settings)
        return select_public_columns("fact_events", events)

    @cached_property
    def fact_team_stats(self) -> DataFrame:
        stats = facts.build_team_stats(self.raw, self._current_match_ids, self.team_ids)
        return select_public_columns("fact_team_stats", stats)

    @cached_property
    def fact_awards(self) -> DataFrame:
        identity_name_map = crosswalks.build_identity_name_map(self._team_names)
        return _union_sources(
            "fact_awards",
            facts.build_history_awards(
                self.raw, self.dim_tournament, self.aliased_names
            ),
            facts.build_manual_awards(self.raw, identity_name_map, self.settings),
        )

    @cached_property
    def history_matches(self) -> DataFrame:
        """Historical rows of ``fact_matches``, retaining the source team names."""
        resolved = lookup_roles(
            self._history_fixtures, self.history_names, "listed_name", SIDES
        )
        return resolved.withColumnsRenamed(matches.TEAM_ROLES)

    @cached_property
    def current_matches(self) -> DataFrame:
        """Current-source rows of ``fact_matches``, retaining all source columns."""
        fixtures = matches.current_matches(self.raw, self.settings)
        resolved = lookup_roles(fixtures, self.team_ids, "team_id", SIDES)
        return resolved.withColumnsRenamed(matches.TEAM_ROLES)

    @cached_property
    def history_names(self) -> DataFrame:
        """Crosswalk for the team names in historical matches and goals."""
        return crosswalks.history_names(
            self._team_names, self.team_name_overrides, self.settings
        )

    @cached_property
    def aliased_names(self) -> DataFrame:
        """Crosswalk for the team names in historical bookings and awards."""
        return crosswalks.aliased_names(self._team_names, self.team_name_overrides)

    @cached_property
    def team_ids(self) -> DataFrame:
        """Crosswalk for the current source's team ids."""
        return crosswalks.resolve_current_team_names(
            self.raw, self.team_name_overrides
        ).drop("listed_name")

    def of_current_match(self, match_id: int | None) -> ConformedModel:
        # Match ids are unique, so this broadcasts at most one row.
        match = broadcast(self.raw["cur_matches"].where(col("match_id") == match_id))
        return ConformedModel(ChainMap({"cur_matches": match}, self.raw), self.settings)

    def of_team(self, team_name: str) -> ConformedModel:
        def filter_matches(
            table_name: str, column_suffix: str, crosswalk: DataFrame, key_column: str
        ) -> DataFrame:
            key_rows = (
                crosswalk.where(col("team_name") == team_name)
                .select(key_column)
                .collect()
            )
            source_keys = [value for (value,) in key_rows]
            involves_team = any_of(
                col(f"{side}_{column_suffix}").isin(source_keys) for side in SIDES
            )
            return self.raw[table_name].where(involves_team)

        history_matches = filter_matches(
            "hist_matches", "team_name", self.history_names, "listed_name"
        )
        current_matches = filter_matches(
            "cur_matches", "team_id", self.team_ids, "team_id"
        )
        filtered_tables = ChainMap(
            {"hist_matches": history_matches, "cur_matches": current_matches}, self.raw
        )
        return ConformedModel(filtered_tables, self.settings)

    def per_team(self, aggregate: Callable[[Model], DataFrame]) -> DataFrame:
        return aggregate(self)

    @cached_property
    def _team_names(self) -> DataFrame:
        return self.dim_team.select("team_name")

    @cached_property
    def _player_ids(self) -> DataFrame:
        return project(
            self.dim_player, "raw_player_id", "player_name", player_id="raw_player_id"
        )

    @cached_property
    def _history_fixtures(self) -> DataFrame:
        return matches.history_matches(self.raw, self.dim_tournament, self.settings)

    @cached_property
    def _history_match_ids(self) -> DataFrame:
        return self._history_fixtures.select(
            "match_id", *matches.MATCH_KEY, "tournament_id"
        )

    @cached_property
    def _current_match_ids(self) -> DataFrame:
        id_columns = matches.current_match_id_columns(self.settings)
        return project(self.raw["cur_matches"], "match_id", **id_columns)


def conform(spark: SparkSession, input_dir: str, **overrides: Any) -> ConformedModel:
    """Create a model from the tables and settings in ``input_dir``, with optional setting overrides."""
    settings = replace(load_settings(spark, input_dir), **overrides)
    return ConformedModel(InputFolder(spark, input_dir), settings)


def _union_sources(table_name: str, *source_dfs: DataFrame) -> DataFrame:
    return union_by_name(select_public_columns(table_name, df) for df in source_dfs)
