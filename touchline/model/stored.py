"""Read the persisted star schema and resolve its surrogate keys to names."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.model.inputs import filter_by_source
from touchline.model.interface import Model, select_public_columns
from touchline.model.matches import MATCH_COLUMNS, MATCH_KEY
from touchline.model.settings import ModelSettings
from touchline.model.star import TABLES, get_bucket_spec
from touchline.model.vocabulary import CURRENT, SIDES
from touchline.operators.filters import any_of
from touchline.operators.lookups import lookup_optional
from touchline.sources.store import Snapshot
from touchline.sources.warehouse import Warehouse

# Snapshot metadata key that stores a published model's settings.
SETTINGS_METADATA_KEY = "settings"


class StoredModel:
    """A :class:`~touchline.model.interface.Model` that reads only the persisted star schema."""

    subtotals = ()

    def __init__(
        self, tables: Mapping[str, DataFrame], settings: ModelSettings
    ) -> None:
        self._tables = tables
        self.settings = settings
        self.team_name_overrides = self._tables["team_name_overrides"]
        self.dim_confederation = self._tables["dim_confederation"]
        self.dim_tournament = self._tables["dim_tournament"]
        self.dim_team = select_public_columns("dim_team", self._tables["dim_team"])
        self.dim_venue = select_public_columns("dim_venue", self._tables["dim_venue"])
        self.dim_stage = select_public_columns("dim_stage", self._tables["dim_stage"])
        self.dim_referee = select_public_columns(
            "dim_referee", self._tables["dim_referee"]
        )

    @cached_property
    def dim_team_attributes(self) -> DataFrame:
        return select_public_columns(
            "dim_team_attributes", self._with_team("dim_team_attributes")
        )

    @cached_property
    def dim_venue_attributes(self) -> DataFrame:
        venues = self._tables["dim_venue_attributes"]
        resolved = self._follow(venues, "dim_venue", "stadium_name", "city")
        return select_public_columns("dim_venue_attributes", resolved)

    @cached_property
    def dim_player(self) -> DataFrame:
        return select_public_columns("dim_player", self._with_team("dim_player"))

    @cached_property
    def fact_matches(self) -> DataFrame:
        return select_public_columns("fact_matches", self._named_matches)

    @cached_property
    def fact_match_detail(self) -> DataFrame:
        matches = _filter_current_matches(
            self._named_matches.select("match_key", *MATCH_COLUMNS)
        )
        details = lookup_optional(
            self._tables["fact_match_detail"], matches, "match_key"
        )
        details = self._follow(details, "dim_referee", "raw_referee_id", "referee_name")
        details = details.withColumnRenamed("player_of_the_match_key", "player_key")
        return select_public_columns("fact_match_detail", self._with_player(details))

    @cached_property
    def fact_goals(self) -> DataFrame:
        return select_public_columns(
            "fact_goals", self._in_match("fact_goals", self._match_ids)
        )

    @cached_property
    def fact_bookings(self) -> DataFrame:
        return select_public_columns(
            "fact_bookings", self._in_match("fact_bookings", self._match_ids)
        )

    @cached_property
    def fact_events(self) -> DataFrame:
        events = self._in_match("fact_events", _filter_current_matches(self._match_ids))
        return select_public_columns("fact_events", self._with_player(events))

    @cached_property
    def fact_team_stats(self) -> DataFrame:
        stats = self._in_match(
            "fact_team_stats", _filter_current_matches(self._match_ids)
        )
        return select_public_columns("fact_team_stats", stats)

    @cached_property
    def fact_awards(self) -> DataFrame:
        return select_public_columns("fact_awards", self._with_team("fact_awards"))

    def of_current_match(self, match_id: int | None) -> StoredModel:
        matches = _filter_current_matches(self._tables["fact_matches"])
        match = matches.where(col("match_id") == match_id).select("match_key").first()
        key = lit(match.match_key if match else None).cast("bigint")
        tables = _filter_tables(self._tables, ["match_key"], key)
        for name, df in tables.items():
            for column, num_buckets in get_bucket_spec(df).items():
                tables[name] = df.where(col(column) == key % num_buckets)
        return StoredModel(tables, self.settings)

    def of_team(self, team_name: str) -> StoredModel:
        teams = self._tables["dim_team"]
        team = teams.where(col("team_name") == team_name).select("team_key").first()
        key = lit(team.team_key if team else None).cast("bigint")
        tables = _filter_tables(
            self._tables, ["team_key", "home_team_key", "away_team_key"], key
        )
        return StoredModel(tables | {"dim_team": teams}, self.settings)

    def per_team(self, aggregate: Callable[[Model], DataFrame]) -> DataFrame:
        by_key = aggregate(_TeamKeyModel(self._tables, self.settings))
        resolved = self._name_teams(
            by_key.withColumnRenamed("team_name", "team_key"), "team_key"
        )
        return resolved.select(*by_key.columns)

    @cached_property
    def _match_ids(self) -> DataFrame:
        return self._tables["fact_matches"].select(
            "match_key", *MATCH_KEY, "tournament_id"
        )

    @cached_property
    def _named_matches(self) -> DataFrame:
        matches = self._follow(self._tables["fact_matches"], "dim_stage", "stage_name")
        matches = self._follow(matches, "dim_venue", "stadium_name", "city")
        for side in SIDES:
            matches = self._name_teams(matches, f"{side}_team_key", f"{side}_team")
        return matches

    def _name_teams(
        self, df: DataFrame, key_col: str, name_col: str = "team_name"
    ) -> DataFrame:
        teams = self._tables["dim_team"].select("team_key", "team_name")
        return lookup_optional(df, teams.toDF(key_col, name_col), key_col)

    def _follow(self, df: DataFrame, parent_table: str, *columns: str) -> DataFrame:
        join_key = TABLES[parent_table].primary_key
        return lookup_optional(
            df, self._tables[parent_table].select(join_key, *columns), join_key
        )

    def _with_team(self, table_name: str) -> DataFrame:
        return self._name_teams(self._tables[table_name], "team_key")

    def _with_player(self, df: DataFrame) -> DataFrame:
        return self._follow(df, "dim_player", "raw_player_id", "player_name")

    def _in_match(self, table_name: str, matches: DataFrame) -> DataFrame:
        fact_df = self._with_team(table_name)
        missing_columns = (
            column for column in matches.columns if column not in fact_df.columns
        )
        return lookup_optional(
            fact_df, matches.select("match_key", *missing_columns), "match_key"
        )


class _TeamKeyModel(StoredModel):
    """A stored model that uses team keys in place of team names to avoid the dimension join."""

    def _name_teams(
        self, df: DataFrame, key_col: str, name_col: str = "team_name"
    ) -> DataFrame:
        return df.withColumn(name_col, col(key_col))


def get_complete_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the current model snapshot, requiring all tables. Later rebuilds don't affect it."""
    snapshot = warehouse.model.snapshot()
    snapshot.require(TABLES, "Rebuild the warehouse first.")
    return snapshot


def load_published_model(warehouse: Warehouse) -> StoredModel:
    """Load the warehouse's published model with the settings used to build it."""
    snapshot = get_complete_snapshot(warehouse)
    tables = {name: snapshot.store.scan(snapshot.tables[name]) for name in TABLES}
    return StoredModel(
        tables, ModelSettings.from_json(snapshot.notes[SETTINGS_METADATA_KEY])
    )


def _filter_tables(
    tables: Mapping[str, DataFrame], columns: list[str], value: Column
) -> dict:
    """Filter each table to rows where any of ``columns`` equals ``value``.

    Tables with none of the columns are returned unchanged.
    """
    filtered_tables = dict(tables)
    for name, df in tables.items():
        if conditions := [
            col(column) == value for column in columns if column in df.columns
        ]:
            filtered_tables[name] = df.where(any_of(conditions))
    return filtered_tables


def _filter_current_matches(matches: DataFrame) -> DataFrame:
    """Filter to matches from the current source and add an integer ``match_id``."""
    match_id = col("source_match_id").try_cast("bigint")
    return filter_by_source(matches, CURRENT).withColumn("match_id", match_id)
