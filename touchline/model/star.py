"""The stored star schema: each table's fixed columns, surrogate key and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.operators.keys import (
    MAX_FOLDERS,
    with_child_key,
    with_entity_key,
    with_row_key,
)
from touchline.operators.lookups import filter_possibly_skewed
from touchline.operators.projections import cast_to_schema
from touchline.session import get_shuffle_partitions

# Bucket column prefix. The bucket count is appended so readers can infer it from the schema.
MATCH_BUCKET = "match_key_mod_"
_FILES_PER_BUCKET = 4


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and partitioning of a stored model table.

    Attributes:
        layer: The build layer that writes the table; each layer depends on the earlier ones.
        schema: The columns as a DDL string. The first is the primary key.
        unique: The natural key. Rows with a null in any key column are exempt from uniqueness.
        required: Non-nullable columns other than the primary key.
        parents: A mapping from each foreign key column to the table it references.
        partition_by: A frequently filtered column to partition the output by.
    """

    name: str
    layer: int
    schema: str
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def primary_key(self) -> str:
        return self.schema.split()[0]

    @property
    def key_type(self) -> str:
        return self.schema.split()[1].removesuffix(",")

    @property
    def in_match_buckets(self) -> bool:
        """Whether this is a child fact of a match, and therefore partitioned by match bucket."""
        return "match_key" in self.parents and self.primary_key != "match_key"

    def folder_columns(self, stored_df: DataFrame) -> list[str]:
        """Return the partition columns of a DataFrame produced by :meth:`to_stored`."""
        return [*filter(None, [self.partition_by]), *get_bucket_spec(stored_df)]

    def with_key(self, df: DataFrame) -> DataFrame:
        """Generate the primary key from a non-nullable natural key, or else from the whole row."""
        if self.unique and set(self.unique) <= set(self.required):
            return with_entity_key(df, self.primary_key, self.unique)
        return with_row_key(df, self.primary_key)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, adding a primary key and bucket column as needed.

        The bucket count scales with the session's shuffle partitions. A single-match lookup reads
        only one bucket. Its files are sorted by match key, which lets Parquet skip most of the
        data in each.
        """
        attributes = StructType.fromDDL(self.schema).names[1:]
        if self.in_match_buckets:
            target_buckets = max(
                1, get_shuffle_partitions(df.sparkSession) // _FILES_PER_BUCKET
            )
            num_buckets = min(MAX_FOLDERS, 1 << (target_buckets.bit_length() - 1))
            unkeyed_df = df.select(*attributes)
            skew_candidates = filter_possibly_skewed(df)
            keyed_df = with_child_key(
                unkeyed_df, self.primary_key, "match_key", num_buckets, skew_candidates
            )
            bucket_column = {
                f"{MATCH_BUCKET}{num_buckets}": col("match_key") % num_buckets
            }
            stored_df = cast_to_schema(keyed_df, self.schema).withColumns(bucket_column)
        elif self.primary_key in df.columns:
            stored_df = cast_to_schema(df, self.schema)
        else:
            stored_df = cast_to_schema(
                self.with_key(df.select(*attributes)), self.schema
            )
        if "match_key" not in self.parents:
            return stored_df
        return stored_df.sortWithinPartitions(
            *self.folder_columns(stored_df), "match_key"
        )


def get_bucket_spec(stored_df: DataFrame) -> dict[str, int]:
    """Map a stored table's bucket column, if it has one, to its bucket count."""
    bucket_columns = (
        name for name in stored_df.columns if name.startswith(MATCH_BUCKET)
    )
    return {name: int(name.removeprefix(MATCH_BUCKET)) for name in bucket_columns}


CORE, DEEP_DIVE, AWARDS_AND_BOOKINGS = LAYERS = (1, 2, 3)

_MATCH_TEAM_FOREIGN_KEYS = {"match_key": "fact_matches", "team_key": "dim_team"}

_TABLES = (
    TableSpec(
        "team_name_overrides",
        CORE,
        "source_name string, canonical_name string",
        required=("canonical_name",),
    ),
    TableSpec(
        "dim_confederation",
        CORE,
        "confederation_id string, confederation_name string, confederation_code string",
    ),
    TableSpec(
        "dim_tournament",
        CORE,
        """tournament_id string, tournament_name string, edition_year bigint, start_date date,
        end_date date, host_country string, winner string, count_teams bigint,
        competition_type string""",
    ),
    TableSpec(
        "dim_team",
        CORE,
        "team_key bigint, team_name string, confederation_name string",
        unique=("team_name",),
        required=("team_name",),
    ),
    TableSpec(
        "dim_venue",
        CORE,
        "venue_key bigint, stadium_name string, city string, country string",
        unique=("stadium_name", "city"),
    ),
    TableSpec(
        "dim_stage",
        CORE,
        "stage_key bigint, stage_name string, is_knockout boolean",
        unique=("stage_name",),
    ),
    TableSpec(
        "fact_matches",
        CORE,
        """match_key bigint, source_tag string, source_match_id string, tournament_id string,
        match_date date, stage_key bigint, venue_key bigint, home_team_key bigint,
        away_team_key bigint, home_score bigint, away_score bigint, extra_time boolean,
        penalty_shootout boolean""",
        unique=("source_tag", "source_match_id"),
        required=("source_tag", "source_match_id"),
        parents={
            "tournament_id": "dim_tournament",
            "stage_key": "dim_stage",
            "venue_key": "dim_venue",
            "home_team_key": "dim_team",
            "away_team_key": "dim_team",
        },
        partition_by="source_tag",
    ),
    TableSpec(
        "fact_goals",
        CORE,
        """goal_key bigint, source_tag string, match_key bigint, team_key bigint,
        player_name string, match_minute bigint, own_goal boolean, penalty boolean""",
        required=("source_tag",),
        parents=_MATCH_TEAM_FOREIGN_KEYS,
        partition_by="source_tag",
    ),
    TableSpec(
        "dim_team_attributes",
        DEEP_DIVE,
        """team_key bigint, team_code string, group_letter string, ranking_pre_tournament bigint,
        elo_rating bigint, manager_name string""",
        parents={"team_key": "dim_team"},
    ),
    TableSpec(
        "dim_venue_attributes",
        DEEP_DIVE,
        """venue_key bigint, capacity bigint, latitude double, longitude double,
        elevation_meters bigint""",
        parents={"venue_key": "dim_venue"},
    ),
    TableSpec(
        "dim_referee",
        DEEP_DIVE,
        """referee_key bigint, raw_referee_id bigint, referee_name string, country string,
        avg_cards_per_game double""",
        unique=("raw_referee_id",),
        required=("raw_referee_id",),
    ),
    TableSpec(
        "dim_player",
        DEEP_DIVE,
        """player_key bigint, raw_player_id bigint, team_key bigint, player_name string,
        player_position string, club_team string, market_value_eur bigint, caps bigint,
        date_of_birth date, height_cm bigint, career_goals bigint""",
        unique=("raw_player_id",),
        required=("raw_player_id",),
        parents={"team_key": "dim_team"},
    ),
    TableSpec(
        "fact_match_detail",
        DEEP_DIVE,
        """match_key bigint, home_xg double, away_xg double, home_penalty_score bigint,
        away_penalty_score bigint, status string, result_type string, referee_key bigint,
        player_of_the_match_key bigint""",
        parents={
            "match_key": "fact_matches",
            "referee_key": "dim_referee",
            "player_of_the_match_key": "dim_player",
        },
    ),
    TableSpec(
        "fact_team_stats",
        DEEP_DIVE,
        """stat_key bigint, match_key bigint, team_key bigint, possession_pct double,
        total_shots bigint, shots_on_target bigint, corners bigint, fouls bigint,
        offsides bigint, saves bigint, was_player_of_the_match boolean, data_source string""",
        parents=_MATCH_TEAM_FOREIGN_KEYS,
    ),
    TableSpec(
        "fact_events",
        DEEP_DIVE,
        """event_key bigint, match_key bigint, team_key bigint, player_key bigint,
        match_minute bigint, event_type string""",
        parents={**_MATCH_TEAM_FOREIGN_KEYS, "player_key": "dim_player"},
    ),
    TableSpec(
        "fact_awards",
        AWARDS_AND_BOOKINGS,
        """award_key bigint, source_tag string, tournament_id string, award_name string,
        player_name string, team_key bigint""",
        required=("source_tag",),
        parents={"tournament_id": "dim_tournament", "team_key": "dim_team"},
    ),
    TableSpec(
        "fact_bookings",
        AWARDS_AND_BOOKINGS,
        """booking_key bigint, source_tag string, match_key bigint, team_key bigint,
        player_name string, match_minute bigint, card_type string""",
        required=("source_tag",),
        parents=_MATCH_TEAM_FOREIGN_KEYS,
        partition_by="source_tag",
    ),
)

TABLES = {table.name: table for table in _TABLES}


def table_names(*layers: int) -> list[str]:
    """Return the names of the tables in the given layers."""
    return [table.name for table in _TABLES if table.layer in layers]
