"""Input tables and their declared schemas.

The two sources have no IDs in common. The historical source (``hist_``) covers past editions and
identifies teams by name. The current source (``cur_``) covers one edition in detail and uses
integer IDs. Dates are strings, and flags are integers expected to be 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import Location

SCHEMAS = {
    "source_files": "file_path string, source_tag string, raw_table string, csv_text string",
    "team_aliases": "source_name string, canonical_name string",
    "team_lists": """
        team_id bigint, source_tag string, team_name string, confederation_name string,
        mens_team bigint, team_code string, group_letter string, ranking_pre_tournament bigint,
        elo_rating bigint, manager_name string""",
    "hist_tournaments": """
        tournament_id string, tournament_name string, edition_year bigint, start_date string,
        end_date string, host_country string, winner string, count_teams bigint""",
    "hist_matches": """
        match_id string, tournament_id string, tournament_name string, match_date string,
        stage_name string, knockout_stage bigint, stadium_name string, city_name string,
        country_name string, home_team_name string, away_team_name string,
        home_team_score bigint, away_team_score bigint, extra_time bigint,
        penalty_shootout bigint""",
    "hist_goals": """
        match_id string, team_name string, given_name string, family_name string,
        minute_regulation bigint, own_goal bigint, penalty bigint""",
    "hist_bookings": """
        match_id string, team_name string, given_name string, family_name string,
        minute_regulation bigint, yellow_card bigint, second_yellow_card bigint,
        red_card bigint, sending_off bigint""",
    "cur_lookups": """
        entry_id bigint, list_name string, entry_name string, city string, country string,
        capacity bigint, latitude double, longitude double, elevation_meters bigint,
        avg_cards_per_game double, is_knockout boolean""",
    "cur_players": """
        player_id bigint, team_id bigint, player_name string, player_position string,
        club_team string, market_value_eur bigint, caps bigint, date_of_birth string,
        height_cm bigint, goals bigint""",
    "cur_matches": """
        match_id bigint, match_date string, stage_id bigint, venue_id bigint,
        home_team_id bigint, away_team_id bigint, home_score bigint, away_score bigint,
        home_penalty_score bigint, away_penalty_score bigint, home_xg double, away_xg double,
        status string, result_type string, referee_id bigint, player_of_the_match_id bigint""",
    "cur_team_stats": """
        match_id bigint, team_id bigint, possession_pct double, total_shots bigint,
        shots_on_target bigint, corners bigint, fouls bigint, offsides bigint, saves bigint,
        player_of_the_match string, data_source string, last_updated timestamp_ntz""",
    "cur_events": """
        event_id bigint, match_id bigint, minute_text string, event_type string,
        team_id bigint, player_id bigint, occurred_at timestamp_ntz""",
}

# Key columns and other required columns, by table.
NON_NULLABLE_COLUMNS = {
    "team_aliases": ("source_name", "canonical_name"),
    "team_lists": ("team_id",),
    "hist_tournaments": ("tournament_id",),
    "hist_matches": ("match_id",),
    "cur_lookups": ("entry_id",),
    "cur_players": ("player_id",),
    "cur_matches": ("match_id",),
    "cur_events": ("event_id",),
}


class InputFolder(Mapping[str, DataFrame]):
    """The input tables in a directory, each a Parquet file or directory named ``<table>.parquet``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, str(path))
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(self._location(name).path)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new input table, failing if it already exists."""
        df.write.parquet(self._location(name).path)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a Parquet file stream."""
        location = self._location(name)
        if location.is_file():
            # The file stream source requires a directory or glob, so match a single file by glob.
            location = self._root / f"{{{name}.parquet}}"
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(location.path)
        )

    def fingerprints(self) -> dict[str, str]:
        """Return a hash for each table that changes when its files change."""
        return {name: self._location(name).fingerprint() for name in self}

    def _location(self, name: str) -> Location:
        return self._root / f"{name}.parquet"
