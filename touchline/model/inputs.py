"""Accessors for raw inputs that have no dedicated table: reference lists and CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.flags import decode_flag
from touchline.functions.text import matches_label
from touchline.model.settings import Edition
from touchline.model.vocabulary import CURRENT, HISTORY, MANUAL
from touchline.operators.projections import project, with_constants
from touchline.sources.csv_text import get_source_column_name, read_table

RawTables = Mapping[str, DataFrame]


def raw_table_name(source_tag: str, raw_table: str) -> str:
    """Return the landing table name for a source table."""
    return f"raw_{source_tag}_{raw_table}"


@dataclass(frozen=True)
class CsvInput:
    """A CSV source table and the columns the model reads from it, all as strings."""

    source_tag: str
    raw_table: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return raw_table_name(self.source_tag, self.raw_table)

    def read(self, raw: RawTables) -> DataFrame:
        """Read the landing table if it is in ``raw``, otherwise parse the CSV files directly."""
        if self.name not in raw:
            schema = ", ".join(f"{column} string" for column in self.columns)
            return read_table(
                raw["source_files"], self.source_tag, self.raw_table, schema
            )
        landed_df = raw[self.name]
        column_mapping = {
            get_source_column_name(field): field.name for field in landed_df.schema
        }
        null_string = lit(None).cast("string")
        return project(
            landed_df,
            **{name: column_mapping.get(name, null_string) for name in self.columns},
        )


CONFEDERATIONS = CsvInput(
    HISTORY,
    "confederations",
    ("confederation_id", "confederation_name", "confederation_code"),
)
AWARD_WINNERS = CsvInput(
    HISTORY,
    "award_winners",
    ("tournament_id", "award_name", "given_name", "family_name", "team_name"),
)
MANUAL_AWARDS = CsvInput(MANUAL, "awards", ("award_name", "player_name", "team_name"))
CSV_INPUTS = (CONFEDERATIONS, AWARD_WINNERS, MANUAL_AWARDS)


def manual_awards_table_name(edition: Edition) -> str:
    """Return the landing table name for an edition's manually entered awards."""
    return raw_table_name(MANUAL, f"{edition.edition_year}_awards")


def get_manual_awards(raw: RawTables, edition: Edition) -> DataFrame:
    """Return manual awards with their tournament id, preferring the landing table if present."""
    if manual_awards_table_name(edition) in raw:
        return raw[manual_awards_table_name(edition)]
    return with_constants(
        MANUAL_AWARDS.read(raw), {"tournament_id": edition.tournament_id}
    )


def filter_by_source(df: DataFrame, source_tag: str) -> DataFrame:
    """Return the rows with the given source tag."""
    return df.where(col("source_tag") == source_tag)


def is_mens_edition() -> Column:
    """Return whether a row belongs to a men's edition.

    The historical source mixes men's and women's editions, distinguished only by tournament name.
    """
    return matches_label(col("tournament_name"), include="men", exclude="women")


def get_mens_matches(raw: RawTables) -> DataFrame:
    """Return historical men's matches, deduplicated on ``match_id``."""
    return raw["hist_matches"].where(is_mens_edition()).dropDuplicates(["match_id"])


def get_team_entries(raw: RawTables) -> DataFrame:
    """Return both sources' men's teams with a non-null ``listed_name``, including duplicates."""
    source = col("source_tag")
    is_mens = (source == CURRENT) | (
        (source == HISTORY) & decode_flag(col("mens_team"))
    )
    entries = raw["team_lists"].where(is_mens & col("team_name").isNotNull())
    return entries.withColumnRenamed("team_name", "listed_name")


def get_history_team_entries(raw: RawTables) -> DataFrame:
    """Return :func:`get_team_entries` filtered to the historical source."""
    return filter_by_source(get_team_entries(raw), HISTORY)


def get_current_team_entries(raw: RawTables) -> DataFrame:
    """Return :func:`get_team_entries` filtered to the current source."""
    return filter_by_source(get_team_entries(raw), CURRENT)


def get_reference_list(raw: RawTables, list_name: str) -> DataFrame:
    """Return the current source's venues, referees or stages, including duplicates."""
    return raw["cur_lookups"].where(col("list_name") == list_name)
