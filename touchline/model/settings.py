"""Model configuration that is not supplied by any data source."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, SparkSession

from touchline.functions.parsing import make_strict_parser, parse_date, parse_minute
from touchline.sources.filesystem import Location

SETTINGS_FILE = "settings.json"

_DATE_FIELDS = ("start_date", "end_date", "knockout_start")


@dataclass(frozen=True)
class Edition:
    """A tournament edition that is not yet in the historical tournament list."""

    tournament_id: str
    tournament_name: str
    edition_year: int
    start_date: date
    end_date: date
    host_country: str
    winner: str | None
    count_teams: int


DEFAULT_EDITION = Edition(
    tournament_id="WC-2026",
    tournament_name="2026 Grand Cup",
    edition_year=2026,
    start_date=date(2026, 6, 11),
    end_date=date(2026, 7, 19),
    host_country="Norvia / Selland / Torara",
    winner="FR Quelmora",
    count_teams=48,
)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for building the model.

    Attributes:
        current_edition: The edition that the current source describes.
        knockout_start: The first day after its group stage. Predictions train on earlier dates.
        merge_former_names: Whether to apply team aliases to historical teams, matches and goals.
            If false, a former name remains a separate team, but its titles, awards and cards are
            still attributed to the canonical team.
        strict: Whether a malformed date or minute fails the build instead of becoming null.
    """

    current_edition: Edition = DEFAULT_EDITION
    knockout_start: date = date(2026, 6, 28)
    merge_former_names: bool = True
    strict: bool = False

    @classmethod
    def from_json(cls, text: str) -> ModelSettings:
        """Parse settings from a JSON object. Attributes are optional; dates use ``yyyy-MM-dd``."""
        fields = json.loads(text, object_hook=_parse_date_fields)
        if "current_edition" in fields:
            fields["current_edition"] = Edition(**fields["current_edition"])
        return cls(**fields)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    def read_date(self, column: Column) -> Column:
        return (make_strict_parser(parse_date) if self.strict else parse_date)(column)

    def read_minute(self, column: Column) -> Column:
        return (make_strict_parser(parse_minute) if self.strict else parse_minute)(
            column
        )


def load_settings(spark: SparkSession, input_dir: str) -> ModelSettings:
    """Load ``settings.json`` from the input directory, or return the defaults if it is missing."""
    file = Location(spark, str(input_dir)) / SETTINGS_FILE
    return (
        ModelSettings.from_json(file.read_text()) if file.exists() else ModelSettings()
    )


def _parse_date_fields(fields: Mapping[str, Any]) -> dict[str, Any]:
    dates = {
        name: date.fromisoformat(fields[name])
        for name in _DATE_FIELDS
        if name in fields
    }
    return {**fields, **dates}
