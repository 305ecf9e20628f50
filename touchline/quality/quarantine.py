"""Quarantine the raw rows that the model drops or cannot parse, so that they can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.functions.flags import classify
from touchline.functions.parsing import is_malformed, parse_date, parse_minute
from touchline.model.conformed import ConformedModel
from touchline.model.inputs import RawTables, is_mens_edition
from touchline.operators.aggregates import count_by, count_table_rows
from touchline.operators.lookups import left_join_dimension, lookup_optional
from touchline.operators.merges import union_by_name, union_with_tag
from touchline.operators.projections import project
from touchline.sources.store import TableStore

KEPT = "kept"

PARSED_COLUMNS = {
    "hist_tournaments": {"start_date": parse_date, "end_date": parse_date},
    "hist_matches": {"match_date": parse_date},
    "cur_matches": {"match_date": parse_date},
    "cur_players": {"date_of_birth": parse_date},
    "cur_events": {"minute_text": parse_minute},
}


class MalformedValueError(ValueError):
    """Raised in strict mode when a date or minute cannot be parsed."""


def tag_row_outcomes(model: ConformedModel) -> dict[str, DataFrame]:
    """Tag rows in the raw tables the model filters with their first drop reason, or ``kept``."""
    raw = model.raw
    history_matches = project(
        raw["hist_matches"], "match_id", _in_scope=is_mens_edition().eqNullSafe(True)
    )
    current_matches = project(raw["cur_matches"], "match_id", _in_scope=lit(True))
    team_ids = model.team_ids.select("team_id")
    lookups_by_table = {
        "hist_goals": (
            history_matches,
            project(model.history_names, team_name="listed_name"),
        ),
        "hist_bookings": (
            history_matches,
            project(model.aliased_names, team_name="listed_name"),
        ),
        "cur_events": (current_matches, team_ids),
        "cur_team_stats": (current_matches, team_ids),
        "cur_players": (None, team_ids),
    }
    return {
        name: _with_outcome(raw[name], *lookups)
        for name, lookups in lookups_by_table.items()
    }


def quarantine_dropped_rows(model: ConformedModel, quarantine: TableStore) -> DataFrame:
    """Write each table's dropped rows to ``dropped_<table>``, and count all rows by outcome."""
    tagged = tag_row_outcomes(model)
    snapshot = quarantine.replace(
        {
            f"dropped_{name}": df.where(col("outcome") != KEPT)
            for name, df in tagged.items()
        }
    )
    outcomes = {
        name: snapshot.read(f"dropped_{name}").select("outcome") for name in tagged
    }
    dropped_counts = count_by(
        union_with_tag(outcomes, "table_name"), ["table_name", "outcome"]
    )

    # Derive kept counts as input minus dropped to avoid running the lookups a second time.
    input_counts = count_table_rows({name: model.raw[name] for name in tagged})
    signed_counts = union_by_name(
        [input_counts, dropped_counts.withColumn("row_count", -col("row_count"))]
    )
    kept_counts = signed_counts.groupBy("table_name").agg(
        lit(KEPT).alias("outcome"), F.sum("row_count").alias("row_count")
    )
    return union_by_name([dropped_counts, kept_counts.where(col("row_count") > 0)])


def find_malformed_rows(raw: RawTables, table_name: str) -> DataFrame:
    """Return the source row for each malformed value, with ``column_name`` and ``raw_value``."""
    return union_by_name(
        project(
            raw[table_name].where(is_malformed(col(column), parser)),
            "*",
            column_name=lit(column),
            raw_value=column,
        )
        for column, parser in PARSED_COLUMNS[table_name].items()
    )


def quarantine_malformed_rows(
    raw: RawTables, quarantine: TableStore, strict: bool = False
) -> DataFrame:
    """Write each table's malformed rows to ``malformed_<table>``, and count them by value.

    With ``strict``, any malformed row raises :class:`MalformedValueError` after the write.
    """
    snapshot = quarantine.replace(
        {f"malformed_{name}": find_malformed_rows(raw, name) for name in PARSED_COLUMNS}
    )
    malformed_by_table = {
        name: snapshot.read(f"malformed_{name}").select("column_name", "raw_value")
        for name in PARSED_COLUMNS
    }
    malformed_df = union_with_tag(malformed_by_table, "table_name")
    if strict and (bad_row := malformed_df.first()):
        raise MalformedValueError(
            f"{bad_row.table_name}.{bad_row.column_name} holds {bad_row.raw_value!r}; "
            f"all such rows are in {quarantine.root.path}"
        )
    return count_by(malformed_df, malformed_df.columns)


def _with_outcome(
    df: DataFrame, matches: DataFrame | None, teams: DataFrame
) -> DataFrame:
    joined, reasons = df, {}
    if matches is not None:
        joined = lookup_optional(joined, matches, "match_id")
        reasons = {
            "no_match": col("_in_scope").isNull(),
            "out_of_scope": ~col("_in_scope"),
        }
    joined = left_join_dimension(
        joined, teams.withColumn("_known_team", lit(True)), teams.columns
    )
    outcome = classify(
        {**reasons, "no_team": col("_known_team").isNull()}, default=KEPT
    )
    return project(joined, *df.columns, outcome=outcome)
