"""Command-line interface with one subcommand per job or query, named after its function."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import queries as analytics_queries
from touchline.explore import links, listings, summaries, values
from touchline.model import queries as model_queries
from touchline.model.integrity import IntegrityError
from touchline.plans import (
    export,
    intake,
    landing,
    maintenance,
    rebuild,
    refresh,
    transforms,
)
from touchline.quality import queries as quality_queries
from touchline.quality.quarantine import MalformedValueError
from touchline.reports import measure_queries
from touchline.reports import queries as report_queries
from touchline.session import build_session
from touchline.sources.csv_paths import read_manifest
from touchline.sources.database import Database
from touchline.sources.store import MissingTableError
from touchline.streaming import feeds, files, tables
from touchline.streaming.runner import AVAILABLE_NOW, Pace

Command = Callable[..., DataFrame]

_MODULES = (
    intake,
    landing,
    transforms,
    rebuild,
    refresh,
    maintenance,
    export,
    files,
    feeds,
    tables,
    quality_queries,
    model_queries,
    report_queries,
    measure_queries,
    analytics_queries,
    listings,
    values,
    links,
    summaries,
)

# Errors caused by bad input data or arguments, where a stack trace would not help.
_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    IntegrityError,
    MalformedValueError,
    MissingTableError,
)

# CLI options, keyed by the command function's parameter name.
_OPTIONS: dict[str, dict[str, dict[str, Any]]] = {
    "input_dir": {"--input": {"dest": "input_dir", "help": "folder of input tables"}},
    "warehouse_dir": {
        "--warehouse": {"dest": "warehouse_dir", "help": "warehouse folder"}
    },
    "manifest": {"--manifest": {"help": "JSON file that lists the sources' CSV files"}},
    "database": {"--database": {"help": "JSON file with the JDBC url and options"}},
    "pace": {
        "--interval": {
            "help": "keep running and look for files this often, e.g. '1 minute'"
        },
        "--files-per-batch": {"type": int, "default": AVAILABLE_NOW.files_per_batch},
    },
    "strict": {
        "--strict": {"action": "store_true", "help": "fail on a malformed value"}
    },
    "by": {"--by": {"nargs": "*", "help": "attributes to group by"}},
    "filters": {
        "--filter": {
            "dest": "filters",
            "action": "append",
            "nargs": "+",
            "metavar": ("ATTRIBUTE", "VALUE"),
            "help": "keep only rows with one of the values; may be given several times",
        },
    },
    "team": {"--team": {"help": "one team's canonical name"}},
    "confederations": {"--confederations": {"nargs": "+", "help": "names or codes"}},
    "k": {"-k": {"type": int, "help": "length of the ranking"}},
    "delivery_number": {"--delivery-number": {"type": int}},
    "first_year": {"--first-year": {"type": int}},
    "match_id": {"--match-id": {"type": int}},
    "tournament_id": {"--tournament-id": {}},
    "table_name": {"--table-name": {}},
    "live_table": {"--live-table": {"choices": tables.MERGE_FUNCTIONS}},
    "sql": {"--sql": {}},
}


def discover_commands() -> dict[str, Command]:
    """Find the public functions that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        subparser.set_defaults(function=function)
        for param in _get_command_parameters(function):
            for flag, option in _OPTIONS[param.name].items():
                subparser.add_argument(
                    flag, required=param.default is param.empty, **option
                )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
    return parser


def run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected command with the parsed options."""
    kwargs = {
        p.name: _resolve_argument(spark, p.name, options)
        for p in _get_command_parameters(options.function)
    }
    return options.function(
        spark, **{name: v for name, v in kwargs.items() if v is not None}
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        result = run_command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except _USER_ERRORS as error:
        raise SystemExit(f"touchline: {error}") from error
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _get_command_parameters(function: Command) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _resolve_argument(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> object:
    if name == "pace":
        return Pace(options.files_per_batch, options.interval)
    if name == "filters" and options.filters:
        return {attribute: values for attribute, *values in options.filters}
    if name == "manifest":
        return read_manifest(spark, options.manifest)
    if name == "database" and options.database:
        return Database(
            **json.loads(Path(options.database).read_text(encoding="utf-8"))
        )
    return getattr(options, name)
