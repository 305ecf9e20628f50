"""Queries that profile how raw values are parsed, with a row count for each distinct result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.flags import decode_flag, is_present, recode
from touchline.functions.parsing import parse_date, parse_minute
from touchline.functions.text import default_blank, full_name, split_field
from touchline.model.facts import CARD_FLAGS, CARD_TYPE_BY_EVENT, card_type_from_flags
from touchline.operators.aggregates import count_by
from touchline.operators.projections import project
from touchline.sources.raw import InputFolder


def match_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count historical matches by raw date string and parsed date."""
    matches = InputFolder(spark, input_dir)["hist_matches"]
    return _count_parsed_values(
        matches, date_text="match_date", match_date=parse_date(col("match_date"))
    )


def event_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events by raw minute string and parsed match minute."""
    events = InputFolder(spark, input_dir)["cur_events"]
    return _count_parsed_values(
        events, "minute_text", match_minute=parse_minute(col("minute_text"))
    )


def stoppage_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events by the stoppage time after the minute's ``+``; empty for regular time."""
    events = InputFolder(spark, input_dir)["cur_events"]
    return _count_parsed_values(
        events, stoppage_text=split_field(col("minute_text"), "+", 2)
    )


def goal_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count historical goals by their own-goal and penalty flags."""
    flags = {name: decode_flag(col(name)) for name in ("own_goal", "penalty")}
    return _count_parsed_values(InputFolder(spark, input_dir)["hist_goals"], **flags)


def card_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count historical bookings by card flags and derived card type."""
    bookings = InputFolder(spark, input_dir)["hist_bookings"]
    return _count_parsed_values(bookings, *CARD_FLAGS, card_type=card_type_from_flags())


def event_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events by event type and the card type it maps to, if any."""
    events = InputFolder(spark, input_dir)["cur_events"]
    return _count_parsed_values(
        events, "event_type", card_type=recode(col("event_type"), CARD_TYPE_BY_EVENT)
    )


def shootout_marks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile penalty score presence by result type. Only the home score indicates a shootout."""
    return _count_parsed_values(
        InputFolder(spark, input_dir)["cur_matches"],
        "result_type",
        has_home_score=is_present(col("home_penalty_score")),
        has_away_score=is_present(col("away_penalty_score")),
    )


def scorer_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count historical goals by scorer's full name, which is null if either part is missing."""
    name = full_name(col("given_name"), col("family_name"))
    return _count_parsed_values(
        InputFolder(spark, input_dir)["hist_goals"], player_name=name
    )


def report_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count team statistics rows by data source, defaulting missing values to ``unknown``."""
    data_source = default_blank(col("data_source"), "unknown")
    return _count_parsed_values(
        InputFolder(spark, input_dir)["cur_team_stats"], data_source=data_source
    )


def _count_parsed_values(
    df: DataFrame, *kept: str, **derived: str | Column
) -> DataFrame:
    return count_by(project(df, *kept, **derived), [*kept, *derived])
