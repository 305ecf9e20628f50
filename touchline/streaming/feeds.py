"""Streaming jobs that maintain tables from the event and team statistics feeds.

The feeds contain duplicates, and some rows arrive days late. Every job produces the same result
regardless of arrival order or batching, and resumes from its warehouse directory on restart.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence, window

from touchline.model import facts
from touchline.model.conformed import ConformedModel, conform
from touchline.model.vocabulary import (
    ASSIST_EVENT,
    EVENT_COUNTS,
    GOAL_EVENT,
    MATCH_STATISTICS,
)
from touchline.operators.filters import any_null
from touchline.operators.lookups import left_join_dimension, filter_matched
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project, with_constants
from touchline.sources.raw import InputFolder
from touchline.sources.scratch import materialize
from touchline.sources.store import Snapshot, TableFiles
from touchline.sources.warehouse import Warehouse
from touchline.streaming.ledger import DeduplicatedBatch, admit, to_epoch_seconds
from touchline.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from touchline.streaming.tables import SCOREBOARD_COUNTS, MATCH_TEAM_KEY, LiveTable

# Maximum event-time delay between a goal and its assist.
MAX_ASSIST_DELAY = timedelta(seconds=30)


def stream_event_facts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and conform the event feed into the event fact table."""
    model = conform(spark, input_dir)
    resolve_events = _build_event_resolver(model)
    players = materialize(
        project(model.dim_player, "raw_player_id", player_id="raw_player_id")
    )

    def conform_events(arrivals: DeduplicatedBatch) -> DataFrame:
        return left_join_dimension(
            resolve_events(arrivals.new), players, "player_id"
        ).select(
            "event_id",
            "match_id",
            "team_name",
            "raw_player_id",
            "match_minute",
            "event_type",
            "occurred_at",
        )

    table = LiveTable(Warehouse(spark, warehouse_dir), "event_facts")
    return _stream_events_to_table(
        _read_feed_stream(spark, input_dir, "cur_events", pace),
        conform_events,
        table,
        pace,
    )


def stream_live_scoreboard(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate goals, shootout goals, cards and the latest minute per match and team."""
    resolve_events = _build_event_resolver(conform(spark, input_dir))

    def build_increments(arrivals: DeduplicatedBatch) -> DataFrame:
        counts = {
            name: col("event_type").eqNullSafe(EVENT_COUNTS[name]).cast("int")
            for name in SCOREBOARD_COUNTS
        }
        resolved_events = resolve_events(arrivals.new)
        return project(
            resolved_events,
            "match_id",
            "team_name",
            **counts,
            last_minute="match_minute",
        )

    table = LiveTable(Warehouse(spark, warehouse_dir), "scoreboard")
    return _stream_events_to_table(
        _read_feed_stream(spark, input_dir, "cur_events", pace),
        build_increments,
        table,
        pace,
    )


def stream_hourly_events(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count events by type in hourly event-time windows. Late events update their own window."""

    def build_increments(arrivals: DeduplicatedBatch) -> DataFrame:
        return project(
            arrivals.new,
            window_start=window("occurred_at", "1 hour").start,
            event_type="event_type",
            event_count=lit(1),
            without_player=col("player_id").isNull().cast("int"),
        )

    events = (
        _read_feed_stream(spark, input_dir, "cur_events", pace)
        .where(col("occurred_at").isNotNull())
        .select("event_id", "occurred_at", "event_type", "player_id")
    )
    table = LiveTable(Warehouse(spark, warehouse_dir), "hourly_events")
    return _stream_events_to_table(events, build_increments, table, pace)


def stream_team_stats_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest report per match and team, breaking ties by the highest statistics."""
    reports = (
        _read_feed_stream(spark, input_dir, "cur_team_stats", pace)
        .where(~any_null(MATCH_TEAM_KEY))
        .select(*MATCH_TEAM_KEY, *MATCH_STATISTICS, "last_updated")
    )
    table = LiveTable(Warehouse(spark, warehouse_dir), "team_stats")

    def write_batch(batch: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
        return snapshot.stage_additions(table.adding(batch))

    run_stream(reports, table.store, write_batch, pace)
    return table.read()


def stream_goal_assist_pairs(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each goal to assists up to ``MAX_ASSIST_DELAY`` later, regardless of arrival order."""
    events = (
        _read_feed_stream(spark, input_dir, "cur_events", pace)
        .where(col("event_type").isin(GOAL_EVENT, ASSIST_EVENT))
        .where(~any_null([*MATCH_TEAM_KEY, "occurred_at"]))
        .select("event_id", *MATCH_TEAM_KEY, "event_type", "player_id", "occurred_at")
    )
    table = LiveTable(Warehouse(spark, warehouse_dir), "goal_assist_pairs")
    return _stream_events_to_table(
        events, _join_new_goal_assist_pairs, table, pace, MAX_ASSIST_DELAY
    )


def _build_event_resolver(model: ConformedModel) -> Callable[[DataFrame], DataFrame]:
    """Return a match, team and minute resolver. The team lookup is materialized once per run."""
    match_ids = model.raw["cur_matches"].select("match_id")
    team_ids = materialize(model.team_ids)
    return lambda batch: facts.build_team_events(
        batch, match_ids, team_ids, model.settings
    )


def _join_new_goal_assist_pairs(arrivals: DeduplicatedBatch) -> DataFrame:
    """Return the goal-assist pairs in which at least one event is new.

    The join key includes a time bucket, and each goal is exploded into every bucket its assists
    can fall into. This avoids comparing every goal with every assist in a high-volume match.
    """
    batch_keys = arrivals.new.select(*MATCH_TEAM_KEY).distinct()
    earlier_events = filter_matched(arrivals.earlier, batch_keys, MATCH_TEAM_KEY)
    events = union_by_name(
        [
            with_constants(arrivals.new, {"is_new": True}),
            with_constants(earlier_events, {"is_new": False}),
        ]
    )
    occurred_at = col("occurred_at")
    goals = project(
        events.where(col("event_type") == GOAL_EVENT),
        *MATCH_TEAM_KEY,
        slot=explode(
            sequence(_slot(occurred_at), _slot(occurred_at + MAX_ASSIST_DELAY))
        ),
        goal_event_id="event_id",
        scorer_id="player_id",
        scored_at=occurred_at,
        goal_is_new="is_new",
    )
    assists = project(
        events.where(col("event_type") == ASSIST_EVENT),
        *MATCH_TEAM_KEY,
        "occurred_at",
        slot=_slot(occurred_at),
        assist_event_id="event_id",
        assister_id="player_id",
        assist_is_new="is_new",
    )
    return (
        goals.join(assists, [*MATCH_TEAM_KEY, "slot"])
        .where(
            occurred_at.between(col("scored_at"), col("scored_at") + MAX_ASSIST_DELAY)
        )
        .where(col("goal_is_new") | col("assist_is_new"))
        .select(
            "goal_event_id",
            "assist_event_id",
            *MATCH_TEAM_KEY,
            "scorer_id",
            "assister_id",
        )
    )


def _slot(timestamp: Column) -> Column:
    """Return a timestamp's bucket index, using buckets of width ``MAX_ASSIST_DELAY``."""
    return floor(to_epoch_seconds(timestamp) / MAX_ASSIST_DELAY.total_seconds())


def _stream_events_to_table(
    events: DataFrame,
    transform: Callable[[DeduplicatedBatch], DataFrame],
    table: LiveTable,
    pace: Pace,
    join_window: timedelta | None = None,
) -> DataFrame:
    """Deduplicate, transform and append each micro-batch, then return the table's contents."""

    def write_batch(batch: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
        with admit(batch, snapshot, join_window) as arrivals:
            return snapshot.stage_additions(
                arrivals.additions | table.adding(transform(arrivals))
            )

    run_stream(events, table.store, write_batch, pace)
    return table.read()


def _read_feed_stream(
    spark: SparkSession, input_dir: str, name: str, pace: Pace
) -> DataFrame:
    return InputFolder(spark, input_dir).stream(name, pace.files_per_batch)
