"""Deduplicate events across micro-batches using table-backed state that never expires.

Events can arrive arbitrarily late, so Spark's state store would have no watermark for eviction
and executor state would grow without bound. State is stored in tables instead and committed
together with each batch's results. Rows are sorted by day and by position within the day, so a
batch reads only the key ranges that cover its own events.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    shiftright,
)

from touchline.operators.filters import any_of
from touchline.operators.lookups import left_join_dimension
from touchline.operators.projections import project
from touchline.sources.scratch import temporary_table
from touchline.sources.store import TableAppend, Snapshot

# Each row is a bitmap of 64 consecutive event IDs. A duplicate has the same timestamp as its
# original, so both map to the same day.
SEEN_IDS = "seen_ids"
# Full event rows, for jobs that join events across batches. The position is the epoch second.
EARLIER_EVENTS = "earlier_events"

_BITMAP_KEY_COLUMNS = ["day", "position"]
_SECONDS_PER_DAY = 86_400
_NULL_DAY_SENTINEL = -(2**62)
# Maximum number of range predicates per read. Batches with more days use multi-day ranges.
_MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A batch's new events, stored events close to them in event time, and state table appends."""

    new: DataFrame
    earlier: DataFrame | None
    additions: dict[str, TableAppend]


@contextmanager
def admit(
    batch: DataFrame, snapshot: Snapshot, reach: timedelta | None = None
) -> Iterator[DeduplicatedBatch]:
    """Yield a batch's deduplicated, previously unseen events, valid only within the context.

    If ``reach`` is set, also include stored events within that interval of the new events.
    It must be less than one day.
    """
    with temporary_table(
        snapshot.store.spark, batch.dropDuplicates(["event_id"])
    ) as unique_events:
        epoch_seconds = to_epoch_seconds(col("occurred_at"))
        indexed_events = unique_events.withColumns(
            {
                "day": _to_epoch_day(epoch_seconds),
                "position": shiftright("event_id", 6),
                "bits": expr("shiftleft(1L, int(event_id & 63))"),
            }
        )
        new_events = unique_events
        if snapshot.tables:
            snapshot.require([SEEN_IDS], "Start this stream again in a new warehouse.")
            seen_bitmaps = _merge_bitmaps(
                stretches(snapshot.read(SEEN_IDS), indexed_events)
            )
            joined = left_join_dimension(
                indexed_events,
                seen_bitmaps.withColumnRenamed("bits", "seen"),
                _BITMAP_KEY_COLUMNS,
            )
            new_events = joined.where("coalesce(seen & bits, 0) = 0").select(
                *unique_events.columns
            )
        appends = {
            SEEN_IDS: TableAppend(indexed_events, _merge_bitmaps, _BITMAP_KEY_COLUMNS)
        }

        earlier_events = None
        if reach is not None:
            keyed_events = new_events.withColumns(
                {"day": _to_epoch_day(epoch_seconds), "position": epoch_seconds}
            )
            appends[EARLIER_EVENTS] = TableAppend(
                keyed_events, order=_BITMAP_KEY_COLUMNS
            )
            earlier_events = _read_events_in_window(keyed_events, snapshot, reach).drop(
                *_BITMAP_KEY_COLUMNS
            )
        yield DeduplicatedBatch(new_events, earlier_events, appends)


def stretches(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``table`` to each day's position range in ``wanted``. May include extra rows."""
    daily_bounds = (
        wanted.dropna(subset=_BITMAP_KEY_COLUMNS)
        .groupBy("day")
        .agg(F.min("position"), F.max("position"))
    )
    ranges = sorted(daily_bounds.collect())
    conditions = [lit(False)]
    step = max(1, math.ceil(len(ranges) / _MAX_TIME_RANGES))
    for start in range(0, len(ranges), step):
        days, min_positions, max_positions = zip(*ranges[start : start + step])
        in_day_range = col("day").between(days[0], days[-1])
        conditions.append(
            in_day_range
            & col("position").between(min(min_positions), max(max_positions))
        )
    return table.where(any_of(conditions))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds, independent of the session time zone."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")


def _read_events_in_window(
    keyed_events: DataFrame, snapshot: Snapshot, reach: timedelta
) -> DataFrame:
    if EARLIER_EVENTS not in snapshot.tables:
        return keyed_events.limit(0)
    epoch_seconds = col("position")
    margin = math.ceil(reach.total_seconds()) + 1
    bounds = project(
        keyed_events,
        position=explode(array(epoch_seconds - margin, epoch_seconds + margin)),
    )
    # When a window crosses midnight, extend both days' ranges to the day boundary.
    midnight = _to_epoch_day(epoch_seconds + margin) * _SECONDS_PER_DAY
    boundary_events = keyed_events.where(epoch_seconds - margin < midnight)
    bounds = bounds.union(
        boundary_events.select(explode(array(midnight - 1, midnight)))
    )
    return stretches(
        snapshot.read(EARLIER_EVENTS),
        bounds.withColumn("day", _to_epoch_day(epoch_seconds)),
    )


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BITMAP_KEY_COLUMNS).agg(bit_or("bits").alias("bits"))


def _to_epoch_day(second: Column) -> Column:
    return coalesce(floor(second / _SECONDS_PER_DAY), lit(_NULL_DAY_SENTINEL))
