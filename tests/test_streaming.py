"""Test that streaming results match batch results regardless of order, batching or restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import make_golden_tables, make_adversarial_tables, make_source_file
from tests.support import (
    assert_matches_sql,
    assert_rows,
    session_settings,
    write_inputs,
    write_part,
)
from touchline.session import ActionPool
from touchline.sources import store
from touchline.sources.literals import create_literal_df
from touchline.sources.store import Snapshot, TableStore
from touchline.sources.warehouse import Warehouse
from touchline.streaming import feeds, files, ledger, tables
from touchline.streaming.runner import Pace

# Maps each job to its source table and the SQL view that defines its expected result.
JOBS = {
    files.stream_land_new_files: ("source_files", "landed_file_log"),
    feeds.stream_event_facts: ("cur_events", "distinct_event_facts"),
    feeds.stream_live_scoreboard: ("cur_events", "scoreboard"),
    feeds.stream_hourly_events: ("cur_events", "hourly_events"),
    feeds.stream_team_stats_upsert: ("cur_team_stats", "latest_team_stats"),
    feeds.stream_goal_assist_pairs: ("cur_events", "goal_assist_pairs"),
}

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize("job", JOBS)
def test_single_micro_batch_matches_batch_result(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, f"FROM {JOBS[job][1]}")


@pytest.mark.parametrize("job", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, job
):
    source_table, expected_view = JOBS[job]
    adversarial_tables = make_adversarial_tables(seed=2)
    rows = adversarial_tables[source_table]
    input_dir = write_inputs(
        tmp_path / "inputs", **adversarial_tables | {source_table: rows[0::3]}
    )
    for offset in (1, 2):
        write_part(tmp_path / "inputs", source_table, rows[offset::3])

    original_commit = Snapshot.commit
    faults = iter(["after", "before"])

    def flaky_commit(*args):
        fault = next(faults, None)
        committed = original_commit(*args) if fault != "before" else None
        if fault:
            raise ConnectionError(f"stopped {fault} the commit")
        return committed

    monkeypatch.setattr(Snapshot, "commit", flaky_commit)
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    # The test events fall in this time zone's spring-forward DST gap.
    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    with session_settings(spark, timezone_conf | {"spark.sql.shuffle.partitions": "2"}):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(spark, input_dir, str(tmp_path / "warehouse"), ONE_FILE_PER_BATCH)
        result_df = job(
            spark, input_dir, str(tmp_path / "warehouse"), ONE_FILE_PER_BATCH
        )
        assert_matches_sql(result_df, input_dir, f"FROM {expected_view}")


def test_redelivered_file_is_ignored_and_schema_evolves(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    warehouse_dir = str(tmp_path / "warehouse")
    first_file = make_source_file("history/groups/0.csv", "id,name\n1,A\n")
    for batch in (
        [first_file],
        [first_file, make_source_file("history/groups/1.csv", "Name,id\nB,x\n")],
    ):
        write_part(input_dir, "source_files", batch)
        log_df = files.stream_land_new_files(spark, str(input_dir), warehouse_dir)
    assert log_df.count() == 2
    landed_df = Warehouse(spark, warehouse_dir).streamed_raw.read("raw_history_groups")
    assert_rows(landed_df, [("1", "A", None), ("x", None, "B")])


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    def write_event_file(event_id, modified_at):
        event = {"event_id": event_id, "occurred_at": datetime(2026, 6, 12)}
        write_part(tmp_path / "outbox", "cur_events", [event])
        (part_file,) = (tmp_path / "outbox" / "cur_events.parquet").iterdir()
        os.utime(part_file, (modified_at.timestamp(),) * 2)
        part_file.rename(tmp_path / "cur_events.parquet" / f"{event_id}.parquet")

    (tmp_path / "cur_events.parquet").mkdir()
    with ActionPool(spark) as pool:
        trigger = Pace(interval="100 milliseconds")
        warehouse_dir = str(tmp_path / "warehouse")
        future = pool.submit(
            feeds.stream_hourly_events, spark, str(tmp_path), warehouse_dir, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for event_id, year in ((1, 2026), (2, 2001)):
                write_event_file(event_id, datetime(year, 1, 1))
                query.processAllAvailable()
                # The first call may return based on a listing that started before the file arrived.
                query.processAllAvailable()
                live_df = tables.read_live_table(spark, warehouse_dir, "hourly_events")
                assert_rows(live_df.select("event_count"), [(event_id,)])
        finally:
            query.stop()
    assert_rows(future.result().select("event_count"), [(2,)])


def test_goal_assist_pair_across_midnight_is_emitted_once_in_either_order(
    spark, tmp_path
):
    midnight = datetime(2026, 6, 12)
    goal, assist, late_goal, late_assist = (
        {
            "event_id": event_id,
            "event_type": event_type,
            "match_id": 1,
            "team_id": event_id // 2,
        }
        | {
            "occurred_at": midnight
            + timedelta(seconds=-20 if event_type == "Goal" else 10)
        }
        for event_id, event_type in enumerate(["Goal", "Assist"] * 2)
    )
    for batch in ([goal], [assist, late_assist], [late_goal, goal]):
        write_part(tmp_path, "cur_events", batch)
        pairs_df = feeds.stream_goal_assist_pairs(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
    assert_rows(pairs_df.select("goal_event_id", "assist_event_id"), [(0, 1), (2, 3)])


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 4)
    original_stretches = ledger.stretches
    rows_read = []

    def record_rows_read(*args):
        rows_read.append((df := original_stretches(*args)).count())
        return df

    monkeypatch.setattr(ledger, "stretches", record_rows_read)
    snapshot = TableStore(spark, str(tmp_path)).snapshot()
    today = datetime(2026, 6, 12)
    old_rows = [(-3, None), (-2, datetime(1950, 1, 1))]
    for start_id in range(0, 10 * 640, 640):
        new_rows = [(event_id, today) for event_id in range(start_id, start_id + 640)]
        duplicates = [*old_rows, (start_id - 1, today)]
        batch_df = create_literal_df(
            spark, new_rows + duplicates, "event_id bigint, occurred_at timestamp_ntz"
        )
        with ledger.admit(batch_df, snapshot) as deduplicated:
            assert_rows(
                deduplicated.new, new_rows if start_id else new_rows + duplicates
            )
            snapshot = snapshot.commit(snapshot.stage_additions(deduplicated.additions))
        assert len(snapshot.read(ledger.SEEN_IDS).inputFiles()) < 4
    assert snapshot.read(ledger.SEEN_IDS).count() >= 100 and max(rows_read) <= 8
    assert (
        snapshot.store.manifest(snapshot.version).size()
        < 2 * snapshot.store.manifest(1).size()
    )


@pytest.mark.parametrize("job", JOBS)
def test_source_without_files_returns_empty_table(spark, tmp_path, job):
    input_dir = write_inputs(tmp_path)
    (tmp_path / f"{JOBS[job][0]}.parquet" / "part-00000.parquet").unlink()
    assert job(spark, input_dir).isEmpty()
    assert not spark.streams.active
