"""Test physical plans for pruning, predicate pushdown, broadcast size checks and skew joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.support import get_executed_plan, get_table_scans, session_settings
from touchline.analytics import queries as analytics
from touchline.model import queries as model
from touchline.operators.lookups import fits_broadcast, lookup_optional
from touchline.quality import queries as quality
from touchline.reports import measure_queries as measures
from touchline.reports import queries as reports
from touchline.sources.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        model.fact_matches,
        model.fact_goals,
        model.fact_awards,
        reports.team_edition_measures,
        reports.measure_subtotals,
        reports.matches_of_chosen_teams,
        reports.match_timeline,
        quality.check_foreign_keys,
        analytics.edition_top_scorers,
        analytics.suggest_team_aliases,
    ],
)
def test_large_inputs_avoid_broadcast_cross_join_and_single_partition(
    spark, sample_dir, query
):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_reports_prune_unused_tables_and_columns(spark, sample_dir):
    plan = get_executed_plan(reports.overview_kpis(spark, sample_dir))
    assert "cur_events" in plan
    for unused in (
        "cur_players",
        "cur_lookups",
        "hist_tournaments",
        "minute_text",
        "family_name",
    ):
        assert unused not in plan


def test_match_filter_is_pushed_down_to_event_scan(spark, sample_dir):
    scans = get_table_scans(
        reports.match_drill_through(spark, sample_dir, match_id=7), "cur_events"
    )
    assert all("EqualTo(match_id,7)" in scan for scan in scans)


def test_match_and_team_filters_are_pushed_down_to_report_scans(spark, sample_dir):
    for timeline in (
        reports.match_timeline(spark, sample_dir, match_id=7),
        reports.match_timeline(spark, sample_dir).where("match_id = 7"),
    ):
        assert all(
            "EqualTo(match_id,7)" in scan
            for scan in get_table_scans(timeline, "cur_events")
        )
    summary = reports.team_summary(spark, sample_dir, team="Quelmora")
    assert all(
        "In(home_team_name" in scan for scan in get_table_scans(summary, "hist_matches")
    )


@pytest.mark.parametrize(
    "query",
    [measures.total_cards, measures.shootout_matches, reports.measure_subtotals],
)
def test_only_aggregated_rows_are_shuffled_by_edition(spark, sample_dir, query):
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        subplans = get_executed_plan(query(spark, sample_dir)).split(
            "hashpartitioning(tournament_id"
        )
    facts = [
        plan
        for plan in subplans[1:]
        if "tournaments" not in re.search("FileScan.*", plan)[0]
    ]
    assert {re.search("Aggregate|Join|Generate|Scan", plan)[0] for plan in facts} == {
        "Aggregate"
    }


@pytest.mark.parametrize(
    ("query", "other_era"),
    [
        (measures.in_play_penalty_goals, "cur_events"),
        (measures.shootout_goals, "hist_goals"),
        (measures.matches_played_current, "hist_matches"),
    ],
)
def test_single_source_measure_does_not_scan_other_source(
    spark, sample_dir, query, other_era
):
    assert other_era not in get_executed_plan(query(spark, sample_dir))


def test_fits_broadcast_sums_all_input_sizes(spark):
    small = materialize(spark.range(10).coalesce(1))
    large = materialize(spark.range(100_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert fits_broadcast(small.join(small, "id"))
        assert not fits_broadcast(small.join(large, "id"))


def test_skewed_join_key_triggers_aqe_skew_join(spark):
    ids = spark.range(90_000, numPartitions=8)
    facts = materialize(ids.selectExpr("id", "if(id % 3 = 0, 1, id) AS key"))
    dimension = materialize(
        ids.select(col("id").alias("key"), (-col("id")).alias("value"))
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST | skew_settings):
        joined = lookup_optional(facts, dimension, "key")
        assert "skew=true" in get_executed_plan(joined)
        assert "skew=true" in get_executed_plan(
            joined.groupBy("key").sum("id", "value")
        )
