"""Test sketches against exact results and ML models against held-out data."""

from __future__ import annotations

import math
import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.datasets import make_golden_tables
from tests.support import (
    assert_rows,
    get_data_dir,
    run_sql,
    session_settings,
    write_inputs,
    write_part,
)
from touchline.analytics import queries, sketches
from touchline.analytics.predictions import STYLE_FEATURES
from touchline.sources.raw import SCHEMAS

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
ML_QUERIES = [
    queries.predict_match_results,
    queries.estimate_missing_xg,
    queries.estimate_market_values,
    queries.cluster_team_styles,
]


@pytest.fixture(scope="module")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def copy_inputs_replacing_table(input_dir, output_dir, table_name, query):
    """Copy an input directory, replacing one table with the result of a SQL query."""
    for other in SCHEMAS.keys() - {table_name}:
        shutil.copyfile(
            Path(input_dir) / f"{other}.parquet", output_dir / f"{other}.parquet"
        )
    run_sql(input_dir, f"COPY ({query}) TO '{output_dir / table_name}.parquet'")
    return str(output_dir)


def root_mean_square(values):
    return math.sqrt((values**2).mean())


def test_approx_distinct_scorers_are_within_five_percent(spark, input_dir):
    exact = run_sql(
        input_dir,
        "SELECT edition_year, count(*), count(DISTINCT (team_name, player_name)) "
        "FROM edition_goals JOIN dim_tournament USING (tournament_id) "
        "WHERE NOT own_goal AND player_name IS NOT NULL AND edition_year IS NOT NULL "
        "GROUP BY ROLLUP (edition_year)",
    ).fetchall()
    approx = {
        row[0]: row
        for row in queries.approx_distinct_scorers(spark, input_dir).collect()
    }
    assert len(approx) == len(exact)
    for year, goals, scorers in exact:
        assert approx[year].goals == goals
        assert abs(approx[year].scorers - scorers) <= max(2, 0.05 * scorers)


def test_quantile_rank_error_is_within_one_percent(spark, input_dir):
    exact = run_sql(
        input_dir,
        "SELECT stage_name, stat_name, list(v) "
        "FROM (FROM fact_team_stats JOIN current_matches ON source_match_id = match_id::VARCHAR) "
        "UNPIVOT (v FOR stat_name IN "
        "(possession_pct, total_shots, shots_on_target, corners, fouls, offsides, saves)) "
        "GROUP BY ALL",
    ).fetchall()
    values_by_group = {(stage, name): np.array(values) for stage, name, values in exact}
    approx = queries.approx_stat_quantiles(spark, input_dir).collect()
    assert len(approx) == 4 * len(values_by_group)
    for row in approx:
        values = values_by_group[row.stage_name, row.stat_name]
        assert row.value_count == len(values)
        assert row.estimate in values
        assert 100 * (values < row.estimate).mean() <= row.pct + 1
        assert 100 * (values <= row.estimate).mean() >= row.pct - 1


def test_quantiles_sort_nan_last(spark, tmp_path):
    inputs = write_inputs(tmp_path, **make_golden_tables() | {"cur_team_stats": []})
    for values in (
        [1.0, math.nan],
        [2.0, 3.0, math.nan],
        [math.nan],
        [4.0, 5.0, 6.0, 7.0],
    ):
        records = [
            {"match_id": 1, "team_id": 1, "possession_pct": value} for value in values
        ]
        write_part(tmp_path, "cur_team_stats", records)
    estimates = queries.approx_stat_quantiles(spark, inputs).select("pct", "estimate")
    assert_rows(estimates, [(10, 1.0), (50, 5.0), (90, math.nan), (99, math.nan)])


def test_frequent_players_include_all_heavy_hitters(spark, input_dir):
    exact = dict(
        run_sql(
            input_dir,
            "SELECT player_id, count(*) FROM cur_events WHERE player_id IS NOT NULL GROUP BY 1",
        ).fetchall()
    )
    total = sum(exact.values())
    approx = queries.approx_frequent_players(spark, input_dir).collect()
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= {
        row.player_id for row in approx
    }
    for row in approx:
        assert row.total_events == total
        assert exact[row.player_id] >= 0.0005 * total
        assert abs(row.estimated_events - exact[row.player_id]) <= 0.0005 * total


def test_frequent_players_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    skewed = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2499 = 2 THEN -3"
    events = spark.range(600_000, numPartitions=5).selectExpr(
        f"{skewed} ELSE id END AS player_id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        approx = {
            row[0]: row[1]
            for row in sketches.estimate_frequent_players(events).collect()
        }
    assert approx == pytest.approx({-1: 200_000, -2: 601}, abs=300)
    assert sketches.estimate_frequent_players(events.where("id < 0")).collect() == []


def test_match_prediction_log_loss_beats_class_prior_baseline(spark, medium_dir):
    matches = run_sql(
        medium_dir,
        "SELECT source_match_id::BIGINT AS match_id, 1 - sign(home_score - away_score) AS label, "
        "coalesce(match_date < DATE '2026-06-28', false) AS early FROM current_matches",
    ).df()
    predicted = queries.predict_match_results(spark, medium_dir).toPandas()
    assert sorted(predicted.match_id) == sorted(matches.match_id[~matches.early])

    held_out = predicted.merge(matches.dropna())
    labels = held_out.label.to_numpy(int)
    priors = (
        matches[matches.early]
        .label.value_counts(normalize=True)
        .sort_index()
        .to_numpy(float)
    )
    true_class_probs = held_out[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(labels)), labels
    ]
    assert -np.log(true_class_probs).mean() <= 0.96 * -np.log(priors[labels]).mean()


def test_future_results_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    modified_dir = copy_inputs_replacing_table(
        sample_dir,
        tmp_path,
        "cur_matches",
        "SELECT * REPLACE (if(match_date >= '2026-06-28', 9, home_score) AS home_score, "
        "if(match_date >= '2026-06-28', 9, home_xg) AS home_xg) FROM cur_matches",
    )
    for query in (queries.predict_match_results, queries.estimate_missing_xg):
        before = query(spark, sample_dir).drop("source_xg").collect()
        assert_rows(query(spark, modified_dir).drop("source_xg"), before)


def test_xg_rmse_is_at_most_half_of_mean_baseline(spark, medium_dir):
    sides = queries.estimate_missing_xg(spark, medium_dir).toPandas()
    held_out = sides[~sides.in_training].dropna()
    baseline = root_mean_square(
        held_out.source_xg - sides.source_xg[sides.in_training].mean()
    )
    assert root_mean_square(held_out.source_xg - held_out.estimated_xg) <= baseline / 2


def test_log_market_value_rmse_is_below_standard_deviation(spark, medium_dir):
    players = queries.estimate_market_values(spark, medium_dir).toPandas()
    log_values = np.log(players[players.market_value_eur > 0].astype(float))
    rmse = root_mean_square(
        log_values.estimated_value_eur - log_values.market_value_eur
    )
    assert rmse <= 0.8 * log_values.market_value_eur.std()


def test_market_value_estimate_has_no_target_leakage(spark, sample_dir, tmp_path):
    modified_dir = copy_inputs_replacing_table(
        sample_dir,
        tmp_path,
        "cur_players",
        "SELECT * REPLACE (if(player_id = 30, 10**15, market_value_eur)::BIGINT "
        "AS market_value_eur) FROM cur_players",
    )
    before, after = (
        dict(
            queries.estimate_market_values(spark, folder)
            .drop("market_value_eur")
            .collect()
        )
        for folder in (sample_dir, modified_dir)
    )
    assert after[30] == before[30]
    assert after != before


def test_style_clusters_are_compact_and_independent_of_partitioning(spark, medium_dir):
    teams = queries.cluster_team_styles(spark, medium_dir).toPandas()
    features = teams[list(STYLE_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    styles = teams.style_id.to_numpy()
    assert set(styles) == {0, 1, 2, 3}
    centroids = np.array([points[styles == style].mean(axis=0) for style in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == styles).mean() >= 0.95
    assert distances[np.arange(len(styles)), styles].sum() <= 0.55 * (points**2).sum()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            queries.cluster_team_styles(spark, medium_dir), teams.to_numpy().tolist()
        )


def test_estimates_are_complete_and_in_range_on_edge_case_data(spark, hostile_dir):
    probs = queries.predict_match_results(spark, hostile_dir).toPandas()[
        PROBABILITY_COLUMNS
    ]
    assert ((probs > 0) & (probs < 1)).all(axis=None)
    assert np.allclose(probs.sum(axis=1), 1, atol=1e-9)

    sides = queries.estimate_missing_xg(spark, hostile_dir).collect()
    assert all(0 <= row.estimated_xg < math.inf for row in sides)
    expected_sides = run_sql(
        hostile_dir,
        "SELECT match_id, side, (xg IS NOT NULL AND m.match_date < '2026-06-28') IS TRUE, xg "
        "FROM (SELECT match_id, unnest(['home', 'away']) AS side, "
        "unnest([home_xg, away_xg]) AS xg, unnest([home_team_id, away_team_id]) AS team_id "
        "FROM cur_matches) "
        "SEMI JOIN cur_team_stats USING (match_id, team_id) "
        "JOIN current_matches m ON source_match_id = match_id::VARCHAR",
    )
    assert_rows((row[:4] for row in sides), expected_sides.fetchall())

    players = queries.estimate_market_values(spark, hostile_dir).collect()
    assert all(0 < row.estimated_value_eur < math.inf for row in players)
    expected_values = run_sql(
        hostile_dir, "SELECT raw_player_id, market_value_eur FROM dim_player"
    )
    assert_rows((row[:2] for row in players), expected_values.fetchall())

    styles = {
        row.style_id
        for row in queries.cluster_team_styles(spark, hostile_dir).collect()
    }
    assert styles == {0, 1, 2, 3}


@pytest.mark.parametrize("query", ML_QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir", "golden_dir"])
def test_ml_queries_handle_small_or_empty_training_sets(spark, request, query, folder):
    rows = query(spark, request.getfixturevalue(folder)).collect()
    assert all(math.isfinite(row[-1]) for row in rows)
