"""Test graph and similarity operators and their queries against brute-force implementations."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import assert_rows, get_executed_plan, run_sql
from touchline.analytics import queries, ratings
from touchline.operators import graph, similarity
from touchline.sources.literals import create_literal_df

EDGE_SCHEMA = "source int, target int"


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_column(input_dir, query):
    return [value for (value,) in run_sql(input_dir, query).fetchall()]


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    edges = {n: n + 1 for n in range(70)}
    edges |= {100 + n: 100 + (n + 1) % 8 for n in range(8)}
    edges |= {200: 201, 201: 100, 300: 300, 301: 300, 400: 401, 401: 400}
    expected = [(start, *brute_force.resolve_chain(edges, start)) for start in edges]
    assert_rows(
        graph.resolve_chains(create_literal_df(spark, edges.items(), EDGE_SCHEMA)),
        expected,
    )


def test_connected_components_of_path_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1050)]
        + [(-1, -2)]
    )
    invalid_edges = [(None, 5), (2000, 2000)]
    edges_df = graph.symmetrize_edges(
        create_literal_df(spark, edges + invalid_edges, EDGE_SCHEMA)
    )
    labels = graph.connected_components(edges_df)
    groups = defaultdict(set)
    for node, component in labels.collect():
        groups[component].add(node)
    assert sorted(groups.values(), key=len) == [
        {-1, -2},
        set(range(1000, 1050)),
        set(range(301)),
    ]


@pytest.mark.parametrize("max_partners", [1000, 2], ids=["undivided", "divided"])
def test_edit_distance_join_finds_all_pairs(spark, monkeypatch, max_partners):
    monkeypatch.setattr(similarity, "MAX_PARTNERS", max_partners)
    rng = random.Random(3)
    left, right = (
        {"".join(rng.choices("aab😀", k=rng.randrange(12))) for _ in range(150)}
        for _ in range(2)
    )
    pairs = similarity.find_edit_distance_pairs(
        create_literal_df(spark, zip(left), "left_text string"),
        create_literal_df(spark, zip(right), "right_text string"),
        max_distance=2,
    )
    scored_pairs = (
        (a, b, brute_force.edit_distance(a, b)) for a in left for b in right
    )
    assert_rows(pairs, [pair for pair in scored_pairs if pair[2] <= 2])


def test_candidate_pairs_are_pruned_for_names_with_long_common_prefix(spark):
    rng, count = random.Random(4), 2_000
    prefixes = ["".join(rng.choices(string.ascii_lowercase, k=104)) for _ in range(2)]
    suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(count)
    )
    names = [rng.choice(prefixes) + suffix for suffix in suffixes]
    misspelt = [
        name[:pos] + name[pos + 1 :] for name in names for pos in [rng.randrange(114)]
    ]
    left = create_literal_df(spark, zip(names), "left_text string")
    right = create_literal_df(spark, zip(misspelt), "right_text string")
    candidates = similarity.generate_candidate_pairs(
        left, right, max_distance=2
    ).collect()
    assert set(zip(names, misspelt)) <= set(candidates)
    assert len(candidates) < 100 * count


def test_opponent_groups(spark, input_dir):
    teams = fetch_sql_column(input_dir, "SELECT team_name FROM dim_team")
    edges = run_sql(
        input_dir,
        "SELECT DISTINCT team_name, opponent_name FROM match_sides "
        "WHERE team_name <> opponent_name",
    ).fetchall()
    expected = [
        (
            team,
            min(component),
            len(component),
            sum(source == team for source, _ in edges),
        )
        for team, component in brute_force.components(teams, edges).items()
    ]
    assert_rows(queries.opponent_groups(spark, input_dir), expected)


def test_team_strength_rank(spark, input_dir, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PIECE", 3)
    defeats = run_sql(
        input_dir,
        "SELECT team_name, opponent_name FROM match_sides "
        "WHERE outcome = 'loss' AND team_name <> opponent_name",
    ).fetchall()
    expected = brute_force.compute_page_rank(
        fetch_sql_column(input_dir, "SELECT team_name FROM dim_team"), defeats
    )
    assert_rows(queries.team_strength_rank(spark, input_dir), expected.items())


def test_yearly_elo_ratings(spark, input_dir):
    sides = run_sql(
        input_dir,
        "SELECT edition_year, team_name, opponent_name, outcome "
        "FROM match_sides JOIN match_editions USING (source_tag, source_match_id) "
        "WHERE team_name <> opponent_name AND outcome IS NOT NULL AND edition_year IS NOT NULL",
    ).fetchall()
    assert_rows(
        queries.yearly_elo_ratings(spark, input_dir),
        brute_force.compute_yearly_elo(sides),
    )


def test_yearly_ratings_are_never_broadcast(spark, golden_dir, monkeypatch):
    original_materialize = ratings.materialize
    plans = []

    def materialize_spy(df, **options):
        if "rating" in df.columns:
            plans.append(get_executed_plan(df))
        return original_materialize(df, **options)

    monkeypatch.setattr(ratings, "materialize", materialize_spy)
    queries.yearly_elo_ratings(spark, golden_dir)
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_suggest_team_aliases(spark, input_dir):
    lower_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    historical_names = fetch_sql_column(
        input_dir,
        "SELECT DISTINCT team_name FROM team_candidates WHERE source_tag = 'history'",
    )
    expected = []
    for name in fetch_sql_column(input_dir, "FROM newcomers"):
        scored_candidates = [
            (
                brute_force.edit_distance(
                    name.translate(lower_map), other.translate(lower_map)
                ),
                other,
            )
            for other in historical_names
        ]
        fuzzy_matches = [
            candidate for candidate in scored_candidates if candidate[0] <= 2
        ]
        distance, suggestion = min(fuzzy_matches, default=(None, None))
        expected.append((name, suggestion, distance, len(fuzzy_matches)))
    assert_rows(queries.suggest_team_aliases(spark, input_dir), expected)
