"""Brute-force reference implementations of the iterative and fuzzy matching operators."""

from __future__ import annotations

from collections import Counter, defaultdict


def resolve_chain(aliases, start):
    visited, name = [start], start
    while aliases.get(name, name) != name:
        name = aliases[name]
        if name in visited:
            return None, None
        visited.append(name)
    return name, len(visited) - 1


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_page_rank(nodes, edges, iterations=20, damping=0.85):
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    out_degree = Counter(source for source, _ in edges)
    for _ in range(iterations):
        dangling_share = sum(
            score for node, score in scores.items() if not out_degree[node]
        ) / len(nodes)
        contribs = dict.fromkeys(nodes, dangling_share)
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def compute_yearly_elo(team_results):
    ratings, history = defaultdict(lambda: 1500.0), []
    for year in sorted({row[0] for row in team_results}):
        residuals_by_team = defaultdict(list)
        for _, team, opponent, outcome in (
            row for row in team_results if row[0] == year
        ):
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals_by_team[team].append(
                {"win": 1, "draw": 0.5, "loss": 0}[outcome] - expected_score
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 100 * sum(residuals) / len(residuals)
            history.append((team, year, len(residuals), ratings[team]))
    return history


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        current = [i]
        for j, right in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (left != right))
            )
        previous = current
    return previous[-1]
