"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is written to shared storage to truncate lineage, so a lost executor costs at most
one iteration. Edges are pre-aggregated, and high-degree nodes are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.operators.aggregates import count_by
from touchline.operators.lookups import left_join_dimension, extend, lookup_required
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.session import estimate_partition_count
from touchline.sources.scratch import checkpoint, materialize

EDGES_PER_PIECE = 20_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each unique ``source`` to its terminal node by following ``target`` edges.

    A terminal node has no outgoing edge or has a self-loop. Returns ``source``, ``end`` and
    ``hops``; the last two are null if the chain enters a cycle. Pointer jumping doubles the
    distance covered in each iteration. If an iteration resolves no chain, only cycles remain.
    """
    is_hop = col("source") != col("target")
    first_hops = project(
        edges, "source", end="target", hops=is_hop.cast("bigint"), done=~is_hop
    )
    paths = materialize(first_hops)
    pending_count = paths.where(~col("done")).count()
    previous_count = None
    while pending_count not in (0, previous_count):
        successors = project(
            paths, end="source", next_end="end", next_hops="hops", next_done="done"
        )
        extended = project(
            left_join_dimension(paths.where(~col("done")), successors, "end"),
            "source",
            end=coalesce("next_end", "end"),
            hops=col("hops") + coalesce("next_hops", lit(0)),
            done=coalesce("next_done", lit(True)),
        )
        paths = materialize(union_by_name([paths.where("done"), extended]))
        pending_count, previous_count = paths.where(~col("done")).count(), pending_count
    resolved_columns = {name: when(col("done"), col(name)) for name in ("end", "hops")}
    return project(paths, "source", **resolved_columns)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges in both directions, dropping self-loops and null endpoints."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    valid_edges = edges.where(col("source") != col("target"))
    return valid_edges.select(inline(array(forward, backward))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges from :func:`symmetrize_edges`.

    Each iteration contracts the graph by mapping every node to the minimum of its neighbourhood.
    Iterations alternate between natural node order, which collapses a star centred on its minimum
    node in one step, and a reseeded hash order, which shrinks any graph by a constant factor
    on average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        seed, use_hash = lit(len(contractions)), len(contractions) % 2
        source_sort_key, target_sort_key = (
            struct(
                (xxhash64(seed, endpoint) * use_hash).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        min_node = F.min(least(source_sort_key, target_sort_key))["node"].alias(
            "component"
        )
        mapping = materialize(edges.groupBy(col("source").alias("node")).agg(min_node))
        contractions.append(mapping)
        for endpoint in ("source", "target"):
            edges = lookup_required(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(symmetrize_edges(edges))

    labels = project(edges, node="source", component="target")
    for mapping in reversed(contractions):
        parent_labels = project(labels, component="node", final="component")
        root = coalesce("final", "component")
        labels = project(
            left_join_dimension(mapping, parent_labels, "component"),
            "node",
            component=root,
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    Each row of ``edges`` adds weight 1 from source to target. Dangling nodes (no outgoing edges)
    distribute their score uniformly, so the scores always sum to 1.
    """
    weights = materialize(
        count_by(edges.withColumnRenamed("source", "node"), ["node", "target"])
    )
    outgoing = weights.groupBy("node").agg(
        F.sum("row_count").alias("total"),
        ceil(count("*") / EDGES_PER_PIECE).alias("pieces"),
    )
    nodes = materialize(extend(nodes, "node", outgoing))
    node_count = nodes.count()
    scores = nodes.withColumn("score", try_divide(lit(1), lit(node_count)))
    zero_contributions = project(nodes, "node", "pieces", received=lit(0.0))
    salt = explode(sequence(lit(0), col("pieces") - 1))
    contribution = damping * col("share") * col("score")
    total_received = F.sum("received").alias("received")

    salted_edges = _normalize_and_salt_edges(weights, nodes).persist()
    try:
        for _ in range(iterations if node_count else 0):
            salted_scores = project(scores, "node", "score", piece=salt).hint(
                "shuffle_hash"
            )
            scored_edges = salted_edges.join(salted_scores, ["node", "piece"])
            contributions = project(scored_edges, node="target", received=contribution)
            per_node = union_by_name([contributions, zero_contributions]).groupBy(
                "node"
            )
            received = checkpoint(
                per_node.agg(total_received, F.max("pieces").alias("pieces"))
            )
            # Distribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (
                1 - received.agg(total_received).first().received
            ) / node_count
            scores = received.withColumn("score", col("received") + base_score)
    finally:
        salted_edges.unpersist()
    return scores.select("node", "score")


def _normalize_and_salt_edges(weights: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normalize edge weights per source node and repartition once for all iterations.

    Edges of high-degree nodes are salted to avoid partition skew.
    """
    num_partitions = estimate_partition_count(
        weights.sparkSession, weights.count(), EDGES_PER_PIECE
    )
    return project(
        lookup_required(weights, nodes, "node"),
        "node",
        "target",
        piece=pmod(xxhash64("target"), col("pieces")),
        share=col("row_count") / col("total"),
    ).repartition(num_partitions, "node", "piece")
