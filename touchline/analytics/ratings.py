"""Team strength ratings computed from the match results of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from touchline.model.interface import Model
from touchline.model.matches import filter_valid_results, build_match_sides
from touchline.model.vocabulary import DRAW, WIN
from touchline.operators import graph
from touchline.operators.aggregates import count_by
from touchline.operators.lookups import shuffle_join_dimension, extend, lookup_required
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.reports.measures import with_attributes
from touchline.sources.literals import create_literal_df
from touchline.sources.scratch import materialize

INITIAL_RATING = 1500.0
# Rating difference at which the stronger team's expected score is ten times its opponent's.
RATING_SCALE = 400
# Maximum rating change in one year.
ELO_K_FACTOR = 100


def find_opponent_components(model: Model) -> DataFrame:
    """Find the opponent graph's connected components. Records are only comparable within one."""
    match_edges = project(model.fact_matches, source="home_team", target="away_team")
    edges = materialize(graph.symmetrize_edges(match_edges))
    opponent_counts = count_by(project(edges, node="source"), "node", "opponents")
    teams = project(model.dim_team, node="team_name")
    team_components = materialize(
        project(
            extend(teams, "node", opponent_counts, graph.connected_components(edges)),
            team_name="node",
            component=coalesce("component", "node"),
            opponents=coalesce("opponents", lit(0)),
        )
    )
    components = team_components.groupBy("component").agg(
        F.min("team_name").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_required(team_components, components, "component").select(
        "team_name", "group_name", "group_size", "opponents"
    )


def compute_team_page_rank(
    model: Model, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, so beating a strong team counts for more."""
    wins = build_match_sides(filter_valid_results(model.fact_matches)).where(
        col("outcome") == WIN
    )
    edges = project(wins, source="opponent_name", target="team_name")
    teams = project(model.dim_team, node="team_name")
    scores = graph.page_rank(teams, edges, iterations, damping)
    return project(scores, team_name="node", strength="score")


def compute_yearly_elo(model: Model) -> DataFrame:
    """Compute each team's Elo rating after every year in which it played.

    All matches in a year use the ratings from the start of that year. Years are therefore
    processed sequentially, each as one distributed step that reads only its own partition.
    """
    matches = with_attributes(
        model, filter_valid_results(model.fact_matches), ["edition_year"]
    )
    outcome = col("outcome")
    points = when(outcome == WIN, 1.0).when(outcome == DRAW, 0.5).otherwise(0.0)
    pairings = materialize(
        build_match_sides(matches.where(col("edition_year").isNotNull()))
        .groupBy("edition_year", "team_name", "opponent_name")
        .agg(count("*").alias("played"), F.sum(points).alias("points")),
        partition_by="edition_year",
    )
    years = sorted(
        year for (year,) in pairings.select("edition_year").distinct().collect()
    )

    schema = "team_name string, edition_year bigint, played bigint, rating double"
    snapshots = [create_literal_df(pairings.sparkSession, [], schema)]
    for year in years:
        ratings = _update_ratings_for_year(
            pairings.where(col("edition_year") == year), snapshots[-1]
        )
        snapshots.append(
            materialize(ratings.withColumn("edition_year", lit(year).cast("bigint")))
        )
    return union_by_name(snapshots).where(col("played").isNotNull())


def _update_ratings_for_year(
    pairings: DataFrame, previous_ratings: DataFrame
) -> DataFrame:
    """Return all ratings after one year's matches; ``played`` is null for inactive teams."""
    ratings = previous_ratings.select("team_name", "rating")
    opponent_ratings = ratings.toDF("opponent_name", "opponent_rating")
    # Use shuffle joins: broadcasting would collect every rating on the driver for each year.
    with_team_rating = shuffle_join_dimension(pairings, ratings, "team_name")
    joined = shuffle_join_dimension(
        with_team_rating, opponent_ratings, "opponent_name"
    ).fillna(INITIAL_RATING, ["rating", "opponent_rating"])
    scaled_diff = (col("opponent_rating") - col("rating")) / RATING_SCALE
    residual = col("points") - col("played") / (1 + F.pow(10, scaled_diff))
    rating_delta = coalesce(
        ELO_K_FACTOR * F.sum("surprise") / F.sum("played"), lit(0.0)
    )
    return (
        union_by_name(
            [
                project(joined, "team_name", "rating", "played", surprise=residual),
                ratings,
            ]
        )
        .groupBy("team_name")
        .agg(
            F.sum("played").alias("played"),
            (F.max("rating") + rating_delta).alias("rating"),
        )
    )
