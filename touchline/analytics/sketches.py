"""Approximate aggregations that use fixed-size sketches to avoid shuffling a whole fact table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    nanvl,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from touchline.model.interface import Model
from touchline.model.vocabulary import MATCH_STATISTICS
from touchline.operators.lookups import lookup_required
from touchline.operators.projections import project
from touchline.reports.measures import with_edition
from touchline.sources.scratch import materialize

# 2**14 HyperLogLog registers give a distinct count a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90, 99)
# Sketch capacity as a multiple of the top-k size; keeps errors below a fifth of the threshold.
SKETCH_CAPACITY_FACTOR = 10
# Per-task sketches are first merged in this many batches, so no single task merges them all.
SKETCH_BATCHES = 512


def estimate_distinct_scorers(model: Model) -> DataFrame:
    """Count goals and estimate distinct scorers per year, plus a total row with a null year."""
    goals = model.fact_goals.where(~col("own_goal") & col("player_name").isNotNull())
    scorer_hash = xxhash64("team_name", "player_name")
    sketch = hll_sketch_agg(scorer_hash, DISTINCT_SKETCH_BITS).alias("sketch")
    per_edition = goals.groupBy("tournament_id").agg(count("*").alias("goals"), sketch)
    per_year = materialize(
        with_edition(model, per_edition, "edition_year")
        .where(col("edition_year").isNotNull())
        .groupBy("edition_year")
        .agg(F.sum("goals").alias("goals"), hll_union_agg("sketch").alias("sketch"))
    )
    overall = per_year.agg(
        lit(None).cast("bigint").alias("edition_year"),
        coalesce(F.sum("goals"), lit(0)).alias("goals"),
        hll_union_agg("sketch").alias("sketch"),
    )
    scorer_count = hll_sketch_estimate("sketch")
    return project(
        per_year.unionByName(overall), "edition_year", "goals", scorers=scorer_count
    )


def estimate_stat_quantiles(model: Model) -> DataFrame:
    """Estimate percentiles of each match statistic per stage in one pass over the team stats."""
    stages = model.fact_match_detail.select("match_id", "stage_name")
    summaries = (
        struct(
            lit(name).alias("stat_name"),
            count(name).alias("value_count"),
            _approx_percentiles(col(name).cast("double")).alias("estimates"),
        )
        for name in MATCH_STATISTICS
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        lookup_required(model.fact_team_stats, stages, "match_id")
        .groupBy("stage_name")
        .agg(array(*summaries).alias("summaries"))
        .select("stage_name", inline("summaries"))
        .where(col("value_count") > 0)
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select("stage_name", "stat_name", "pct", "value_count", "estimate")
    )


def estimate_frequent_players(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts for players in at least ``min_share`` of the events that have a player id.

    Ids below half that share are never returned. Each task shuffles one sketch rather than one
    count per player.
    """
    k = math.ceil(2 / min_share)
    capacity = k * SKETCH_CAPACITY_FACTOR
    batch = pmod(spark_partition_id(), lit(SKETCH_BATCHES)).alias("batch")
    sketches = (
        events.select("player_id")
        .dropna()
        .select("*", batch)
        .groupBy("batch")
        .agg(
            expr(f"approx_top_k_accumulate(player_id, {capacity})").alias("sketch"),
            count("*").alias("events"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    )
    return (
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        sketches.groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("events").alias("total_events"))
        .select(inline("top").alias("player_id", "estimated_events"), "total_events")
        .where(col("estimated_events") >= 0.75 * min_share * col("total_events"))
    )


def _approx_percentiles(value: Column) -> Column:
    """Estimate percentiles. The sketch cannot order NaN, so treat it as infinity to sort last."""
    fractions = [pct / 100 for pct in PERCENTILES]
    quantiles = percentile_approx(
        nanvl(value, lit(math.inf)), fractions, QUANTILE_ACCURACY
    )
    estimates = (quantiles[index] for index in range(len(fractions)))
    return array(*(when(x == math.inf, F.max(value)).otherwise(x) for x in estimates))
