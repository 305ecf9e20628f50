"""Utilities for validating and maintaining the team alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct

from touchline.functions.text import ascii_lower
from touchline.model import dimensions
from touchline.model.inputs import RawTables
from touchline.model.vocabulary import HISTORY
from touchline.operators.graph import resolve_chains
from touchline.operators.lookups import left_join_dimension
from touchline.operators.projections import project
from touchline.operators.similarity import find_edit_distance_pairs
from touchline.sources.scratch import materialize


def resolve_aliases(aliases_df: DataFrame) -> DataFrame:
    """Resolve each alias to its final name. The model follows one hop, so longer chains need fixing."""
    resolved_df = resolve_chains(
        project(aliases_df, source="source_name", target="canonical_name")
    )
    return project(
        resolved_df,
        source_name="source",
        final_name="end",
        hops="hops",
        never_ends=col("end").isNull(),
    )


def suggest_aliases(raw: RawTables, max_distance: int = 2) -> DataFrame:
    """Suggest the closest historical name for each current team with no historical match.

    Names are compared by edit distance, ignoring ASCII case. A suggestion indicates an unmapped
    spelling variant; a null suggestion indicates a new team.
    """
    names_df = materialize(
        dimensions.get_team_candidates(raw)
        .groupBy("team_name")
        .agg(bool_or(col("source_tag") == HISTORY).alias("is_past"))
        .withColumn("folded", ascii_lower(col("team_name")))
    )
    unmatched_df = project(
        names_df.where(~col("is_past")), "team_name", left_text="folded"
    )
    historical_df = (
        names_df.where("is_past")
        .groupBy(col("folded").alias("right_text"))
        .agg(F.min("team_name").alias("name"), count("*").alias("spellings"))
    )
    pairs_df = find_edit_distance_pairs(
        unmatched_df.select("left_text").distinct(),
        historical_df.select("right_text"),
        max_distance,
    )
    nearest_df = (
        left_join_dimension(pairs_df, historical_df, "right_text")
        .groupBy("left_text")
        .agg(
            F.min(struct("distance", "name")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return project(
        left_join_dimension(unmatched_df, nearest_df, "left_text"),
        "team_name",
        suggested_name="best.name",
        edit_distance="best.distance",
        candidates=coalesce("candidates", lit(0)),
    )
