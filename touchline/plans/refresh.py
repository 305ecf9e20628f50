"""Write the datasets for the seven report pages from the published model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from touchline.model.interface import Model
from touchline.model.stored import load_published_model
from touchline.operators.merges import union_with_tag
from touchline.plans.transforms import open_warehouse
from touchline.reports import (
    deep_dive,
    discipline,
    editions,
    match_explorer,
    overview,
    penalties,
    teams,
)
from touchline.reports.measures import (
    CARD_MEASURES,
    PENALTY_GOAL_MEASURES,
    RECORD_MEASURES,
    with_subtotals,
)
from touchline.session import run_concurrently
from touchline.sources.store import Snapshot, TableFiles, TableStore

# Maps each dataset name to its page number and builder function.
DATA_SETS: dict[str, tuple[int, Callable[[Model], DataFrame]]] = {
    "overview_kpis": (1, overview.kpis),
    "goals_by_year": (1, overview.goals_by_year),
    "top_teams_by_wins": (1, overview.top_teams_by_wins),
    "matches_by_host": (1, overview.matches_by_host),
    "team_summary": (2, teams.summary),
    "team_result_split": (2, teams.result_split),
    "editions_won": (2, teams.editions_won),
    "top_shootout_teams": (3, penalties.top_shootout_teams),
    "penalty_trend": (3, penalties.trend),
    "cards_by_year": (4, discipline.cards_by_year),
    "cards_by_team": (4, discipline.cards_by_team),
    "card_distribution": (4, discipline.card_distribution),
    "edition_awards": (5, editions.awards),
    "edition_spotlight": (5, editions.spotlight),
    "match_quality": (6, deep_dive.match_quality),
    "xg_vs_goals": (6, deep_dive.xg_vs_goals),
    "top_players_by_value": (6, deep_dive.top_players_by_value),
    "referees_by_cards": (6, deep_dive.referees_by_cards),
    "venue_details": (6, deep_dive.venue_details),
    "match_centre": (7, match_explorer.match_centre),
    "match_timeline": (7, match_explorer.timeline),
    "match_team_comparison": (7, match_explorer.team_comparison),
}

# Counts shared by several datasets, keyed by the finest grain that any of them needs.
SHARED_COUNTS = {
    ("source_tag", "tournament_id"): (
        "matches_played",
        "goals_scored",
        *PENALTY_GOAL_MEASURES,
        *CARD_MEASURES,
        "total_cards",
    ),
    ("team_name", "penalty_shootout"): (*RECORD_MEASURES, "shootout_matches"),
    ("team_name",): ("titles",),
}


def write_data_sets(model: Model, store: TableStore) -> Snapshot:
    """Replace all datasets atomically, so that every page reflects the same model version."""
    preaggregated_model = with_subtotals(model, SHARED_COUNTS)

    def stage_data_set(name: str) -> TableFiles:
        _, builder = DATA_SETS[name]
        return store.stage(name, builder(preaggregated_model))

    staged = run_concurrently(store.spark, stage_data_set, DATA_SETS)
    return store.snapshot().commit(staged)


def refresh_report(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the report datasets and return the page number and stored row count of each.

    The input folder is read only to build a model when no warehouse is given.
    """
    warehouse = open_warehouse(spark, input_dir, warehouse_dir)
    snapshot = write_data_sets(load_published_model(warehouse), warehouse.reports)
    counts = {
        name: snapshot.read(name).agg(
            lit(page).alias("page_number"), count("*").alias("row_count")
        )
        for name, (page, _) in DATA_SETS.items()
    }
    return union_with_tag(counts, "dataset_name")
