"""Report page 2: team records. A filter on ``team_name`` is pushed down to the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from touchline.model.interface import Model
from touchline.model.vocabulary import DRAW, LOSS, WIN
from touchline.operators.aggregates import count_by, unpivot_shares
from touchline.operators.lookups import extend, lookup_required
from touchline.reports.measures import RECORD_MEASURES, evaluate_per_member, titles


def summary(model: Model) -> DataFrame:
    """Return match, win, draw, loss and title counts for each team.

    Two teams merged under one name may have played each other. That counts as one match, with
    either a win and a loss, or a draw.
    """
    teams = model.dim_team.select("team_name")
    return evaluate_per_member(teams, "team_name", model, [*RECORD_MEASURES, "titles"])


def result_split(model: Model) -> DataFrame:
    """Return three rows per team with the count and share of its wins, draws and losses."""
    outcomes = {"wins": WIN, "draws": DRAW, "losses": LOSS}
    outcome_counts = evaluate_per_member(
        model.dim_team, "team_name", model, list(outcomes)
    )
    output_columns = ("outcome", "match_count", "outcome_share")
    return unpivot_shares(outcome_counts, "team_name", outcomes, output_columns)


def editions_won(model: Model) -> DataFrame:
    """Return each edition that has a known winner, with the winner's total title count."""
    winners = titles(model)
    joined = lookup_required(
        winners, count_by(winners, "team_name", "titles"), "team_name"
    )
    return joined.select(
        "tournament_id", "team_name", "edition_year", "host_country", "titles"
    )


def profile(model: Model) -> DataFrame:
    """Enrich each team with attributes and squad stats from the current source, where available."""
    attributes = model.dim_team_attributes.drop("team_code")
    squad_stats = model.dim_player.groupBy("team_name").agg(
        count("*").alias("squad_size"),
        F.sum("market_value_eur").alias("squad_value_eur"),
        avg("caps").alias("avg_caps"),
    )
    current_attributes = attributes.select(lit(True).alias("in_current"), "*")
    teams = extend(model.dim_team, "team_name", current_attributes, squad_stats)
    return teams.fillna({"in_current": False, "squad_size": 0})
