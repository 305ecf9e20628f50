"""ML models for the current edition: match outcomes, expected goals, market values and styles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    months_between,
    pmod,
    signum,
    when,
)

from touchline.analytics.learning import (
    finite_or_null,
    fit_classifier,
    fit_clusters,
    fit_regression,
)
from touchline.functions.parsing import parse_date
from touchline.model.inputs import RawTables
from touchline.model.interface import Model
from touchline.model.matches import explode_sides, team_column, build_match_sides
from touchline.model.vocabulary import MATCH_STATISTICS, SIDES
from touchline.operators.filters import any_null
from touchline.operators.lookups import (
    left_join_dimension,
    extend,
    lookup_required,
    lookup_roles,
)
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize

# A team's form is its mean goal margin, shrunk towards 0 by adding this many pseudo-draws.
FORM_SMOOTHING_MATCHES = 5

POSITIONS = ("GK", "DEF", "MID", "FWD")
PLAUSIBLE_AGE_RANGE = (15, 45)
PEAK_AGE = 27
MARKET_VALUE_FOLDS = 4
# Bounds on the predicted log value, which keep the estimate positive and finite.
LOG_VALUE_RANGE = (0, 50)

NUM_STYLE_CLUSTERS = 4
STYLE_FEATURES = {
    "avg_possession": "possession_pct",
    "avg_shots": "total_shots",
    "avg_corners": "corners",
    "avg_fouls": "fouls",
    "avg_offsides": "offsides",
}


def predict_match_outcomes(model: Model) -> DataFrame:
    """Predict home, draw and away probabilities for knockout-stage and undated matches.

    The classifier is trained on matches dated before the knockout stage, using team differences
    in rating, ranking, squad value and form. A predicted match contributes only its teams.
    """
    is_early = _is_before_cutoff(col("match_date"), model.settings.knockout_start)
    margin = col("home_score") - col("away_score")
    matches_df = project(
        model.fact_match_detail,
        "match_id",
        "home_team",
        "away_team",
        is_early=is_early,
        home_margin=when(is_early, margin),
        away_margin=when(is_early, -margin),
    )
    strengths_df = materialize(
        _build_team_strength_features(model, model.fact_match_detail.where(is_early))
    )
    feature_diffs = {
        name: col(f"home_{name}") - col(f"away_{name}")
        for name in ("elo_rating", "ranking_pre_tournament", "squad_value")
    }
    feature_diffs["form"] = _leave_one_out_form("home") - _leave_one_out_form("away")
    enriched_df = lookup_roles(matches_df, strengths_df, "team", SIDES)
    features_df = materialize(
        project(enriched_df, "match_id", "is_early", "home_margin", **feature_diffs)
    )

    train_df = features_df.where(col("home_margin").isNotNull())
    p_home, p_draw, p_away = fit_classifier(
        train_df, list(feature_diffs), 1 - signum("home_margin"), 3
    )
    scoring_df = features_df.where(~col("is_early"))
    return project(scoring_df, "match_id", p_home=p_home, p_draw=p_draw, p_away=p_away)


def predict_expected_goals(raw: RawTables, cutoff: date) -> DataFrame:
    """Predict expected goals (xG) from match statistics alone, for each side that has them.

    The regression is trained on the source's xG values for matches dated before ``cutoff``.
    """
    stats_df = (
        raw["cur_team_stats"]
        .groupBy("match_id", "team_id")
        .agg(*(avg(finite_or_null(col(name))).alias(name) for name in MATCH_STATISTICS))
    )
    match_sides_df = project(
        explode_sides(raw["cur_matches"]),
        "match_id",
        "side",
        team_id=team_column("team_id"),
        in_training=team_column("xg").isNotNull()
        & _is_before_cutoff(parse_date(col("match_date")), cutoff),
        source_xg=team_column("xg"),
    )
    features_df = materialize(
        lookup_required(match_sides_df, stats_df, ["match_id", "team_id"])
    )
    prediction = fit_regression(
        features_df.where("in_training"), MATCH_STATISTICS, col("source_xg")
    )
    passthrough_cols = ("match_id", "side", "in_training", "source_xg")
    return project(
        features_df, *passthrough_cols, estimated_xg=greatest(prediction, lit(0.0))
    )


def predict_market_values(model: Model) -> DataFrame:
    """Predict each player's market value from player and team attributes.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds, so
    they can be compared with actual values without target leakage.
    """
    features = _build_player_features(model.settings.current_edition.start_date)
    passthrough_cols = ("raw_player_id", "market_value_eur")
    players_df = left_join_dimension(
        model.dim_player, model.dim_team_attributes, "team_name"
    )
    fold_id = pmod(F.hash("raw_player_id"), lit(MARKET_VALUE_FOLDS))
    features_df = materialize(
        project(players_df, *passthrough_cols, fold=fold_id, **features), "fold"
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = features_df.where(
            (col("fold") != fold) & (col("market_value_eur") > 0)
        )
        log_value = fit_regression(train_df, list(features), ln("market_value_eur"))
        scored_df = project(
            features_df.where(col("fold") == fold),
            *passthrough_cols,
            log_value=log_value,
        )
        prediction = exp(_clamp(col("log_value"), *LOG_VALUE_RANGE))
        return project(scored_df, *passthrough_cols, estimated_value_eur=prediction)

    return union_by_name(
        run_concurrently(
            features_df.sparkSession, predict_fold, range(MARKET_VALUE_FOLDS)
        ).values()
    )


def cluster_teams_by_style(model: Model) -> DataFrame:
    """Return average statistics and a playing style cluster for each team with no null averages."""
    averages_df = model.fact_team_stats.groupBy("team_name").agg(
        *(avg(statistic).alias(name) for name, statistic in STYLE_FEATURES.items())
    )
    teams_df = materialize(averages_df.where(~any_null(STYLE_FEATURES)))
    style_id = fit_clusters(
        teams_df, list(STYLE_FEATURES), "team_name", NUM_STYLE_CLUSTERS
    )
    return teams_df.withColumn("style_id", style_id)


def _build_team_strength_features(
    model: Model, train_matches_df: DataFrame
) -> DataFrame:
    squad_values_df = model.dim_player.groupBy("team_name").agg(
        avg(ln("market_value_eur")).alias("squad_value")
    )
    margin = col("goals_for") - col("goals_against")
    results_df = (
        build_match_sides(train_matches_df)
        .groupBy("team_name")
        .agg(F.sum(margin).alias("total_margin"), count(margin).alias("results"))
    )
    teams_df = model.dim_team_attributes.select(
        "team_name", "elo_rating", "ranking_pre_tournament"
    )
    return extend(teams_df, "team_name", squad_values_df, results_df).withColumnRenamed(
        "team_name", "team"
    )


def _leave_one_out_form(side: str) -> Column:
    """Compute a side's form from its other training matches to avoid target leakage."""
    current_margin = col(f"{side}_margin")
    total_margin = col(f"{side}_total_margin") - coalesce(current_margin, lit(0))
    match_count = col(f"{side}_results") - current_margin.isNotNull().cast("int")
    return coalesce(total_margin / (match_count + FORM_SMOOTHING_MATCHES), lit(0.0))


def _build_player_features(as_of_date: date) -> dict[str, Column]:
    age = _clamp(
        months_between(lit(as_of_date), "date_of_birth") / 12, *PLAUSIBLE_AGE_RANGE
    )
    return {
        "age": age,
        "squared_years_from_peak": (age - PEAK_AGE) ** 2,
        "log_caps": log1p("caps"),
        "log_goals": log1p("career_goals"),
        "height_cm": col("height_cm"),
        "elo_rating": col("elo_rating"),
        "ranking": col("ranking_pre_tournament"),
        **{
            f"plays_{position}": col("player_position") == position
            for position in POSITIONS
        },
    }


def _is_before_cutoff(date_col: Column, cutoff: date) -> Column:
    return coalesce(date_col < cutoff, lit(False))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
