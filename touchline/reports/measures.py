"""Named measures that can be evaluated with arbitrary grouping and filters.

A measure is an aggregate over one fact table. It can be grouped and filtered by that table's
columns, the team's ``confederation_name``, the edition's ``edition_year`` or ``host_country``, and
the match's ``match_date``, ``stage_name``, ``stadium_name`` or ``city``.
Goals, cards, statistics and awards are attributed to their own team, matches to both teams,
and titles to the winner.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from touchline.model.inputs import filter_by_source
from touchline.model.interface import Model
from touchline.model.matches import MATCH_KEY, build_match_sides
from touchline.model.vocabulary import (
    CURRENT,
    DRAW,
    HISTORY,
    HOME,
    LOSS,
    RED,
    SECOND_YELLOW,
    WIN,
    YELLOW,
)
from touchline.operators.aggregates import drill_across
from touchline.operators.filters import all_of, any_null
from touchline.operators.lookups import (
    Keys,
    left_join_dimension,
    extend,
    filter_matched,
    to_key_list,
)
from touchline.operators.merges import union_by_name
from touchline.sources.scratch import materialize

Filters = Mapping[str, Collection]

MATCH_SCORE = "concat(home_score, ' - ', away_score)"


def titles(model: Model) -> DataFrame:
    """Return editions whose winner is in ``dim_team``, with the winner as ``team_name``."""
    edition_winners = model.dim_tournament.withColumnRenamed("winner", "team_name")
    return filter_matched(edition_winners, model.dim_team, "team_name")


_FACTS: dict[str, Callable[[Model], DataFrame]] = {
    "sides": lambda model: build_match_sides(model.fact_matches),
    "current_sides": lambda model: build_match_sides(model.fact_match_detail),
    "titles": titles,
    "goals": lambda model: model.fact_goals,
    "cards": lambda model: model.fact_bookings,
    "awards": lambda model: model.fact_awards,
    "statistics": lambda model: model.fact_team_stats,
}


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over one fact table. On empty input, counts are 0 and other measures null.

    A measure with a ``source`` counts only that source's rows. When evaluated on its own, it does
    not read other sources.
    """

    fact: str
    formula: str
    is_count: bool = False
    source: str | None = None


def _count_measure(
    fact: str, condition: str = "true", source: str | None = None
) -> Measure:
    source_predicate = f" AND source_tag = '{source}'" if source else ""
    return Measure(
        fact, f"count_if({condition}{source_predicate})", is_count=True, source=source
    )


# In facts with one row per match side, `counts_match` is true for one side per match and group.
MEASURES = {
    "matches_played": _count_measure("sides", "counts_match"),
    "current_matches_played": _count_measure("sides", "counts_match", CURRENT),
    "wins": _count_measure("sides", f"outcome = '{WIN}'"),
    "draws": _count_measure("sides", f"counts_match AND outcome = '{DRAW}'"),
    "losses": _count_measure("sides", f"outcome = '{LOSS}'"),
    "shootout_matches": _count_measure("sides", "counts_match AND penalty_shootout"),
    "match_score": Measure(
        "sides", f"if(count_if(counts_match) = 1, max({MATCH_SCORE}), NULL)"
    ),
    "titles": _count_measure("titles"),
    "goals_scored": _count_measure("goals", "NOT own_goal"),
    "in_play_penalty_goals": _count_measure("goals", "penalty", HISTORY),
    "shootout_goals": _count_measure("goals", "penalty", CURRENT),
    "yellow_cards": _count_measure("cards", f"card_type = '{YELLOW}'"),
    "second_yellow_cards": _count_measure("cards", f"card_type = '{SECOND_YELLOW}'"),
    "red_cards": _count_measure("cards", f"card_type = '{RED}'"),
    "total_cards": _count_measure("cards"),
    "awards": _count_measure("awards"),
    "avg_possession": Measure("statistics", "avg(possession_pct)"),
    "avg_shots_per_match": Measure(
        "statistics", "try_divide(sum(total_shots), count(DISTINCT match_id))"
    ),
    "avg_xg_per_match": Measure(
        "current_sides", "avg(if(counts_match, home_xg + away_xg, NULL))"
    ),
    "total_xg": Measure(
        "current_sides", "sum(if(counts_match, home_xg + away_xg, NULL))"
    ),
    "total_actual_goals": Measure(
        "current_sides", "sum(if(counts_match, home_score + away_score, NULL))"
    ),
}

RECORD_MEASURES = ("matches_played", "wins", "draws", "losses")
PENALTY_GOAL_MEASURES = ("in_play_penalty_goals", "shootout_goals")
CARD_MEASURES = ("yellow_cards", "second_yellow_cards", "red_cards")

_TEAM_ATTRIBUTES = {"team_name", "confederation_name"}
_EDITION_ATTRIBUTES = {"edition_year", "host_country"}
_MATCH_ATTRIBUTES = {"match_date", "stage_name", "stadium_name", "city"}
_TEAM_NAME_DEPENDENT_ATTRIBUTES = _TEAM_ATTRIBUTES | {
    "opponent_name",
    "home_team",
    "away_team",
}
_SIDE_ATTRIBUTES = _TEAM_ATTRIBUTES | {
    "side",
    "opponent_name",
    "goals_for",
    "goals_against",
    "outcome",
}


def evaluate(
    model: Model,
    measure_names: Sequence[str],
    by: Keys = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate the measures for each group present in any of their fact tables.

    Returns a single row if ``by`` is empty. ``filters`` maps attributes to their allowed values.
    Each fact table is aggregated separately first to prevent fan-out between different grains.
    """
    group_keys = to_key_list(by)
    aggregates = _aggregate_facts(model, measure_names, group_keys, filters or {})
    return _fill_missing_counts(
        drill_across(aggregates, group_keys), measure_names
    ).select(*group_keys, *measure_names)


def evaluate_per_member(
    dimension_df: DataFrame, key: str, model: Model, measure_names: Sequence[str]
) -> DataFrame:
    """Add the given measures to every dimension row, including members with no fact rows."""
    return _fill_missing_counts(
        extend(dimension_df, key, evaluate(model, measure_names, key)), measure_names
    )


def with_subtotals(
    model: Model, measures_by_grain: Mapping[tuple[str, ...], Sequence[str]]
) -> Model:
    """Return a copy of the model with the given counts pre-aggregated and materialized per grain.

    :func:`evaluate` rolls up these subtotals instead of rescanning a fact table whenever they
    contain all the requested measures and columns.
    """
    if non_count_measures := [
        name
        for names in measures_by_grain.values()
        for name in names
        if not MEASURES[name].is_count
    ]:
        raise ValueError(
            f"Only counts can be added up, not {', '.join(non_count_measures)}"
        )
    model_copy = copy(model)
    model_copy.subtotals = [
        materialize(union_by_name(_aggregate_facts(model, names, list(by), {})))
        for by, names in measures_by_grain.items()
    ]
    return model_copy


def with_attributes(
    model: Model, df: DataFrame, attributes: Collection[str]
) -> DataFrame:
    """Join any requested team, match and edition attributes that are missing from the fact rows.

    Every fact table is skewed toward the current edition, so its rows get their edition attributes
    through a broadcast join to avoid a shuffle.
    """
    missing_columns = set(attributes) - set(df.columns)
    if missing_columns & _TEAM_ATTRIBUTES:
        df = left_join_dimension(df, model.dim_team, "team_name")
    if match_columns := sorted(missing_columns & _MATCH_ATTRIBUTES):
        df = left_join_dimension(
            df, model.fact_matches.select(*MATCH_KEY, *match_columns), MATCH_KEY
        )
    if edition_columns := sorted(missing_columns & _EDITION_ATTRIBUTES):
        editions = model.dim_tournament.select("tournament_id", *edition_columns)
        # Edition IDs are unique, so this broadcasts at most one row.
        current_id = model.settings.current_edition.tournament_id
        current_edition = broadcast(editions.where(col("tournament_id") == current_id))
        is_historical = col("source_tag") == HISTORY
        historical_df = left_join_dimension(
            df.where(is_historical), editions, "tournament_id"
        )
        df = union_by_name(
            [
                historical_df,
                df.where(~is_historical).join(current_edition, "tournament_id", "left"),
            ]
        )
    return df


def with_edition(model: Model, aggregated_df: DataFrame, *attributes: str) -> DataFrame:
    """Join edition attributes to rows already aggregated by ``tournament_id``."""
    editions = model.dim_tournament.select("tournament_id", *attributes)
    return left_join_dimension(aggregated_df, editions, "tournament_id")


def _aggregate_facts(
    model: Model, measure_names: Sequence[str], by: list[str], filters: Filters
) -> list[DataFrame]:
    """Return one aggregate per fact table that needs a scan, plus one for all usable subtotals."""
    names_by_fact: dict[str, list[str]] = {}
    for name in measure_names:
        names_by_fact.setdefault(MEASURES[name].fact, []).append(name)
    aggregates, subtotal_dfs = [], []
    for fact_measure_names in names_by_fact.values():
        if (
            subtotals := _find_subtotals(model, fact_measure_names, by, filters)
        ) is None:
            aggregates.append(_aggregate_fact(model, fact_measure_names, by, filters))
        else:
            subtotal_dfs.append(subtotals)
    if subtotal_dfs:
        aggregates.append(_sum_counts(union_by_name(subtotal_dfs), by))
    return aggregates


def _aggregate_fact(
    model: Model, measure_names: list[str], by: list[str], filters: Filters
) -> DataFrame:
    """Aggregate one fact table. Counts are additive, so compute them before the edition join."""
    measures = [MEASURES[name] for name in measure_names]
    edition_columns = sorted({*by, *filters} & _EDITION_ATTRIBUTES)
    if edition_columns and all(measure.is_count for measure in measures):
        group_keys = sorted({"tournament_id", *by} - _EDITION_ATTRIBUTES)
        pre_join_filters = {
            name: values
            for name, values in filters.items()
            if name not in edition_columns
        }
        post_join_filters = {
            name: values for name, values in filters.items() if name in edition_columns
        }
        (edition_counts,) = _aggregate_facts(
            model, measure_names, group_keys, pre_join_filters
        )
        joined_df = with_edition(model, edition_counts, *edition_columns)
        return _sum_counts(
            _apply_filters(joined_df, post_join_filters).select(*by, *measure_names), by
        )

    def aggregate(source_model: Model) -> DataFrame:
        agg_exprs = (expr(MEASURES[name].formula).alias(name) for name in measure_names)
        return (
            _get_filtered_fact_rows(source_model, measures, by, filters)
            .groupBy(*by)
            .agg(*agg_exprs)
        )

    other_referenced_columns = ({*by} - {"team_name"}) | {*filters}
    # Titles join to teams by name; all other facts join by team key.
    if (
        "team_name" in by
        and not other_referenced_columns & _TEAM_NAME_DEPENDENT_ATTRIBUTES
        and measures[0].fact != "titles"
    ):
        return model.per_team(aggregate)
    return aggregate(model)


def _find_subtotals(
    model: Model, measure_names: list[str], by: list[str], filters: Filters
) -> DataFrame | None:
    """Return materialized subtotals that roll up to the given measures of one fact, or None."""
    measures = [MEASURES[name] for name in measure_names]
    required_columns = {*measure_names, *by, *filters}
    if any(measure.source for measure in measures):
        required_columns.add("source_tag")
    for subtotals in model.subtotals:
        columns = set(subtotals.columns)
        # A match counts for both of its teams, so rolling up across sides would double-count it.
        if required_columns <= columns and (columns & _SIDE_ATTRIBUTES) <= {*by}:
            fact_subtotals = subtotals.where(~any_null(measure_names))
            return _apply_filters(
                _filter_to_shared_source(fact_subtotals, measures), filters
            ).select(*by, *measure_names)
    return None


def _sum_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in counts.columns if name not in by)
    return counts.groupBy(*by).agg(*sum_exprs)


def _filter_to_shared_source(df: DataFrame, measures: list[Measure]) -> DataFrame:
    """Filter to one source if all measures are restricted to it; otherwise return all rows."""
    sources = {measure.source for measure in measures}
    return (
        filter_by_source(df, *sources)
        if len(sources) == 1 and None not in sources
        else df
    )


def _get_filtered_fact_rows(
    model: Model, measures: list[Measure], group_keys: list[str], filters: Filters
) -> DataFrame:
    df = _filter_to_shared_source(_FACTS[measures[0].fact](model), measures)
    df = _apply_filters(with_attributes(model, df, [*group_keys, *filters]), filters)
    if "side" in df.columns:
        df = df.withColumn("counts_match", _is_counted_side(group_keys, filters))
    return df


def _apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    predicates = [col(name).isin(list(values)) for name, values in filters.items()]
    return df.where(all_of(predicates)) if predicates else df


def _is_counted_side(group_keys: list[str], filters: Filters) -> Column:
    """Flag one side of each match per group. The two common cases avoid a shuffle."""
    is_home = col("side") == HOME
    side_columns = {*group_keys, *filters} & _SIDE_ATTRIBUTES
    if not side_columns:
        return is_home
    if "team_name" in group_keys and side_columns <= _TEAM_ATTRIBUTES:
        return is_home | ~col("team_name").eqNullSafe(col("opponent_name"))
    return (
        row_number().over(Window.partitionBy(*MATCH_KEY, *group_keys).orderBy("side"))
        == 1
    )


def _fill_missing_counts(df: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    count_columns = [name for name in measure_names if MEASURES[name].is_count]
    return df.fillna(0, count_columns) if count_columns else df
