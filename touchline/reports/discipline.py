"""Page 4: disciplinary card reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.model.interface import Model
from touchline.model.vocabulary import RED, SECOND_YELLOW, YELLOW
from touchline.operators.aggregates import pivot_counts, unpivot_shares
from touchline.reports.measures import CARD_MEASURES, evaluate

_CARD_TYPES = {
    "yellow_cards": YELLOW,
    "second_yellow_cards": SECOND_YELLOW,
    "red_cards": RED,
}


def cards_by_year(model: Model) -> DataFrame:
    """Count cards of each type by year and source. The total includes cards with a null type."""
    return evaluate(
        model, [*CARD_MEASURES, "total_cards"], ["edition_year", "source_tag"]
    )


def cards_by_source(model: Model) -> DataFrame:
    """Return the total card count and year range for each source."""
    yearly_counts = evaluate(model, ["total_cards"], ["edition_year", "source_tag"])
    return yearly_counts.groupBy("source_tag").agg(
        F.min("edition_year").alias("first_year"),
        F.max("edition_year").alias("last_year"),
        F.sum("total_cards").alias("total_cards"),
    )


def cards_by_team(model: Model) -> DataFrame:
    """Count the cards received by each booked team, pivoted by card type."""
    pivot_columns = {**_CARD_TYPES, "untyped_cards": None}
    counts = model.per_team(
        lambda source_model: pivot_counts(
            source_model.fact_bookings, "team_name", "card_type", pivot_columns
        )
    )
    return counts.withColumn("total_cards", sum(col(name) for name in pivot_columns))


def card_distribution(model: Model) -> DataFrame:
    """Return one row for each of the three card types, with its count and share of typed cards."""
    output_columns = ("card_type", "card_count", "card_share")
    return unpivot_shares(
        evaluate(model, CARD_MEASURES), (), _CARD_TYPES, output_columns
    )
