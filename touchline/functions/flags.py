"""Column expressions that map source-specific flags and labels to standard values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when


def decode_flag(flag: Column, true_value: int | str = 1) -> Column:
    """Return true for ``true_value``, null for null and false otherwise."""
    return flag == true_value


def is_present(value: Column, non_empty: bool = False) -> Column:
    """Check that ``value`` is non-null and, with ``non_empty``, not ``''``. Never returns null."""
    return value.isNotNull() & (value != "") if non_empty else value.isNotNull()


def classify(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    (first_label, first_condition), *remaining_rules = rules.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(
    label: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Recode labels with a small static mapping, using ``default`` for unmapped labels."""
    lookup_map = create_map(*(lit(text) for pair in mapping.items() for text in pair))
    return coalesce(try_element_at(lookup_map, label), lit(default))
