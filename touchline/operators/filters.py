"""Helpers for building multi-column filter predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return any_of(col(name).isNull() for name in columns)
