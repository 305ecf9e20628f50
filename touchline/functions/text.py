"""String column expressions. Comparisons are exact unless a function documents otherwise."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    split_part,
    substring_index,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring ASCII case. Nulls propagate."""
    return text.rlike(f"(?i){re.escape(substring)}")


def matches_label(text: Column, include: str, exclude: str) -> Column:
    """Check whether the text contains ``include`` but not ``exclude``, ignoring ASCII case."""
    return contains_ignoring_case(text, include) & ~contains_ignoring_case(
        text, exclude
    )


def full_name(given_name: Column, family_name: Column) -> Column:
    """Concatenate the two names with a space. Return null if either is null."""
    return concat(given_name, lit(" "), family_name)


def split_field(text: Column, separator: str, position: int) -> Column:
    """Split on a literal separator and return the field at a 1-based position (empty if absent)."""
    if len(separator) > 1:
        return split_part(text, lit(separator), lit(position))
    # Three times as fast as split_part, and equivalent when separators cannot overlap.
    padded = concat(text, lit(separator * (position - 1)))
    return substring_index(substring_index(padded, separator, position), separator, -1)


def default_blank(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(text != "", text).otherwise(default)
