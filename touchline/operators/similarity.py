"""An exact edit-distance join that avoids a cross join.

If a text is split into ``d + 1`` segments, ``d`` edits leave at least one segment unchanged and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore serve
as blocking keys. Oversized groups are split by removing the shared segment, which loses no true
matches, and segmenting the remainder again. Candidate pairs are then verified on their full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    substr,
    when,
    xxhash64,
    zip_with,
)

from touchline.operators.lookups import filter_unmatched, lookup_required
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.sources.scratch import materialize

# Groups with more texts than this on both sides are split further before joining.
MAX_PARTNERS = 32


def find_edit_distance_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return the distinct ``left_text`` and ``right_text`` pairs within ``max_distance``.

    Each input has only its text column. The Levenshtein ``distance`` is measured in code points.
    """
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = levenshtein("left_text", "right_text", max_distance)
    scored_pairs = generate_candidate_pairs(left, right, max_distance).withColumn(
        "distance", distance
    )
    return scored_pairs.where(col("distance") >= 0).distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Generate candidate pairs for :func:`find_edit_distance_pairs`, possibly with duplicates."""
    texts = union_by_name(
        project(
            df,
            is_left=lit(column == "left_text"),
            text=column,
            rest=column,
            group=lit(0),
        )
        for df, column in ((left, "left_text"), (right, "right_text"))
    )
    candidates = []
    while True:
        segments = materialize(_explode_segments(texts, max_distance))
        oversized = materialize(_find_oversized_groups(segments))
        left_df = project(segments.where("is_left"), "group", left_text="text")
        right_df = project(segments.where("NOT is_left"), "group", right_text="text")
        candidates.append(
            filter_unmatched(left_df, oversized, "group")
            .join(right_df, "group")
            .drop("group")
        )
        if oversized.isEmpty():
            return union_by_name(candidates)
        prefix_len = col("head")
        suffix_len = col("tail")
        trimmed_rest = substr(
            "rest", prefix_len + 1, F.length("rest") - prefix_len - suffix_len
        )
        oversized_rows = lookup_required(segments, oversized, "group")
        texts = project(
            oversized_rows, "is_left", "text", "group", rest=trimmed_rest
        ).distinct()


def _explode_segments(texts: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per segment, removing the segment from ``rest`` and hashing it into ``group``.

    The left side emits its segments as they are. The right side enumerates every possible length
    of a matching text and every shift allowed by the edits before and after the segment.
    """
    max_offset = when(col("is_left"), 0).otherwise(max_distance)
    offsets = explode(sequence(-max_offset, max_offset))
    rest, part, length_diff, shift = map(col, ("rest", "part", "stretch", "shift"))
    length = F.length(rest) - length_diff
    start, end = (
        floor(length * index / (max_distance + 1)).cast("int") + shift
        for index in (part, part + 1)
    )
    alignments = (
        texts.withColumn("part", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .where(
            (F.abs(shift) <= part) & (F.abs(length_diff - shift) <= max_distance - part)
        )
        .where((length >= 0) & (start >= 0) & (end <= F.length(rest)))
    )
    return project(
        alignments,
        "is_left",
        "text",
        group=xxhash64("group", length, part, substr(rest, start + 1, end - start)),
        rest=concat(F.left(rest, start), substr(rest, end + 1)),
        shortened=end > start,
    )


def _find_oversized_groups(segments: DataFrame) -> DataFrame:
    """Return the groups to split, with the common prefix and suffix lengths of their ``rest``.

    The lengths are returned as ``head`` and ``tail``. Groups keyed on an empty segment are
    excluded, since they have almost no text left to split on.
    """
    rest = col("rest")
    reversed_rest = reverse("rest")
    groups = (
        segments.where("shortened")
        .groupBy("group")
        .agg(
            least(count_if("is_left"), count_if(~col("is_left"))).alias("partners"),
            array(F.min(rest), F.max(rest)).alias("forwards"),
            array(F.min(reversed_rest), F.max(reversed_rest)).alias("backwards"),
            F.min(F.length(rest)).alias("shortest"),
        )
    )
    prefix_len = _common_prefix_length(col("forwards"))
    suffix_len = least(
        _common_prefix_length(col("backwards")), col("shortest") - prefix_len
    )
    return project(
        groups.where(col("partners") > MAX_PARTNERS),
        "group",
        head=prefix_len,
        tail=suffix_len,
    )


def _common_prefix_length(pair: Column) -> Column:
    first, second = (regexp_extract_all(pair[i], lit("(?s)."), 0) for i in (0, 1))
    char_matches = zip_with(first, second, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(char_matches, False), False).cast("int") - 1
