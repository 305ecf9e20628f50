"""Drop or sample a small subset of documents without shuffling the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from touchline.llm.key_filter import might_contain_key
from touchline.operators.lookups import filter_matched, filter_unmatched
from touchline.operators.merges import union_by_name


def text_key() -> Column:
    """Return a 64-bit hash of ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_key")


def drop_documents(
    docs: DataFrame, drop_keys: DataFrame, but_one_of: DataFrame | None = None
) -> DataFrame:
    """Remove the rows of ``docs`` that match ``drop_keys`` on ``doc_id`` and ``text_key``.

    One row is retained for each key that is also in ``but_one_of``. Both ``docs`` and ``drop_keys``
    are read more than once.
    """
    join_key = struct("doc_id", "text_key").alias("name")
    keyed = docs.select(
        struct("doc_id", text_key()).alias("name"), struct("*").alias("row")
    )
    is_candidate = might_contain_key(xxhash64("name"), drop_keys, xxhash64(join_key))
    candidates = keyed.where(is_candidate)
    retained_dfs = [
        keyed.where(~is_candidate),
        filter_unmatched(candidates, drop_keys.select(join_key).distinct(), "name"),
    ]
    if but_one_of is not None:
        to_deduplicate = filter_matched(candidates, but_one_of.select(join_key), "name")
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        retained_dfs.append(to_deduplicate.groupBy("name").agg(canonical_row))
    return union_by_name(retained_dfs).select("row.*")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs for at most ``max_examples`` labelled ids.

    Ids are sampled by hash, so the result is deterministic. Null ids and labels are excluded.
    Conflicting labels for an id are resolved by majority vote, with ties going to 1.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg(label_col) >= 0.5).cast("int").alias("label")
    )
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
