"""Tag toxic spans with a linear-chain conditional random field (CRF).

The tagger is trained on texts annotated with toxic spans. When only document-level labels are
available, :func:`infer_spans_from_labels` infers the spans first. There is no built-in word list.

A span is a half-open range of zero-based ``start`` and ``end`` offsets, counted in code points.
Words are case-insensitive sequences of letters and digits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    col,
    count_distinct,
    desc,
    sqrt,
    xxhash64,
)

from touchline.llm.crf import LinearChainCrf, fit_crf
from touchline.llm.ragged import RaggedArray
from touchline.llm.selection import sample_labelled_texts
from touchline.llm.tasks import (
    Arrays,
    map_texts,
    compute_text_column,
    with_struct_fields,
)
from touchline.llm.words import TokenizedTexts, mix64
from touchline.sources.scratch import temporary_table

MAX_EXAMPLES = 30_000
MAX_PASSAGES = 20_000
MAX_CUES = 100_000
SPANS = "array<struct<start: bigint, end: bigint>>"

# A stem is a word with a short suffix removed. Inflected forms share a stem, but a long word that
# only has a prefix in common with an insult does not.
_SUFFIX_BYTE_LENGTHS = range(1, 6)
_MIN_STEM_BYTES = 4
_PASSAGE_WORDS = 16
# The lower confidence bound on a cue's toxic rate must exceed the base rate by this fraction of
# the gap between the base rate and 1.
_MIN_LIFT = 0.35
# A candidate that is not the leader of any family must occur in this many families to be a cue.
_MIN_FAMILIES = 5
# Clean passages that the initial tagger scores above this become hard negatives for the final fit.
_HARD_EXAMPLE_THRESHOLD = 0.05


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the index of feature hashes it has weights for."""

    features: pd.Index
    chain: LinearChainCrf

    def tag(self, texts: pa.Array) -> Arrays:
        words = TokenizedTexts.folded(texts)
        probs = self.chain.marginals(
            _lookup_hash_indices(words, _extract_features(words), self.features)
        )
        score = np.zeros(len(texts))
        np.maximum.at(score, words.by_text.rows, probs)
        expected_counts = np.bincount(words.by_text.rows, probs, len(texts))
        return {
            "score": score,
            "toxic_words": expected_counts,
            "spans": _tags_to_spans(words, probs >= 0.5),
        }


def tag_toxic_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``score``, ``toxic_words`` and ``spans``, computed only from each row's full text.

    ``score`` is the maximum marginal probability of any word. Unlike their sum, ``toxic_words``, it
    does not accumulate over a long clean text. Spans cover consecutive words with a toxic
    probability of at least 0.5. Null texts and texts without words score 0, and duplicate rows get
    the same score. Existing columns with these names are replaced. Empty input gives empty output.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    return_type = f"score double, toxic_words double, spans {SPANS}"
    predictions = compute_text_column(
        docs, lambda texts: tagger_bc.value.tag(texts), return_type
    )
    return with_struct_fields(docs, predictions, "score", "toxic_words", "spans")


def fit_tagger_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> Tagger:
    """Fit a tagger on the binary labels of at most ``max_examples`` document ids.

    See :func:`sample_labelled_texts` for how nulls, duplicates and conflicts are handled.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_examples)
    with temporary_table(docs.sparkSession, sample) as examples:
        return fit_tagger(infer_spans_from_labels(examples))


def fit_tagger(annotated_df: DataFrame, max_passages: int = MAX_PASSAGES) -> Tagger:
    """Fit a tagger on ``text`` and ``spans``, treating words that overlap a span as toxic.

    Texts are split into short passages. Training uses at most ``max_passages`` each of toxic
    passages, clean passages, and hard negatives mined with an initial fit. If the training data
    has no toxic words, the tagger predicts no spans.
    """

    def sample_passages(passages: DataFrame) -> pa.Table:
        shuffled_df = passages.select("text", "tags").orderBy(
            xxhash64("text"), "text", "tags"
        )
        return shuffled_df.limit(max_passages).toArrow()

    split_df = map_texts(
        annotated_df.select("text", "spans"),
        _split_into_passages,
        "text string, tags array<boolean>",
    )
    with temporary_table(annotated_df.sparkSession, split_df) as passages:
        clean_df = passages.where(~array_contains("tags", True))
        samples = [
            sample_passages(passages.where(array_contains("tags", True))),
            sample_passages(clean_df),
        ]
        scored_df = tag_toxic_spans(
            clean_df, _fit_on_passages(pa.concat_tables(samples))
        )
        return _fit_on_passages(
            pa.concat_tables(
                [
                    *samples,
                    sample_passages(
                        scored_df.where(f"score > {_HARD_EXAMPLE_THRESHOLD}")
                    ),
                ]
            )
        )


def infer_spans_from_labels(examples: DataFrame) -> DataFrame:
    """Add ``spans`` to texts with a binary ``label``, marking cue words in the toxic texts.

    A candidate cue is a word or stem that occurs mainly in toxic texts. Toxic texts are grouped
    into families by their highest-confidence candidate, the leader. A candidate becomes a cue if
    it is a leader, or is still associated with toxic texts when each family is counted once. A
    heavily duplicated text therefore contributes one cue rather than all its words, and an insult
    that only co-occurs with others is still marked.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    min_toxic_rate = base_rate + _MIN_LIFT * (1 - base_rate)
    toxic_df = examples.where("label = 1")
    with temporary_table(
        examples.sparkSession, _find_candidate_cues(examples, min_toxic_rate)
    ) as candidates:
        cues_bc = _broadcast_index(_select_cues(toxic_df, candidates, min_toxic_rate))

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.folded(texts)
        return _tags_to_spans(
            words,
            (
                _lookup_hash_indices(
                    words, _hash_word_forms(words), cues_bc.value
                ).values
                >= 0
            ).any(axis=1),
        )

    clean_df = examples.where("label = 0").withColumn("spans", array().cast(SPANS))
    return toxic_df.withColumn(
        "spans", compute_text_column(toxic_df, find_cue_spans, SPANS)
    ).unionByName(clean_df)


def _find_candidate_cues(examples: DataFrame, min_toxic_rate: float) -> DataFrame:
    """Return up to :data:`MAX_CUES` word forms, ranked by ``share``.

    ``share`` is the Wilson lower bound on the form's toxic rate, and ``clean`` is the number of
    clean texts that contain it.
    """
    counts = map_texts(
        examples, _count_forms, "form bigint, texts bigint, toxic bigint"
    )
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    return (
        counts.groupBy("form")
        .agg(
            _wilson_lower_bound(toxic_count, text_count).alias("share"),
            (text_count - toxic_count).alias("clean"),
        )
        .where(col("share") >= min_toxic_rate)
        .orderBy(desc("share"), "form")
        .limit(MAX_CUES)
    )


def _select_cues(
    toxic_df: DataFrame, candidates: DataFrame, min_toxic_rate: float
) -> DataFrame:
    ranked_bc = _broadcast_index(
        candidates.orderBy(desc("share"), "form").select("form")
    )

    def pair_with_leader(batch: pa.RecordBatch) -> Arrays:
        words = TokenizedTexts.folded(batch["text"])
        ranks = _distinct_per_text(
            _lookup_hash_indices(words, _hash_word_forms(words), ranked_bc.value),
            absent=-1,
        )
        forms = ranked_bc.value.to_numpy().view(np.int64)[ranks.values]
        return {"form": forms, "leader": forms[ranks.spread(ranks.bounds[:-1])]}

    occurrences = map_texts(
        toxic_df.select("text"), pair_with_leader, "form bigint, leader bigint"
    )
    is_leader = bool_or(col("form") == col("leader")).alias("leads")
    form_stats = occurrences.groupBy("form").agg(
        is_leader, count_distinct("leader").alias("families")
    )
    family_count = col("families")
    meets_toxic_rate = (
        _wilson_lower_bound(family_count, family_count + col("clean")) >= min_toxic_rate
    )
    is_cue = col("leads") | (meets_toxic_rate & (family_count >= _MIN_FAMILIES))
    return form_stats.join(candidates, "form").where(is_cue).select("form")


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _count_forms(batch: pa.RecordBatch) -> Arrays:
    words = TokenizedTexts.folded(batch["text"])
    forms = _distinct_per_text(
        words.by_text.with_values(_hash_word_forms(words)), absent=0
    )
    codes, uniques = pd.factorize(forms.values)
    toxic_counts = np.bincount(codes, forms.spread(batch["label"].to_numpy()))
    return {
        "form": uniques.view(np.int64),
        "texts": np.bincount(codes),
        "toxic": toxic_counts,
    }


def _distinct_per_text(per_word: RaggedArray, absent: int) -> RaggedArray:
    """Return each text's sorted, distinct word-level values, excluding the ``absent`` sentinel."""
    by_text = RaggedArray(
        per_word.values.ravel(), per_word.bounds * per_word.values.shape[1]
    )
    return by_text.where(by_text.values != absent).sorted().runs()[0]


def _broadcast_index(hashes: DataFrame) -> Broadcast[pd.Index]:
    values = hashes.toArrow()[0].drop_null().to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(pd.Index(values))


def _hash_word_forms(words: TokenizedTexts) -> np.ndarray:
    """Hash each word and its stems, using 0 where a stem would be too short."""
    stems = (
        words.stem_hashes(suffix_bytes, _MIN_STEM_BYTES)
        for suffix_bytes in _SUFFIX_BYTE_LENGTHS
    )
    return np.stack([words.hashes, *stems], axis=1)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return each word's feature hashes: a bias term, its forms, and the previous and next word."""
    has_prev = words.by_text.positions > 0
    prev_hashes = np.roll(mix64(words.hashes + 1), 1) * has_prev
    next_hashes = np.roll(mix64(words.hashes + 2) * has_prev, -1)
    return np.column_stack(
        [np.ones_like(prev_hashes), _hash_word_forms(words), prev_hashes, next_hashes]
    )


def _lookup_hash_indices(
    words: TokenizedTexts, hashes: np.ndarray, vocabulary: pd.Index
) -> RaggedArray:
    """Return the ``vocabulary`` indices of each word's hashes (-1 if missing), grouped by text."""
    return words.by_text.with_values(
        vocabulary.get_indexer(hashes.ravel()).reshape(hashes.shape)
    )


def _tags_to_spans(words: TokenizedTexts, is_tagged: np.ndarray) -> pa.Array:
    """Merge consecutive tagged words into character ranges for each text."""
    is_continuation = is_tagged & np.roll(is_tagged, 1) & (words.by_text.positions > 0)
    is_start = is_tagged & ~is_continuation
    is_end = is_tagged & ~np.roll(is_continuation, -1)
    spans = TokenizedTexts(words.utf8, words.starts[is_start], words.ends[is_end])
    ranges = pa.StructArray.from_arrays(spans.character_ranges(), ["start", "end"])
    return spans.by_text.to_lists(ranges)


def _split_into_passages(batch: pa.RecordBatch) -> Arrays:
    words = TokenizedTexts.folded(batch["text"])
    spans = batch["spans"].flatten()
    # Pack the row index into the high 32 bits so that offsets are comparable across texts.
    span_rows = pc.list_parent_indices(batch["spans"]).to_numpy() << 32
    starts, ends = (
        offsets + (words.by_text.rows << 32) for offsets in words.character_ranges()
    )
    num_opened = np.searchsorted(
        np.sort(span_rows + spans.field("start").to_numpy()), ends, "left"
    )
    num_closed = np.searchsorted(
        np.sort(span_rows + spans.field("end").to_numpy()), starts, "right"
    )

    passage_starts = np.flatnonzero(words.by_text.positions % _PASSAGE_WORDS == 0)
    texts = RaggedArray(
        words.utf8.values,
        np.append(words.starts[passage_starts], len(words.utf8.values)),
    )
    tags = RaggedArray(num_opened > num_closed, np.append(passage_starts, len(starts)))
    return {"text": texts.to_binary(), "tags": tags.to_lists()}


def _fit_on_passages(passages: pa.Table) -> Tagger:
    """Fit the CRF using only the bias term and features seen on at least two toxic words."""
    words = TokenizedTexts.folded(passages["text"].combine_chunks())
    tags = passages["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    hashes = _extract_features(words)
    toxic_hashes, counts = np.unique(hashes[tags], return_counts=True)
    features = pd.Index(
        np.union1d(
            np.ones(1, np.uint64), toxic_hashes[(counts >= 2) & (toxic_hashes != 0)]
        )
    )
    if not tags.any():
        return Tagger(
            features, LinearChainCrf(np.array([-np.inf, 0]), np.zeros((2, 2)))
        )
    feature_indices = _lookup_hash_indices(words, hashes, features)
    return Tagger(
        features, fit_crf(feature_indices, tags.astype(np.int64), len(features))
    )
