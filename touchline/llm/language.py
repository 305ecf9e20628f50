"""Language identification using rank-order n-gram profiles.

A profile ranks the most frequent character n-grams. Each text is assigned the language whose
profile is closest to its own by out-of-place distance: the sum of the differences between each
n-gram's rank in the text and in the language (Cavnar and Trenkle, "N-gram-based text
categorization", 1994). N-grams are one to three characters from lowercased, space-padded words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from touchline.llm.ragged import RaggedArray
from touchline.llm.tasks import (
    Arrays,
    map_texts,
    compute_text_column,
    with_struct_fields,
)

UNDETERMINED = "und"
PROFILE_SIZE = 1_000
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
MIN_SCORE = 0.3

# Each n-gram is encoded by packing its code points into a single integer.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` ranked n-grams per language, with languages in alphabetical order."""

    ngrams: dict[str, pd.Index]
    size: int

    def identify(self, texts: pa.Array) -> Arrays:
        top = _top_ngrams(_extract_trigrams(texts), min(TEXT_PROFILE_SIZE, self.size))
        codes, unique_ngrams = pd.factorize(top.values)
        max_distance = top.sizes * self.size
        best_idx = np.zeros(len(texts), np.int64)
        min_distance = max_distance + (max_distance > 0)
        for lang_idx, ngrams in enumerate(self.ngrams.values(), start=1):
            ranks = ngrams.get_indexer(unique_ngrams)[codes]
            distance = top.sums(
                np.where(ranks < 0, self.size, np.abs(ranks - top.positions))
            )
            best_idx[distance < min_distance] = lang_idx
            min_distance = np.minimum(min_distance, distance)
        score = np.where(
            best_idx > 0, 1 - min_distance / np.maximum(max_distance, 1), 0.0
        )
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.ngrams]).take(best_idx),
            "score": score,
        }


def fit_language_profiles(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build n-gram profiles from every ``text`` with a non-null ``lang``.

    Ties rank shorter n-grams first. To bound the model size, raises ``ValueError`` if there are
    more entries than fit in :data:`MAX_LANGUAGES` full profiles.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", "text")
    counts = map_texts(
        labelled, _count_ngrams_by_language, "lang string, ngram bigint, count bigint"
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "ngram")
    entries = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .select("lang", row_number().over(rank_window).alias("rank"), "ngram")
        .where(col("rank") <= profile_size)
        .orderBy("lang", "rank")
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
    )
    if len(entries) > MAX_LANGUAGES * profile_size:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    per_language = entries.to_pandas().groupby("lang")["ngram"]
    return LanguageProfiles(
        {lang: pd.Index(ngrams) for lang, ngrams in per_language}, profile_size
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 (no shared n-grams) to 1 (identical ranking).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if there
    are no profiles. Ties between languages are broken alphabetically. Each row, including
    duplicates, is classified independently on its full text. Existing ``lang_pred`` and ``score``
    columns are overwritten. Empty input gives an empty result.
    """
    return with_struct_fields(
        docs, _predict_language(docs, profiles), "lang_pred", "score"
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring above ``min_score``, or all rows with a letter if there are no profiles."""
    if not profiles.ngrams:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(_predict_language(docs, profiles)["score"] > min_score)


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return compute_text_column(
        docs, lambda texts: broadcast_profiles.value.identify(texts), schema
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Arrays:
    batch = batch.sort_by("lang")
    languages = pc.run_end_encode(batch["lang"])
    trigrams = _extract_trigrams(batch["text"])
    by_lang = RaggedArray(
        trigrams.values, trigrams.bounds[[0, *languages.run_ends.to_pylist()]]
    )
    rows, ngrams, counts = _count_ngrams(by_lang)
    return {"lang": languages.values.take(rows), "ngram": ngrams, "count": counts}


def _extract_trigrams(texts: pa.Array) -> RaggedArray:
    """Return the packed trigram at each position of the padded texts. Non-letters become spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    characters = RaggedArray.of_characters(padded)
    alphabet = np.arange(characters.values.max(initial=0) + 1, dtype=np.uint32)
    letter_or_space = np.where(np.char.isalpha(alphabet.view("U1")), alphabet, _SPACE)
    codes = np.append(letter_or_space[characters.values], np.full(2, _SPACE, np.uint32))
    packed = codes[:-2].astype(np.int64)
    for next_codes in (codes[1:-1], codes[2:]):
        packed <<= _CODE_POINT_BITS
        packed |= next_codes
    return characters.with_values(packed)


def _count_ngrams(trigrams: RaggedArray) -> tuple[np.ndarray, ...]:
    """Return row indices, n-grams and counts.

    Unigrams and bigrams are prefixes of the trigrams, so a single sort is enough.
    """
    unique_trigrams, trigram_counts = trigrams.sorted().runs()
    bigrams, bigram_counts = unique_trigrams.with_values(
        unique_trigrams.values >> _CODE_POINT_BITS
    ).runs(trigram_counts)
    unigrams, unigram_counts = bigrams.with_values(
        bigrams.values >> _CODE_POINT_BITS
    ).runs(bigram_counts)
    by_length = (
        (unigrams, unigram_counts, unigrams.values != _SPACE),
        (bigrams, bigram_counts, bigrams.values != _SPACE << _CODE_POINT_BITS | _SPACE),
        (
            unique_trigrams,
            trigram_counts,
            (unique_trigrams.values >> _CODE_POINT_BITS) & _CODE_POINT_MASK != _SPACE,
        ),
    )
    parts = [
        (ngrams.rows[mask], ngrams.values[mask], counts[mask])
        for ngrams, counts, mask in by_length
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _top_ngrams(trigrams: RaggedArray, top_k: int) -> RaggedArray:
    rows, ngrams, counts = _count_ngrams(trigrams)
    order = np.argsort(rows * (counts.max(initial=0) + 1) - counts, kind="stable")
    ranked = RaggedArray.of_sizes(
        ngrams[order], np.bincount(rows, minlength=len(trigrams.sizes))
    )
    return ranked.where(ranked.positions < top_k)
