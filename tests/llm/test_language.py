"""Rank-order language profiles match a reference implementation and classify unseen texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, make_documents_df, odd_rows, prose
from tests.support import assert_rows
from touchline.llm import language
from touchline.llm.queries import predicted_languages
from touchline.llm.tables import read_table

KNOWN_LANGUAGES = ["ea", "no", "so"]


def rank_ngrams(texts, size):
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in " ".join(texts).lower()
    ).split():
        for n in (1, 2, 3):
            counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [(prose(rng, 200, lang), lang) for lang in KNOWN_LANGUAGES * 8]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    invalid_rows = [
        (None, "no"),
        ("123", "xx"),
        (prose(random.Random(2), 99, "we"), None),
    ]
    training_df = spark.createDataFrame(
        examples + invalid_rows, "text string, lang string"
    )
    return language.fit_language_profiles(training_df.coalesce(2))


def test_predictions_and_scores_match_reference_implementation(
    spark, examples, profiles
):
    rng = random.Random(3)
    texts = [prose(rng, size, lang) for size in (1, 3, 20, 300) for lang in SYLLABLES]
    ranks = {}
    for lang in KNOWN_LANGUAGES:
        ngrams = rank_ngrams([text for text, label in examples if label == lang], 1_000)
        ranks[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}

    def predict_language(text):
        doc_profile = list(enumerate(rank_ngrams([text], 300)))
        distance, lang = min(
            (
                sum(
                    abs(ranks[lang].get(ngram, i + 1_000) - i)
                    for i, ngram in doc_profile
                ),
                lang,
            )
            for lang in KNOWN_LANGUAGES
        )
        return lang, 1 - distance / (1_000 * len(doc_profile))

    predictions_df = language.identify_languages(
        make_documents_df(spark, enumerate(texts)), profiles
    )
    assert_rows(
        predictions_df,
        [(i, text, *predict_language(text)) for i, text in enumerate(texts)],
    )


def test_identify_languages_handles_edge_case_rows(spark, profiles):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, odd_rows()), "score lang ngram"
    )
    predictions = language.identify_languages(docs, profiles).collect()
    assert_rows((row[:2] for row in predictions), odd_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (KNOWN_LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.lang == "extra"


def test_filters_unknown_languages_unless_profiles_are_empty(spark, profiles):
    rng = random.Random(4)
    docs = make_documents_df(
        spark, enumerate([prose(rng, 4), prose(rng, 90, "we"), "1 2 3", None])
    )
    assert_rows(
        language.filter_known_languages(docs, profiles).select("doc_id"), [(0,)]
    )
    empty_profiles = language.fit_language_profiles(
        docs.selectExpr("text", "string(NULL) AS lang")
    )
    assert_rows(
        language.filter_known_languages(docs, empty_profiles).select("doc_id"),
        [(0,), (1,)],
    )
    undetermined_df = language.identify_languages(docs, empty_profiles).select(
        "lang_pred", "score"
    )
    assert_rows(undetermined_df, [("und", 0.0)] * 4)


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_table(spark, sample_dir, "documents").collect()
    held_out = {
        row.doc_id: row.lang for row in rows if zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    }
    mislabeled = [
        (*row[:2], "wrong" if row.doc_id in held_out else row.lang) for row in rows
    ]
    predictions_df = predicted_languages(
        spark, corpus.write_corpus(tmp_path, documents=mislabeled)
    )
    predicted = dict(
        predictions_df.where("held_out").select("doc_id", "lang_pred").collect()
    )
    assert predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.97 * len(held_out)
