"""Numerical correctness and holdout accuracy of the quality classifier and toxicity tagger."""

from __future__ import annotations

import math
import random
import re
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_low_quality_text,
    odd_rows,
    prose,
    write_corpus,
)
from tests.support import assert_rows
from touchline.llm import quality_classifier, toxicity
from touchline.llm.crf import LinearChainCrf
from touchline.llm.quality_classifier import FtrlOptimizer
from touchline.llm.queries import quality_scores, toxicity_scores
from touchline.llm.ragged import RaggedArray

# These insults are made up for the tests.
INSULTS = ["grobnik", "Zümpel", "vuxx", "quoggle"]
CONFLICTING_COLUMNS = "score label spans share"


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def insulting(rng, size):
    words = prose(rng, size).split(" ")
    for _ in range(rng.randint(1, 3)):
        words.insert(
            rng.randrange(len(words)), " ".join(rng.sample(INSULTS, rng.randint(1, 2)))
        )
    return " ".join(words)


def find_insult_spans(text):
    pattern = f"(?:{'|'.join(INSULTS)})"
    return [
        match.span() for match in re.finditer(f"{pattern}(?: {pattern})*", text or "")
    ]


def evaluate_holdout_errors(spark, query, corpus_dir, texts, labels):
    """Count holdout misclassifications. Stored holdout labels are flipped to expose leakage."""
    label_rows = [
        (doc_id, *[label ^ is_held_out(doc_id)] * 2)
        for doc_id, label in enumerate(labels)
    ]
    rows = query(
        spark,
        write_corpus(corpus_dir, documents=[*enumerate(texts)], labels=label_rows),
    ).collect()
    assert [row.held_out for row in sorted(rows)] == [
        *map(is_held_out, range(len(texts)))
    ]
    return sum(row.predicted != labels[row.doc_id] for row in rows if row.held_out)


def test_ftrl_matches_published_update_rule():
    ftrl = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=9)
    values = [1.0, 0.05, -2.0]
    z, n = [0.0] * 3, [0.0] * 3
    for _ in range(ftrl.epochs):
        w = [
            -math.copysign(max(abs(z[i]) - 0.3, 0), z[i])
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
            for i in range(3)
        ]
        error = 1 / (1 + math.exp(-np.dot(w, values))) - 1
        for i, gradient in enumerate(error * value for value in values):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += gradient**2
    example = RaggedArray.of_sizes(np.array([4, 7, 9]), np.array([3]))
    state = ftrl.learn(example, np.array(values), np.array([1]))
    assert state["linear"].to_pylist() == pytest.approx(z)
    assert w[1] == 0


def test_quality_model_trains_across_multiple_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_BYTES_PER_SHARE", 150_000)
    rng = random.Random(1)
    labels = [int(rng.random() < 0.8) for _ in range(700)]
    texts = [
        (
            prose(rng, rng.randrange(10, 300))
            if is_high_quality
            else make_low_quality_text(rng, i)
        )
        for i, is_high_quality in enumerate(labels)
    ]
    assert evaluate_holdout_errors(spark, quality_scores, tmp_path, texts, labels) <= 1


def test_quality_scoring_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, odd_rows()), CONFLICTING_COLUMNS
    )
    labels_df = docs.selectExpr("doc_id", "int(doc_id > 9) AS quality")
    model = quality_classifier.fit_quality_model(docs, labels_df)
    scored_rows = quality_classifier.score_quality(docs, model).collect()
    assert_rows((row[:2] for row in scored_rows), odd_rows())
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    untrained_model = quality_classifier.fit_quality_model(docs, labels_df.limit(0))
    scores_df = quality_classifier.score_quality(docs, untrained_model).select("score")
    assert_rows(scores_df.distinct(), [(0.5,)])


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(2)
    crf = LinearChainCrf(np.append(rng.normal(size=4), 0), rng.normal(size=(2, 2)))
    sizes = np.array([5, 0, 1, 7, 2])
    tokens = RaggedArray.of_sizes(rng.integers(-1, 4, (sizes.sum(), 2)), sizes)
    tags = rng.integers(0, 2, sizes.sum())

    def count_features(features, tag_seq):
        active = features[np.array(tag_seq, bool)].ravel()
        transitions = [
            2 * prev_tag + next_tag for prev_tag, next_tag in pairwise(tag_seq)
        ]
        return [
            *np.bincount(active[active >= 0], minlength=5),
            *map(transitions.count, range(4)),
        ]

    marginals, gradient = [], np.zeros(9)
    for start, end in pairwise(tokens.bounds):
        tag_seqs = list(product((0, 1), repeat=end - start))
        counts = np.array(
            [count_features(tokens.values[start:end], tag_seq) for tag_seq in tag_seqs]
        )
        potentials = np.exp(counts @ np.append(crf.weights, crf.transitions))
        marginals.extend(potentials @ np.array(tag_seqs) / potentials.sum())
        gradient += potentials @ counts / potentials.sum()
        gradient -= count_features(tokens.values[start:end], tags[start:end])
    assert crf.marginals(tokens) == pytest.approx(marginals)
    assert np.append(*crf.gradients(tokens, tags)) == pytest.approx(gradient)


def test_crf_marginals_are_stable_on_long_sequence_with_extreme_weights():
    features = np.repeat([0, 1, 0], 200_000)[:, None]
    crf = LinearChainCrf(
        np.array([500.0, -500.0, 0.0]), np.array([[4.0, -4.0], [-4.0, 4.0]])
    )
    marginals = crf.marginals(RaggedArray.of_sizes(features, np.array([len(features)])))
    assert np.allclose(marginals, 1 - features[:, 0], atol=1e-6)


def test_tagger_learns_from_document_labels_despite_near_duplicates(spark, tmp_path):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.12) for _ in range(700)]
    texts = [
        (insulting if toxic else prose)(rng, rng.randrange(10, 300)) for toxic in labels
    ]
    base_text = insulting(rng, 600)
    texts += [mutate_text(rng, base_text, 1) for _ in range(80)]
    assert (
        evaluate_holdout_errors(
            spark, toxicity_scores, tmp_path, texts, labels + [1] * 80
        )
        <= 1
    )


def test_tagger_trained_on_annotations_finds_spans_in_edge_case_rows(spark):
    rng = random.Random(4)
    texts = [insulting(rng, 60) for _ in range(60)] + [
        prose(rng, 200) for _ in range(40)
    ]
    annotated = [
        (text, find_insult_spans(text) or None)
        for text in texts + corpus.EDGE_CASE_TEXTS
    ]
    train_df = spark.createDataFrame(
        annotated, f"text string, spans {toxicity.SPANS}"
    ).coalesce(2)
    long_text = dict(odd_rows())[20]
    rows = [*odd_rows(), (30, "😀 é " + insulting(rng, 40)), (31, f"{long_text} vuxx")]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows), CONFLICTING_COLUMNS
    )
    tagged_rows = toxicity.tag_toxic_spans(
        docs, toxicity.fit_tagger(train_df)
    ).collect()
    assert_rows((row[:2] for row in tagged_rows), rows)
    for row in tagged_rows:
        assert row.spans == find_insult_spans(row.text)
        assert (row.score >= 0.5) == bool(row.spans) and (row.text or row.score == 0)


def test_tags_unseen_inflections_but_not_long_words_with_same_prefix(spark):
    rng = random.Random(5)

    def make_suffixed_text(suffix_len):
        word = INSULTS[0] + "".join(rng.choices("aeilnorstu", k=suffix_len))
        return f"{prose(rng, 30)} {word} {prose(rng, 30)}"

    texts = [make_suffixed_text(2 + i % 3 if i < 40 else 9) for i in range(300)]
    docs = make_documents_df(spark, enumerate(texts))
    labels_df = docs.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    unseen_df = make_documents_df(
        spark, enumerate(make_suffixed_text(n) for n in (2, 4, 8, 12))
    )
    tagged_df = toxicity.tag_toxic_spans(
        unseen_df, toxicity.fit_tagger_on_labels(docs, labels_df)
    )
    assert_rows(
        tagged_df.selectExpr("doc_id", "size(spans)"), [(0, 1), (1, 1), (2, 0), (3, 0)]
    )


def test_inferred_spans_include_insult_that_only_occurs_with_others(spark):
    # These insults are made up for the test.
    standalone_insults = ["vux", "zog", "kib", "jup", "qib", "wug", "pyx"]
    cooccurring_insult = "fip"
    toxic_texts = [
        f"{word} {cooccurring_insult}" for word in standalone_insults
    ] + standalone_insults * 10
    rows = [(f"you {text}", 1) for text in toxic_texts] + [("you there", 0)] * 600
    examples_df = spark.createDataFrame(rows, "text string, label int").coalesce(2)
    spans_df = toxicity.infer_spans_from_labels(examples_df).where(
        f"text LIKE '%{cooccurring_insult}'"
    )
    assert_rows(
        spans_df.selectExpr("inline(spans)"), [(4, 11)] * len(standalone_insults)
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_single_class_or_null_labels_produce_no_spans(spark, label):
    docs = make_documents_df(spark, enumerate(corpus.EDGE_CASE_TEXTS), partitions=1)
    labels_df = spark.createDataFrame(
        [(n, label) for n in range(9)], "doc_id bigint, toxic int"
    )
    tagged_df = toxicity.tag_toxic_spans(
        docs, toxicity.fit_tagger_on_labels(docs, labels_df)
    )
    assert tagged_df.where("score < 0.01 AND size(spans) = 0").count() == len(
        corpus.EDGE_CASE_TEXTS
    )
