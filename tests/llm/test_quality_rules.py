"""Quality metrics are exact, and short-circuiting the rules saves work without changing results."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    odd_rows,
    prose,
    fetch_sql_rows,
    write_corpus,
)
from tests.support import assert_rows, get_executed_plan
from touchline.llm import quality_rules
from touchline.llm.quality_rules import (
    RULES,
    QualityRule,
    TextBatch,
    find_first_failed_rules,
)
from touchline.llm.queries import quality_verdicts


def test_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    random_rows = [
        (99, "".join(rng.choices(["a", "é#", " ", " ", "\n"], k=90)))
        for _ in range(200)
    ]
    short_rows = [row for row in odd_rows() if len(row[1] or "") < 10_000]
    for corpus_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=short_rows + random_rows),
    ):
        results = quality_verdicts(spark, corpus_dir).collect()
        assert_rows(
            (row[:-1] for row in results),
            fetch_sql_rows(corpus_dir, "base_quality_measures"),
        )
        assert not any(row.kept and row.base_failed for row in results)


def test_metrics_do_not_truncate_long_text():
    batch = TextBatch(pa.array([" ".join(map(str, [*range(400_000), 0, 1, 2, "<#>"]))]))
    metrics = [
        batch[name].item() for name in ("n_words", "n_repeat_words", "n_symbols")
    ]
    assert metrics == [400_004, 6, 3]


def test_each_rule_rejects_violations_and_accepts_clean_text():
    rng = random.Random(2)
    bad_text_by_rule = {
        "too_short": prose(rng, 49),
        "repeated_phrases": prose(rng, 30) * 3,
        "repeated_lines": prose(rng, 90) + "\nMenu" * 12,
        "symbols": make_low_quality_text(rng, 1),
        "shouting": make_low_quality_text(rng, 2),
        "few_letters": " ".join(str(1000 + i) for i in range(60)),
        "short_words": " ".join(rng.choices("abcdefghijklmnop", k=60)),
        "long_words": " ".join(word * 4 for word in corpus.sample_words(rng, 60)),
    }
    clean_texts = [prose(rng, 50, lang) for lang in corpus.SYLLABLES]
    failures = find_first_failed_rules(
        TextBatch(pa.array([*bad_text_by_rule.values(), *clean_texts])), RULES
    )
    assert failures.to_pylist() == [*bad_text_by_rule, *[None] * len(clean_texts)]


def test_rules_short_circuit_and_accept_same_texts_in_any_order():
    rng, batch_sizes = random.Random(3), []
    texts = pa.array(
        [
            prose(rng, 90),
            "short",
            make_low_quality_text(rng, 0),
            prose(rng, 70),
            make_low_quality_text(rng, 3),
        ]
    )

    def record_batch_size(batch):
        batch_sizes.append(len(batch.strings))
        return np.zeros(len(batch.strings), bool)

    for _ in range(5):
        shuffled_rules = [
            *rng.sample(RULES, len(RULES)),
            QualityRule("last", record_batch_size),
        ]
        passed_mask = find_first_failed_rules(
            TextBatch(texts), shuffled_rules
        ).is_null()
        assert passed_mask.to_pylist() == [True, False, False, True, False]
    assert batch_sizes == [2] * 5


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_check(batch):
        sum(range(3_000_000))
        return batch["n_words"] < 90

    def make_cheap_check(min_words):
        return lambda batch: sum(range(100_000)) * (batch["n_words"] < min_words) > 0

    rules = [
        QualityRule("dear", expensive_check),
        QualityRule("rare", make_cheap_check(10)),
        QualityRule("often", make_cheap_check(60)),
    ]
    docs = make_documents_df(spark, [(size, "word " * size) for size in range(100)])
    profile_df = quality_rules.profile_rules(docs, rules, sample_rows=500)
    assert_rows(
        profile_df.drop("seconds"),
        [("dear", 100, 90), ("rare", 100, 10), ("often", 100, 60)],
    )
    assert quality_rules.order_rules(rules, profile_df)[0].name == "often"
    fixed_timings = [("dear", 90, 30.0), ("rare", 10, 1.0), ("often", 60, 1.0)]
    profile_df = spark.createDataFrame(fixed_timings, ["rule", "rejected", "seconds"])
    ordered_rules = quality_rules.order_rules(rules, profile_df)
    assert [rule.name for rule in ordered_rules] == ["often", "rare", "dear"]


def test_preserves_input_columns_for_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, odd_rows()), "kept rule n_words"
    )
    evaluated_df = quality_rules.apply_rules(docs)
    assert evaluated_df.columns == [*docs.columns, "rejected_by"]
    filtered_df = quality_rules.filter_by_rules(docs)
    expected = [(doc_id, "extra") for doc_id in (20, 21, 21, 21, None)]
    assert_rows(evaluated_df.where("kept").select("doc_id", "n_words"), expected)
    assert_rows(filtered_df.select("doc_id", "kept"), expected)


def test_computes_metrics_in_single_pass_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(quality_verdicts(spark, sample_dir))
    assert plan.count("over_slices") == 1 and "Exchange" not in plan
