"""The pipeline removes only the injected bad rows, and every query handles empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    mutate_text,
    make_low_quality_text,
    library_ids,
    odd_rows,
    prose,
    write_corpus,
)
from tests.support import assert_rows
from touchline.llm.__main__ import QUERIES, main
from touchline.llm.tables import read_table
from touchline.sources.scratch import materialize


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 30)
    langs = ["no", "so", "ea", None] * 10
    clean_rows = [
        (100 + n, prose(rng, 150, lang or "no"), lang) for n, lang in enumerate(langs)
    ]
    bad_rows = [
        (200, prose(rng, 150, "we"), None),
        (201, make_low_quality_text(rng, 0), "no"),
        (202, clean_rows[0][1], "no"),
        (203, mutate_text(rng, clean_rows[1][1], 1), None),
        (
            204,
            f"{prose(rng, 80)} {mutate_text(rng, benchmark_text, 2)} {prose(rng, 80)}",
            "no",
        ),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean_rows + bad_rows + odd_rows(),
        benchmark=[(1, benchmark_text)],
    )
    docs = corpus.with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "score kept row"
    )
    input_dtypes = docs.dtypes
    bad_ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        remaining_rows = (
            docs.where(col("doc_id").between(200, 299)).select("doc_id").collect()
        )
        bad_ids_after_stage.append(sorted(doc_id for (doc_id,) in remaining_rows))
    assert bad_ids_after_stage == [[201, 202, 203, 204], [202, 203, 204], [204], []]

    expected_docs = {row[:2] for row in clean_rows} | {
        row for row in odd_rows() if row[0] in (20, 21)
    }
    assert_rows(docs.select("doc_id", "text"), expected_docs)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).where(
        "start = 0"
    )
    expected_token_counts = [
        (doc_id, len(library_ids(text)) // 4) for doc_id, text in expected_docs
    ]
    assert_rows(pieces_df.select("doc_id", "doc_tokens"), expected_token_counts)


def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path):
    rows = [row for row in odd_rows() if row[0] != 20]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(None, None)])
    docs = read_table(spark, corpus_dir, "documents")
    counts = [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [len(rows) - 5, 4, len(rows) - 3, len(rows), len(rows)]


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_runs_query(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "two words")])
    output_dir = str(tmp_path / "out")
    main(["quality_verdicts", "--corpus", corpus_dir, "--output", output_dir])
    assert_rows(spark.read.parquet(output_dir).select("doc_id", "n_words"), [(1, 2)])
    assert len(QUERIES) == 10
