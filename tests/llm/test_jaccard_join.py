"""Tests that the Jaccard join matches an all-pairs search with far fewer comparisons."""

from __future__ import annotations

import random
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    odd_rows,
    prose,
    split_on_whitespace,
)
from tests.support import assert_rows
from touchline.llm import jaccard_join
from touchline.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from touchline.llm.queries import near_duplicate_components
from touchline.llm.shingle_blocks import SimilarityConfig
from touchline.llm.signature_tree import SignatureTree

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text, width=5):
    words = split_on_whitespace((text or "").translate(LOWER))
    starts = range(min(len(words), max(1, len(words) - width + 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, similarity=SimilarityConfig()):
    shingle_sets = [make_shingles(text, similarity.shingle_words) for text in texts]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            yield left, right, intersection_size, union_size


def brute_force_components(rows, similarity=SimilarityConfig()):
    components = [{i} for i in range(len(rows))]
    for left, right, *_ in brute_force_similar_pairs(
        [text for _, text in rows], similarity
    ):
        merged = components[left] | components[right]
        for i in merged:
            components[i] = merged
    for (doc_id, text), component in zip(rows, components):
        ids = {rows[i][0] for i in component} - {None}
        yield doc_id, len(make_shingles(text, similarity.shingle_words)), min(
            ids, default=None
        )


def make_near_duplicate_texts(seed):
    """Generate near-threshold duplicates, a transitive chain, boilerplate and two-symbol texts."""
    rng = random.Random(seed)
    base_text = prose(rng, 120)
    chain_words = prose(rng, 400).split(" ")
    footer = prose(rng, 60)
    texts = [mutate_text(rng, base_text, rng.randrange(6)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 280, 8)]
    texts += [f"{prose(rng, rng.randrange(20))} {footer}" for _ in range(90)]
    texts += [" ".join(rng.choices("aB", k=rng.randrange(90))) for _ in range(90)]
    for size in (3, 9, 14, 30, 50, 50, 200, 900):
        text = prose(rng, size)
        texts += [
            text,
            mutate_text(rng, text, 1),
            f"{text} {prose(rng, (size - 4) // 4)}",
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 35), SimilarityConfig(1, 100)],
)
def test_signature_tree_finds_all_similar_pairs(similarity):
    texts = [text for text in make_near_duplicate_texts(1) if text]
    batches = SignatureTree(similarity.sets(pa.array(texts))).links(similarity.percent)
    pairs = [
        (*sorted(pair[:2]), *pair[2:]) for batch in batches for pair in zip(*batch)
    ]
    assert_rows(pairs, brute_force_similar_pairs(texts, similarity))


def test_signature_tree_prunes_most_pairs():
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(100, 300)) for _ in range(300)]
    tree = SignatureTree(
        SimilarityConfig().sets(
            pa.array(texts + [mutate_text(rng, t, 1) for t in texts])
        )
    )
    assert tree.components(80).tolist() == [*range(300)] * 2
    assert tree.node_pairs_visited < 0.05 * 600 * 599 / 2


@pytest.mark.parametrize(
    "similarity, chunk_shingles",
    [
        (SimilarityConfig(), 300_000),
        (SimilarityConfig(), 1_000),
        (SimilarityConfig(2, 60), 2_000),
    ],
)
def test_components_match_brute_force(spark, similarity, chunk_shingles):
    rows = list(enumerate(make_near_duplicate_texts(chunk_shingles)))
    components_df = find_similarity_components(
        make_documents_df(spark, rows), similarity, chunk_shingles
    )
    assert_rows(components_df, brute_force_components(rows, similarity))


def test_pairs_match_brute_force_including_threshold_boundary(spark):
    boundary_texts = [
        " ".join(f"w{i}" for i in range(4 + size)) for size in (79, 80, 100)
    ]
    texts = list(dict.fromkeys(boundary_texts + make_near_duplicate_texts(3)))
    rows = [*enumerate(texts), (9_999, texts[0])]
    pairs = find_similar_pairs(
        make_documents_df(spark, rows), chunk_shingles=3_000
    ).collect()
    assert_rows(pairs, brute_force_similar_pairs(texts))
    assert (1, 2, 80, 100) in pairs and not any(pair[:2] == (0, 2) for pair in pairs)


def test_link_counts_include_exact_duplicates(spark):
    texts = [None, None, "", *make_near_duplicate_texts(5)[:60] * 2]
    expected_counts = Counter(
        doc_id for pair in brute_force_similar_pairs(texts) for doc_id in pair[:2]
    )
    counts_df = jaccard_join.count_links(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        counts_df, [(doc_id, expected_counts[doc_id]) for doc_id in range(len(texts))]
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile processed by the test's joins."""
    sizes = []
    original_on_tiles = jaccard_join._JaccardJoin._on_tiles

    def record_tile_sizes(join, assignments_df, *args):
        sizes.extend(
            size for _, size in assignments_df.groupBy("tile").count().collect()
        )
        return original_on_tiles(join, assignments_df, *args)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "_on_tiles", record_tile_sizes)
    return sizes


def make_template_pages(suffix_lengths):
    """Build pages sharing 200 shingles. Two match if their suffixes total at most 50 words."""
    template = [f"menu{i}" for i in range(204)]
    suffixes = (
        [f"page{page}word{i}" for i in range(size)]
        for page, size in enumerate(suffix_lengths)
    )
    return [" ".join(template + suffix) for suffix in suffixes]


@pytest.mark.parametrize(
    "hub_words, with_excerpt", [(20, False), (26, False), (26, True)]
)
def test_template_pages_avoid_all_pairs_comparison(
    spark, tile_sizes, hub_words, with_excerpt
):
    suffix_lengths = [hub_words, *[*range(26, 51)] * 80]
    texts = make_template_pages(suffix_lengths)
    expected = [
        (n, 0 if hub_words + size <= 50 else n) for n, size in enumerate(suffix_lengths)
    ]
    if with_excerpt:
        expected.append((len(texts), len(texts)))
        texts.append(" ".join(texts[0].split()[:100]))
    components_df = find_similarity_components(
        make_documents_df(spark, enumerate(texts)), chunk_shingles=10_000
    )
    assert_rows(components_df.select("doc_id", "component_id"), expected)
    assert sum(tile_sizes) < 3 * len(texts)


def test_template_page_pairs_match_brute_force(spark):
    texts = make_template_pages([0, *[*range(1, 60)] * 2])
    pairs_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), chunk_shingles=2_000
    )
    assert_rows(pairs_df, brute_force_similar_pairs(texts))


def test_large_near_duplicate_cluster_has_bounded_replication_and_tile_size(
    spark, tile_sizes
):
    rng = random.Random(4)
    base_text = prose(rng, 200)
    rows = [
        (doc_id, mutate_text(rng, base_text, doc_id % 2)) for doc_id in range(4_000)
    ]
    components_df = find_similarity_components(
        make_documents_df(spark, rows), chunk_shingles=10_000
    )
    assert_rows(components_df.groupBy("component_id").count(), [(0, 4_000)])
    assert sum(tile_sizes) < 5 * 2_000 and max(tile_sizes) < 200


def test_deduplication_handles_edge_case_rows(spark):
    conflicting_columns = "class digest text_key n_shingles name row tile component"
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, odd_rows()), conflicting_columns
    )
    assert_rows(find_similarity_components(docs), brute_force_components(odd_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [*range(len(corpus.EDGE_CASE_TEXTS)), 20, 21, 21, None, -(2**63)]
    assert_rows(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_components_match_sql_spec_on_generated_corpus(spark, sample_dir):
    expected = corpus.fetch_sql_rows(sample_dir, "near_duplicate_components")
    assert_rows(near_duplicate_components(spark, sample_dir), expected)
