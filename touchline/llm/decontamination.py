"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is the hash of the words selected by a fixed mask, so it is unaffected by changes to
words that the mask skips (Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items
are joined on their seeds, and each hit is verified by comparing the surrounding words. Documents
are scanned once, and tasks emit only seeds that pass a Bloom filter of the benchmark seeds.

Benchmark items often share an instruction or a passage. Each distinct seed context, keyed by
``site``, is therefore compared only once, and item ids are joined back only for verified hits.

Words are runs of letters and digits. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from touchline.llm.key_filter import BloomFilter
from touchline.llm.ragged import RaggedArray
from touchline.llm.selection import drop_documents, text_key
from touchline.llm.tasks import Arrays, map_texts
from touchline.llm.words import TokenizedTexts
from touchline.operators.projections import project
from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: at least ``matches`` equal words within ``window`` aligned positions.

    Shorter items must match in full, and items with fewer than ``min_item_words`` words are
    ignored as too generic. Every possible overlap must be covered by at least one mask.
    """

    window: int = 13
    matches: int = 10
    min_item_words: int = 8
    masks: tuple[str, ...] = ("11111", "101111", "110111", "111011")

    def __post_init__(self) -> None:
        overlaps = [
            *combinations(range(self.window), self.matches),
            range(self.min_item_words),
        ]
        for matched in map(set, overlaps):
            seeds = (
                {i + offset for offset in offsets}
                for offsets in self.steps
                for i in matched
            )
            if not any(seed <= matched for seed in seeds):
                raise ValueError(
                    f"No mask hits an overlap at the positions {sorted(matched)}"
                )

    @property
    def steps(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """The offsets from a seed's first word that span all windows containing the seed."""
        return range(
            min(offsets[-1] for offsets in self.steps) + 1 - self.window, self.window
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per alignment of a document's ``text`` with a benchmark item's ``text``.

    The output has ``doc_id``, ``item_id``, the passage's 0-based offsets ``first_word`` and
    ``item_first_word``, and its length ``n_words``, including substituted words. Uncontaminated
    documents and null or empty texts produce no rows. Long texts are searched in full. Duplicate
    rows are reported once and null ids are preserved. Other columns are ignored. The result is
    empty if either input is empty.
    """
    item_seeds = _build_benchmark_seeds(benchmark, config)
    items_by_site = item_seeds.select("site", "item_id", "item_position").distinct()
    verified = col("verified")
    context_start = col("position") + config.context.start
    start = context_start + bit_count(verified.bitwiseAND(-verified) - 1)
    end = context_start + length(F.bin(verified))
    shift = (col("position") - col("item_position")).alias("shift")
    return (
        _find_verified_hits(docs, item_seeds, config)
        .join(items_by_site, "site")
        .groupBy("doc_id", "text_key", "item_id", shift)
        .agg(
            F.min(start).alias("first_word"),
            (F.max(end) - F.min(start)).alias("n_words"),
        )
        .withColumn("item_first_word", col("first_word") - col("shift"))
        .select("doc_id", "item_id", "first_word", "item_first_word", "n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text is flagged by :func:`find_overlaps`, preserving all columns."""
    hits = _find_verified_hits(docs, _build_benchmark_seeds(benchmark, config), config)
    return drop_documents(
        docs, materialize(hits.select("doc_id", "text_key").distinct())
    )


def _build_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build the item seeds. ``site`` is a hash of the context and the ``needed`` match count."""
    seeds = _extract_seeds(benchmark.select("item_id", "text").distinct(), config)
    min_matches = least("words", lit(config.matches))
    # Cast to string because an array's hash does not reflect the positions of its nulls.
    site = xxhash64(col("context").cast("string"), min_matches)
    usable = seeds.where(col("words") >= config.min_item_words)
    aliases = {"item_position": "position", "item_context": "context"}
    return materialize(
        project(usable, "item_id", "seed", needed=min_matches, site=site, **aliases)
    )


def _find_candidate_hits(
    docs: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return seed hits with enough matching context words, filtering within the join stage."""
    sites = materialize(item_seeds.drop("item_id", "item_position").distinct())
    bloom = BloomFilter.broadcast(sites, col("seed"))
    # Wrapping in explode stops the optimizer from duplicating the comparisons in the filter.
    match_mask = explode(array(_word_match_mask(config)))
    return (
        _extract_seeds(docs.select("doc_id", text_key(), "text"), config, bloom)
        .join(sites, "seed")
        .withColumn("agreeing", match_mask)
        .where(bit_count("agreeing") >= col("needed"))
    )


def _find_verified_hits(
    docs: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return a ``verified`` bitmask of overlapping words per text, ``position`` and ``site``."""
    return (
        _find_candidate_hits(docs, item_seeds, config)
        .groupBy("doc_id", "text_key", "position", "site", "needed")
        .agg(F.max("agreeing").alias("agreeing"))
        .withColumn("verified", _passing_window_mask(config))
        .where("verified != 0")
    )


def _word_match_mask(config: OverlapConfig) -> Column:
    """Build a bitmask of the context positions where the document and item words match."""
    doc_context = col("context")
    item_context = col("item_context")
    return sum(
        when(doc_context[i] == item_context[i], 1 << i).otherwise(0).cast("bigint")
        for i in range(len(config.context))
    )


def _passing_window_mask(config: OverlapConfig) -> Column:
    """Keep the bits of ``agreeing`` that fall in a window with at least ``needed`` matches."""
    min_matches = col("needed")
    starts = range(len(config.context) - config.window + 1)
    windows = [
        col("agreeing").bitwiseAND((2**config.window - 1) << start) for start in starts
    ]
    passing = [
        when(bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), passing)


def _extract_seeds(
    texts: DataFrame, config: OverlapConfig, bloom: Broadcast[BloomFilter] | None = None
) -> DataFrame:
    """Return each seed with its position, its text's word count and its hashed context words."""
    passthrough_cols = texts.drop("text").dtypes

    def extract_batch(batch: pa.RecordBatch) -> Arrays:
        words = TokenizedTexts.folded(batch["text"])
        by_text = words.by_text
        starts_by_mask = []
        seeds = []
        words_left = by_text.spread(by_text.sizes) - by_text.positions
        for mask_idx, offsets in enumerate(config.steps):
            hashes = words.window_hashes(offsets) + mask_idx
            fits = words_left > offsets[-1]
            starts_by_mask.append(
                np.flatnonzero(fits & bloom.value.passes(hashes) if bloom else fits)
            )
            seeds.append(hashes[starts_by_mask[-1]].view(np.int64))
        starts = np.concatenate(starts_by_mask)
        rows = by_text.rows[starts]
        idx = starts[:, None] + np.array(config.context)
        out_of_bounds = (idx < by_text.bounds[rows, None]) | (
            idx >= by_text.bounds[rows + 1, None]
        )
        context = words.hashes.take(idx.ravel(), mode="clip").astype(np.int32)
        seed_contexts = RaggedArray.of_sizes(
            context, np.full(len(starts), len(config.context))
        )
        return {
            **{name: batch[name].take(rows) for name, _ in passthrough_cols},
            "seed": np.concatenate(seeds),
            "position": by_text.positions[starts],
            "words": by_text.sizes[rows],
            "context": seed_contexts.to_lists(
                pa.array(context, mask=out_of_bounds.ravel())
            ),
        }

    seed_schema = "seed bigint, position bigint, words bigint, context array<int>"
    return map_texts(
        texts, extract_batch, ", ".join([*map(" ".join, passthrough_cols), seed_schema])
    )
