"""Shingle sets and prefix-filter blocking that places every similar pair in a shared block.

With all sets sorted in one global order, two sets with a Jaccard similarity of at least 80% share
a shingle within the first fifth of each (Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", 2006). In a large corpus, unrelated texts also pass this filter
by chance. However, a shingle found in only one set breaks at most two adjacent pairs, so similar
sets also share a pair of adjacent shingles within their first two fifths, which rarely happens by
chance. These pairs are a text's signatures.

Any global order is correct. Common shingles sort last, so boilerplate only groups texts that
contain little else. Such texts have too few rare pairs and also emit single-shingle postings.

Texts that share a signature form a block, identified by their minimum text key. Near-duplicates
share many signatures but usually the same minimum key, so each text is assigned to few blocks.

Pages generated from one template can share a block without being similar. If the first shingle two
sets share is a common one, all preceding shingles are mismatches. A set's excess in that block is
its mismatch count as a fraction of the mismatches its remaining shingles could offset. Two sets
whose excesses sum to more than 100% need not be compared in that block.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, sha2, substring, unhex

from touchline.llm.ragged import RaggedArray
from touchline.llm.selection import text_key
from touchline.llm.tasks import Arrays, map_texts, compute_text_column
from touchline.llm.words import TokenizedTexts, hash_windows, mix64

MAX_COMMON_SHINGLES = 1_000_000
WHOLE_EXCESS = 254

_PROFILE_SLICE_BYTES = 2 << 20
# A shingle is only counted in slices where at least this many texts contain it.
_MIN_COMMON_COUNT_PER_SLICE = 3
_SHINGLES_PER_BUCKET = 2_000_000

# A shingle's rank packs its log frequency above this many hash bits.
_HASH_BITS = 57

# A posting's entry packs 48 signature bits, the text's size class, and the max partner class: the
# size class of the largest text for which this can be the first shared signature. Once a block is
# assigned, the max partner class is 0 and the signature is replaced by a 40-bit block id and one
# byte: the excess plus 1 for a common shingle, and 0 otherwise.
_POSTING_DTYPE = np.dtype([("entry", "<i8"), ("text_key", "<i8")])
_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard settings: two shingle sets match when ``100 * intersection >= percent * union``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than the shingle width yields one shingle, provided it has any words. Words
        are split on ASCII whitespace, and only A to Z are lowercased.
        """
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        width = self.shingle_words
        by_text = words.by_text
        padded_indices = by_text.values + (width - 1) * by_text.rows
        padded = np.zeros(len(padded_indices) + (width - 1) * len(texts), np.uint64)
        padded[padded_indices] = words.hashes
        is_start = by_text.positions <= by_text.spread(
            np.maximum(by_text.sizes - width, 0)
        )
        shingles = by_text.with_values(
            hash_windows(padded, range(width))[padded_indices]
        )
        return shingles.where(is_start).sorted().runs()[0]


@dataclass(frozen=True)
class _CommonShingles:
    """Lookup from shingle hash to log frequency and block. Both arrays end in a 0 sentinel."""

    hashes: pd.Index
    levels: np.ndarray
    blocks: np.ndarray


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, truncated to 128 bits."""
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def profile_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``digest``, ``n_shingles`` and ``common`` for each row.

    ``common`` holds the per-slice document frequencies used to order shingles. Each shingle that is
    frequent within a slice is reported once, on the first row that contains it.
    """

    def profile_slice(texts: pa.Array) -> Arrays:
        sets = similarity.sets(texts)
        codes, uniques = pd.factorize(_truncate_hashes(sets.values))
        counts = np.bincount(codes)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        common = sets.with_values(codes).where(
            is_first & (counts[codes] >= _MIN_COMMON_COUNT_PER_SLICE)
        )
        columns = [uniques[common.values], counts[common.values]]
        entries = pa.StructArray.from_arrays(columns, ["shingle", "texts"])
        return {"n_shingles": sets.sizes, "common": common.to_lists(entries)}

    return_type = (
        "n_shingles bigint, common array<struct<shingle: bigint, texts: bigint>>"
    )
    profile_col = compute_text_column(
        docs, profile_slice, return_type, _PROFILE_SLICE_BYTES
    ).alias("found")
    profiles = docs.select("doc_id", text_key(), text_digest(), profile_col)
    return profiles.select("doc_id", "text_key", "digest", "found.*")


def assign_blocks(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return approximate ``size``, ``excess`` and ``only_common`` per ``block`` and ``text_key``.

    Matching texts share at least one block, either through a rare signature or with excesses that
    sum to at most :data:`WHOLE_EXCESS`. ``excess`` is null if no common shingle maps the text to
    the block, and ``only_common`` is true if only common shingles do.

    Postings are packed into one binary value per source batch and bucket. They are shuffled first
    by signature to assign blocks, then by text to deduplicate, since many signatures map a text to
    the same block.
    """
    common_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_common_shingles(profiles)
    )
    num_buckets = (
        profiles.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _SHINGLES_PER_BUCKET + 1

    def emit_postings(batch: pa.RecordBatch) -> Arrays:
        postings, signatures = _build_postings(batch, similarity, common_bc.value)
        # Common-shingle postings already have a block. Salt their keys with the partition id to
        # avoid bucket skew, even for heavily duplicated texts.
        is_unassigned = postings["entry"] & 0xFF > 0
        assigned = _sorted_distinct(postings[~is_unassigned])
        salted_keys = assigned["text_key"] ^ TaskContext.get().partitionId()
        shuffle_keys = np.append(signatures[is_unassigned], salted_keys)
        return _pack_postings(
            np.append(postings[is_unassigned], assigned), shuffle_keys, num_buckets
        )

    def assign_and_rebucket(bucket: pa.Table) -> pa.Table:
        assigned = _sorted_distinct(
            _assign_postings_to_blocks(_unpack_postings(bucket), similarity.percent)
        )
        return pa.table(_pack_postings(assigned, assigned["text_key"], num_buckets))

    def aggregate_memberships(bucket: pa.Table) -> pa.Table:
        assigned = _sorted_distinct(_unpack_postings(bucket))
        entry = assigned["entry"]
        size = np.exp2(((entry >> 8) & 0xFF) / _CLASSES_PER_DOUBLING).astype(np.int64)
        excess = ((entry >> 16) & 0xFF) - 1
        memberships = pa.table(
            {
                "block": entry >> 24,
                "text_key": assigned["text_key"].copy(),
                "size": size,
                "excess": pa.array(excess, mask=excess < 0),
                "only_common": excess >= 0,
            }
        )
        aggregations = [("size", "max"), ("excess", "min"), ("only_common", "all")]
        aggregated = memberships.group_by(
            ["block", "text_key"], use_threads=False
        ).aggregate(aggregations)
        return aggregated.rename_columns(
            {f"{name}_{agg}": name for name, agg in aggregations}
        )

    membership_schema = (
        "block bigint, text_key bigint, size bigint, excess bigint, only_common boolean"
    )
    packed_schema = "bucket bigint, postings binary"
    return (
        map_texts(docs.select(text_key(), "text"), emit_postings, packed_schema)
        .groupBy("bucket")
        .applyInArrow(assign_and_rebucket, packed_schema)
        .groupBy("bucket")
        .applyInArrow(aggregate_memberships, membership_schema)
    )


def _collect_common_shingles(profiles: DataFrame) -> _CommonShingles:
    """Collect whole frequency levels, highest first, up to :data:`MAX_COMMON_SHINGLES` shingles."""
    shingle_stats = (
        profiles.select("text_key", inline("common"))
        .groupBy("shingle")
        .agg(
            floor(log2(F.sum("texts"))).alias("level"), F.min("text_key").alias("block")
        )
    )
    histogram = sorted(shingle_stats.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(row["count"] for row in histogram)
    top_levels = [
        row.level
        for row, total in zip(histogram, totals)
        if total <= MAX_COMMON_SHINGLES
    ]
    top_shingles = shingle_stats.where(col("level").isin(top_levels)).toArrow()
    hashes, levels, blocks = (column.to_numpy() for column in top_shingles.columns)
    return _CommonShingles(pd.Index(hashes), np.append(levels, 0), np.append(blocks, 0))


def _build_postings(
    batch: pa.RecordBatch, similarity: SimilarityConfig, common: _CommonShingles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings for a slice and their untruncated signatures."""
    sets = similarity.sets(batch["text"])
    percent = similarity.percent
    hashes = _truncate_hashes(sets.values)
    levels = common.levels[common.hashes.get_indexer(hashes)]
    ranks = sets.with_values(levels << _HASH_BITS | hashes).sorted().values
    rare_counts = sets.sums(levels == 0)
    indices = sets.with_values(np.arange(len(ranks)))

    pair_prefix_len = 2 * sets.sizes * (100 - percent) // 100 + 1
    pairs = indices.heads(np.minimum(pair_prefix_len, rare_counts))
    size = pairs.spread(sets.sizes)
    pos = pairs.positions
    next_ranks = ranks.take(pairs.values + 1, mode="clip") * (pos + 1 < size)
    pair_signatures = mix64(
        mix64(ranks[pairs.values].view(np.uint64)) + next_ranks.view(np.uint64)
    )
    pair_size_bound = (size * (200 - percent) - pos * (100 + percent)) // max(
        1, 2 * percent - 100
    )

    single_prefix_len = np.minimum(sets.sizes * (100 - percent) // 100 + 1, sets.sizes)
    singles = indices.heads(single_prefix_len * (pair_prefix_len > rare_counts))
    size = singles.spread(sets.sizes)
    pos = singles.positions
    common_indices = common.hashes.get_indexer(
        ranks[singles.values] & (2**_HASH_BITS - 1)
    )
    hashed_ranks = mix64(ranks[singles.values].view(np.uint64)).view(np.int64)
    block = common.blocks[common_indices] >> 24
    first_pos = (
        pd.Series(pos).groupby([singles.rows, block]).transform("min").to_numpy()
    )
    excess = (
        WHOLE_EXCESS
        * percent
        * first_pos
        // np.maximum((100 - percent) * (size - first_pos), 1)
    )
    single_signatures = np.where(
        common_indices < 0, hashed_ranks, block << 24 | (excess + 1) << 16
    )
    single_size_bound = (size - pos) * (100 + percent) // percent - size

    rows = np.append(pairs.rows, singles.rows)
    signatures = np.append(pair_signatures.view(np.int64), single_signatures)
    max_partner_class = np.append(
        _size_class(pair_size_bound),
        _size_class(single_size_bound) * (common_indices < 0),
    )
    postings = np.empty(len(rows), _POSTING_DTYPE)
    postings["entry"] = (
        signatures >> 16 << 16 | _size_class(sets.sizes)[rows] << 8 | max_partner_class
    )
    postings["text_key"] = batch["text_key"].to_numpy()[rows]
    return postings, signatures


def _assign_postings_to_blocks(postings: np.ndarray, percent: int) -> np.ndarray:
    """Return postings that may yield a match, with the block set and max partner class cleared.

    Each signature's texts are sorted by size and split into segments wherever the size gap is too
    large for a match. A segment is kept only if some text's max partner class covers the next text.
    """
    is_shared = pd.Series(postings["entry"] >> 16).duplicated(keep=False).to_numpy()
    postings = _sorted_distinct(postings[is_shared | (postings["entry"] & 0xFF == 0)])
    entry = postings["entry"]
    key = postings["text_key"]
    signature = entry >> 16
    size_class = (entry >> 8) & 0xFF
    max_partner_class = entry & 0xFF

    max_class_gap = _CLASSES_PER_DOUBLING * np.log2(100 / percent) + 1
    is_start = np.ones(len(entry), bool)
    is_start[1:] = (np.diff(signature) != 0) | (np.diff(size_class) > max_class_gap)
    segments = RaggedArray(key, np.append(np.flatnonzero(is_start), len(key)))
    has_candidates = (
        segments.sums(~is_start & (size_class <= np.roll(max_partner_class, 1))) > 0
    )
    min_key = segments.spread(np.minimum.reduceat(key, segments.bounds[:-1]))
    postings["entry"] = (
        np.where(max_partner_class > 0, min_key >> 24 << 8, signature) << 16
        | size_class << 8
    )
    return postings[(max_partner_class == 0) | segments.spread(has_candidates)]


def _pack_postings(
    postings: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> Arrays:
    bucket = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    distinct_buckets, sizes = RaggedArray.of_sizes(bucket[order], [len(order)]).runs()
    packed = RaggedArray.of_sizes(postings[order], sizes)
    return {
        "bucket": distinct_buckets.values.astype(np.int64),
        "postings": packed.to_binary(),
    }


def _unpack_postings(bucket: pa.Table) -> np.ndarray:
    return RaggedArray.of_binary(
        bucket["postings"].combine_chunks(), _POSTING_DTYPE
    ).values


def _sorted_distinct(postings: np.ndarray) -> np.ndarray:
    sorted_postings = postings[np.lexsort([postings["text_key"], postings["entry"]])]
    return (
        RaggedArray.of_sizes(sorted_postings, [len(sorted_postings)]).runs()[0].values
    )


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Map sizes to log-scale classes from 1 to 255."""
    return 1 + (_CLASSES_PER_DOUBLING * np.log2(np.clip(sizes, 1, 2**31))).astype(
        np.int64
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)
