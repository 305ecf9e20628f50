"""An exact Jaccard similarity self-join of texts on their word shingles.

:mod:`~touchline.llm.shingle_blocks` groups candidate texts into blocks. Blocks are partitioned into
tiles of bounded size, and a :class:`~touchline.llm.signature_tree.SignatureTree` finds the edges
(similar pairs) within each tile. Identical texts are deduplicated before the shuffle, and texts
that belong to no block are filtered out.

Small blocks share tiles, and large blocks are split into chunks. Finding connected components does
not require comparing every pair of chunks, because edges between already connected texts are
redundant. Only texts outside a block's main component are compared against every chunk, so the
running time for a cluster of near-duplicates is linear in its size.

The same holds for pages generated from one template. The page with the least unique text, the hub,
is replicated to every chunk, and pages with too much unique text to match even the hub are pruned
from the block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from touchline.llm.key_filter import might_contain_key
from touchline.llm.selection import drop_documents, text_key
from touchline.llm.shingle_blocks import (
    WHOLE_EXCESS,
    SimilarityConfig,
    assign_blocks,
    profile_texts,
    text_digest,
)
from touchline.llm.signature_tree import SignatureTree
from touchline.operators.aggregates import count_by
from touchline.operators.graph import symmetrize_edges, connected_components
from touchline.operators.lookups import left_join_dimension, lookup_required
from touchline.operators.merges import union_by_name
from touchline.operators.projections import project
from touchline.sources.scratch import materialize

CHUNK_SHINGLES = 300_000

# Bounds on the number of texts per chunk, regardless of text length.
_MAX_TEXTS_PER_CHUNK = 1_000
_MIN_TEXTS_PER_CHUNK = 4
# One in this many texts is replicated to a second chunk to connect the chunks of a block.
_TEXTS_PER_BRIDGE = 8


def find_similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a connected component of similar texts.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's component.
    Texts that are null or contain no words have no shingles and match nothing. Rows with null or
    duplicate ids are matched on their own text like any other row. ``component_id`` is null if all
    ids in the component are null. Long texts are compared in full, other columns are ignored, and
    empty input gives an empty result. ``chunk_shingles`` bounds task memory and does not affect
    the result.
    """
    rows = _JaccardJoin(docs, config, chunk_shingles).classes()
    min_ids = rows.groupBy("class").agg(F.min("doc_id").alias("first"))
    component = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    return project(
        left_join_dimension(rows, min_ids, "class"),
        "doc_id",
        "n_shingles",
        component_id=component,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_similarity_components`.

    Rows with no words are always kept. Other duplicate rows are reduced to one copy. All columns
    are preserved.
    """
    rows = _JaccardJoin(docs, config, chunk_shingles).classes().where("n_shingles > 0")
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    groups = rows.groupBy("class").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("rows")
    )
    duplicates = lookup_required(rows, groups.where("rows > 1"), "class")
    keep_flags = project(
        duplicates, "doc_id", "text_key", stays=sort_key == col("keeper")
    )
    keep_flags = materialize(keep_flags.distinct())
    return drop_documents(docs, keep_flags, but_one_of=keep_flags.where("stays"))


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of distinct texts.

    The output has ``left_id``, ``right_id``, ``intersection`` and ``union``. Each text is
    identified by its smallest ``doc_id``. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer :func:`find_similarity_components` if clusters can be large.
    """
    join = _JaccardJoin(docs, config, chunk_shingles)
    pairs = join.pairs()
    min_ids = join.profiles.groupBy("digest").agg(F.min("doc_id"))
    for endpoint in ("source", "target"):
        pairs = lookup_required(
            pairs, min_ids.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    sorted_ids = array_sort(array("source_id", "target_id"))
    id_cols = sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
    return pairs.select(*id_cols, "intersection", "union")


def count_links(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates are counted without generating pairs. Near-duplicates have the same cost as in
    :func:`find_similar_pairs`.
    """
    join = _JaccardJoin(docs, config, chunk_shingles)
    digest_counts = count_by(join.profiles.where("n_shingles > 0"), "digest", "rows")
    edges = symmetrize_edges(join.pairs())
    neighbours = lookup_required(edges, digest_counts.toDF("target", "rows"), "target")
    match_counts = union_by_name(
        [digest_counts, project(neighbours, "rows", digest="source")]
    )
    totals = match_counts.groupBy("digest").agg((F.sum("rows") - 1).alias("n_links"))
    return (
        left_join_dimension(join.profiles, totals, "digest")
        .select("doc_id", "n_links")
        .fillna(0, "n_links")
    )


class _JaccardJoin:
    """The stages of a similarity join. An assignment maps a ``text_key`` to a ``tile``."""

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, chunk_shingles: int
    ) -> None:
        self._docs = docs.select("doc_id", "text")
        self._similarity = config
        self._chunk_shingles = chunk_shingles
        self.profiles = materialize(profile_texts(self._docs, config))

    def classes(self) -> DataFrame:
        """Return the profiles with a ``class`` column identifying their connected component."""
        rows = self.profiles.drop("common").withColumn("class", col("digest"))
        labels = materialize(
            _label_components(self._spanning_links(self._first_seats()))
        )
        rows = materialize(_apply_component_labels(rows, "class", labels))

        large_blocks = self._members.where("chunks > 1")
        if large_blocks.isEmpty():
            return rows
        classes = project(
            rows, "text_key", "class", alone=col("class") == col("digest")
        )
        members = _merge_isolated_classes(
            large_blocks.join(classes.distinct(), "text_key"), col("alone")
        )
        assignments = materialize(_assign_cross_class_tiles(materialize(members)))
        if assignments.isEmpty():
            return rows
        edges = _apply_component_labels(
            _apply_component_labels(
                self._spanning_links(assignments), "source", labels
            ),
            "target",
            labels,
        )
        return materialize(
            _apply_component_labels(rows, "class", _label_components(edges))
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of similar texts, identified by digest."""
        threshold_pct = self._similarity.percent

        def find_edges(tree: SignatureTree, digests: pa.Array) -> pa.Table:
            empty_cols = [np.zeros(0, np.int64)] * 4
            left, right, *sizes = map(
                np.concatenate, zip(empty_cols, *tree.links(threshold_pct))
            )
            endpoints = digests.take(np.minimum(left, right)), digests.take(
                np.maximum(left, right)
            )
            return pa.table(
                [*endpoints, *sizes], ["source", "target", "intersection", "union"]
            )

        large_blocks = self._members.where("chunks > 1").withColumn(
            "class", unhex(F.hex("text_key"))
        )
        cross_assignments = _assign_cross_class_tiles(
            _merge_isolated_classes(large_blocks, lit(True))
        )
        assignments = materialize(
            union_by_name([self._first_seats(), cross_assignments]).distinct()
        )
        schema = "source binary, target binary, intersection bigint, union bigint"
        return self._on_tiles(assignments, find_edges, schema).distinct()

    @cached_property
    def _members(self) -> DataFrame:
        """The texts in each ``block``, with the block's chunk count (``chunks``) and ``hub``.

        ``load`` is the fraction of a chunk's capacity that a text uses. Texts flagged ``aloof``
        do not need to be compared with each other within the block.
        """
        fraction = greatest(
            col("size") / self._chunk_shingles, lit(1 / _MAX_TEXTS_PER_CHUNK)
        )
        load = least(fraction, lit(1 / _MIN_TEXTS_PER_CHUNK)).cast("decimal(8,7)")
        candidates = assign_blocks(self._docs, self.profiles, self._similarity)
        members = _prune_by_excess(
            materialize(candidates.withColumn("load", load).drop("size"))
        )
        sort_key = when(col("excess").isNotNull(), struct("excess", "text_key"))
        hub = F.min(sort_key)["text_key"].alias("hub")
        blocks = members.groupBy("block").agg(
            _chunk_count("load"), count("*").alias("texts"), hub
        )
        return materialize(lookup_required(members, blocks.where("texts > 1"), "block"))

    def _first_seats(self) -> DataFrame:
        small_blocks = self._members.where("chunks = 1")
        # Fill these tiles to one third of capacity to keep their bitmaps small.
        num_tiles = 3 * (small_blocks.agg(_chunk_count("load")).first().chunks or 1)
        shared_tiles = project(
            small_blocks, "text_key", tile=pmod(xxhash64("block"), lit(num_tiles))
        )

        is_bridge = _hash_bucket(_TEXTS_PER_BRIDGE, "bridge") == 0
        chunks = array(
            _hash_bucket(col("chunks")),
            when(is_bridge, _hash_bucket(col("chunks"), "other")),
        )
        large_blocks = self._members.where("chunks > 1")
        all_chunks = sequence(lit(0).cast("bigint"), col("chunks") - 1)
        hub_chunks = when(col("text_key") == col("hub"), all_chunks)
        chunked = large_blocks.withColumn(
            "chunk", explode(hub_chunks.otherwise(array_compact(chunks)))
        )
        chunk_tiles = project(chunked, "text_key", tile=xxhash64("block", "chunk"))
        return materialize(union_by_name([shared_tiles, chunk_tiles]).distinct())

    def _spanning_links(self, assignments: DataFrame) -> DataFrame:
        """Return edges linking each text to the smallest digest in its tile-local component."""
        threshold_pct = self._similarity.percent

        def find_spanning_edges(tree: SignatureTree, digests: pa.Array) -> pa.Table:
            roots = tree.components(threshold_pct)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.table(
                {
                    "source": digests.take(non_roots),
                    "target": digests.take(roots[non_roots]),
                }
            )

        return self._on_tiles(
            assignments, find_spanning_edges, "source binary, target binary"
        )

    def _on_tiles(
        self,
        assignments: DataFrame,
        search_fn: Callable[[SignatureTree, pa.Array], pa.Table],
        schema: str,
    ) -> DataFrame:
        config = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("digest")
            shingle_sets = config.sets(tile["text"].combine_chunks())
            return search_fn(
                SignatureTree(shingle_sets), tile["digest"].combine_chunks()
            )

        key = col("text_key")
        candidates = self._docs.select(text_key(), "text").where(
            might_contain_key(key, assignments, key)
        )
        # Deduplicate before the shuffle. On a key collision, both texts go to that key's tiles.
        texts = candidates.groupBy("text_key").agg(collect_set("text").alias("texts"))
        rows = texts.join(assignments, "text_key").select(
            "tile", explode("texts").alias("text")
        )
        with_digests = project(
            rows, "tile", digest=text_digest(), text=make_valid_utf8("text")
        )
        return with_digests.groupBy("tile").applyInArrow(search_tile, schema)


def _prune_by_excess(members: DataFrame) -> DataFrame:
    """Drop members whose excess rules out a match even with their block's lowest-excess member."""
    excess = col("excess")
    only_common = col("only_common")
    min_excess = (
        members.where(excess.isNotNull())
        .groupBy("block")
        .agg(F.min(excess).alias("least"))
    )
    is_unmatchable = only_common & (excess + col("least") > WHOLE_EXCESS)
    is_isolated = only_common & (2 * excess > WHOLE_EXCESS)
    candidates = left_join_dimension(members, min_excess, "block").where(
        ~is_unmatchable
    )
    return project(candidates, "block", "text_key", "load", "excess", aloof=is_isolated)


def _merge_isolated_classes(members: DataFrame, condition: Column) -> DataFrame:
    """Assign one ``class`` to ``aloof`` members meeting ``condition``, to skip comparing them."""
    merged_class = when(col("aloof") & condition, lit(b"")).otherwise(col("class"))
    return members.withColumn("class", merged_class)


def _assign_cross_class_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that any two members of a block with a different ``class`` share a tile.

    Each block's main class (largest total load) and its remaining, minor classes are chunked
    separately. A tile is created for each pair of chunks that includes at least one minor chunk.
    """
    class_loads = members.groupBy("block", "class").agg(F.sum("load").alias("load"))
    blocks = class_loads.groupBy("block").agg(
        F.max(struct("load", "class"))["class"].alias("main"),
        ceil(F.max("load")).alias("main_chunks"),
        ceil(F.sum("load") - F.max("load")).alias("stray_chunks"),
    )
    minor_chunks = col("stray_chunks")
    main_chunks = col("main_chunks")
    is_minor = col("class") != col("main")
    chunk_id = when(is_minor, _hash_bucket(minor_chunks)).otherwise(
        minor_chunks + _hash_bucket(main_chunks)
    )
    num_partners = when(is_minor, minor_chunks + main_chunks).otherwise(minor_chunks)
    replicated = lookup_required(
        members, blocks.where(minor_chunks > 0), "block"
    ).withColumn(
        "partner",
        explode(sequence(lit(0).cast("bigint"), num_partners.cast("bigint") - 1)),
    )
    chunk_pair = array_sort(array(chunk_id.cast("bigint"), "partner"))
    return project(
        replicated, "text_key", tile=xxhash64("block", chunk_pair)
    ).distinct()


def _chunk_count(load_col: str) -> Column:
    return ceil(F.sum(load_col)).cast("bigint").alias("chunks")


def _hash_bucket(num_buckets: Column | int, salt: str = "chunk") -> Column:
    """Hash ``text_key`` with ``salt`` to a bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64("text_key", lit(salt)), lit(num_buckets).cast("bigint"))


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(materialize(symmetrize_edges(edges)))


def _apply_component_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = left_join_dimension(df, labels.withColumnRenamed("node", column), column)
    return labelled.withColumn(column, coalesce("component", column)).drop("component")
