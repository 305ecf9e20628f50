"""An exact Jaccard self-join of the sets in one tile, by dual traversal of a signature tree.

A leaf stores one set's bitmap and size. An internal node stores the OR of its children's bitmaps
and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound on the overlap of
any two sets below them, so most node pairs are pruned near the root. Every token shared by two sets
in the tile has its own bit, so the bound at the leaves is the exact intersection size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from touchline.llm.ragged import RaggedArray

_FAN_OUT = 4
_BITMAP_WORDS_PER_STEP = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one level of the tree."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray


class SimilarPairs(NamedTuple):
    """Pairs of row indices, with the intersection and union sizes of their sets."""

    left: np.ndarray
    right: np.ndarray
    intersection: np.ndarray
    union: np.ndarray


class SignatureTree:
    """An index over one or more sets, each a non-empty row of sorted, distinct hashes."""

    def __init__(self, sets: RaggedArray) -> None:
        # Sets with the same minimum hash are likely to be similar, so sort them together.
        self._row_at = np.lexsort((sets.sizes, sets.values[sets.bounds[:-1]]))
        sizes = sets.sizes[self._row_at]
        self.levels = [TreeLevel(_build_bitmaps(sets)[self._row_at], sizes, sizes)]
        while len((children := self.levels[-1]).bitmaps) > 1:
            starts = np.arange(0, len(children.bitmaps), _FAN_OUT)
            reducers = (np.bitwise_or, np.minimum, np.maximum)
            self.levels.append(
                TreeLevel(*(f.reduceat(x, starts) for f, x in zip(reducers, children)))
            )
        self.node_pairs_visited = 0

    def links(self, percent: int) -> Iterator[SimilarPairs]:
        """Yield batches of all pairs with a Jaccard similarity of at least ``percent`` percent."""
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root)]
        batch_size = max(1, _BITMAP_WORDS_PER_STEP // self.levels[0].bitmaps.shape[1])
        while stack:
            height, left, right = stack.pop()
            self.node_pairs_visited += len(left)
            overlap, union = _overlap_bounds(self.levels[height], left, right)
            is_candidate = 100 * overlap >= percent * union
            if height:
                left, right = self._child_pairs(
                    height, left[is_candidate], right[is_candidate]
                )
                chunks = [
                    slice(start, start + batch_size)
                    for start in range(0, len(left), batch_size)
                ]
                stack += [(height - 1, left[chunk], right[chunk]) for chunk in chunks]
            else:
                columns = (self._row_at[left], self._row_at[right], overlap, union)
                yield SimilarPairs(
                    *(values[is_candidate & (left != right)] for values in columns)
                )

    def components(self, percent: int) -> np.ndarray:
        """Label each set with the minimum row index in its connected component of :meth:`links`."""
        parent = np.arange(len(self._row_at))
        for left, right, *_ in self.links(percent):
            while (is_unmerged := parent[left] != parent[right]).any():
                left = parent[left[is_unmerged]]
                right = parent[right[is_unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
        return parent

    def _child_pairs(self, height: int, left: np.ndarray, right: np.ndarray) -> tuple:
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left = left[:, None] * _FAN_OUT + left_offsets
        right = right[:, None] * _FAN_OUT + right_offsets
        is_valid = (left <= right) & (right < len(self.levels[height - 1].bitmaps))
        return left[is_valid], right[is_valid]


def _overlap_bounds(level: TreeLevel, left: np.ndarray, right: np.ndarray) -> tuple:
    """Return each node pair's intersection upper bound and the minimum union size at that bound."""
    shared_bits = np.bitwise_count(level.bitmaps[left] & level.bitmaps[right]).sum(
        axis=1, dtype=int
    )
    overlap = np.minimum(
        shared_bits, np.minimum(level.greatest_size[left], level.greatest_size[right])
    )
    left_size, right_size = (
        np.maximum(level.least_size[side], overlap) for side in (left, right)
    )
    return overlap, left_size + right_size - overlap


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    codes, _ = pd.factorize(sets.values)
    is_shared = np.bincount(codes) > 1
    bits = sets.with_values((np.cumsum(is_shared) - 1)[codes]).where(is_shared[codes])
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets.sizes) * width, np.uint64)
    masks = np.uint64(1) << (bits.values & 63).view(np.uint64)
    np.add.at(bitmaps, bits.rows * width + (bits.values >> 6), masks)
    return bitmaps.reshape(-1, width)
