"""Vectorised canonical, length-limited Huffman coding for token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from touchline.llm.ragged import RaggedArray, concat_ranges, prefix_sums
from touchline.llm.tokenizer import ID_TYPE

# A code plus its offset within its first byte (up to 7 bits) must fit in 32 bits.
MAX_CODE_LENGTH = 24
TOKENS_PER_CHECKPOINT = 256

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length per id, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, "A fast algorithm for optimal
    length-limited Huffman codes", 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    leaf_masks, merged = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, merged[0:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, defined by its lengths. Codes are assigned by length, then id."""

    lengths: np.ndarray

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each row's encoded bytes and checkpoints (row bit offsets of every 256th id)."""
        lengths = self.lengths[ids.values]
        if not lengths.all():
            raise ValueError("An id has no code")
        bit_bounds = prefix_sums(lengths)
        byte_bounds = prefix_sums((np.diff(bit_bounds[ids.bounds]) + 7) // 8)
        offsets = bit_bounds[:-1] + ids.spread(
            8 * byte_bounds[:-1] - bit_bounds[ids.bounds[:-1]]
        )

        # A code spans at most two consecutive 32-bit words. Codes never overlap, so adding them
        # is equivalent to a bitwise OR.
        pairs = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        np.add.at(
            pairs,
            offsets >> 5,
            self._codes[ids.values] >> (offsets & 31).view(np.uint64),
        )
        words = (pairs >> 32 | np.roll(pairs, 1)).astype(">u4")
        payload = RaggedArray(words.view(np.uint8)[: byte_bounds[-1]], byte_bounds)

        counts = _checkpoint_counts(ids.sizes)
        starts = np.repeat(ids.bounds[:-1], counts)
        checkpoints = (
            bit_bounds[starts + concat_ranges(counts) * TOKENS_PER_CHECKPOINT]
            - bit_bounds[starts]
        )
        return payload, RaggedArray.of_sizes(checkpoints, counts)

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """Decode rows of the given sizes, processing all checkpoint segments in lockstep."""
        padded = payload + bytes(TOKENS_PER_CHECKPOINT * MAX_CODE_LENGTH // 8 + 4)
        byte_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        offsets = checkpoints.astype(np.uint32)
        entries = np.empty((TOKENS_PER_CHECKPOINT, len(offsets)), np.uint32)
        for step_entries in entries:
            lookahead = byte_windows.take(offsets >> 3) << (offsets & 7)
            step_entries[:] = self._table.take(lookahead >> (32 - self._width))
            offsets += step_entries & (2**_LENGTH_BITS - 1)

        counts = _checkpoint_counts(sizes)
        ids_left = (
            np.repeat(sizes, counts) - concat_ranges(counts) * TOKENS_PER_CHECKPOINT
        )
        ids = (
            entries.T[np.arange(TOKENS_PER_CHECKPOINT) < ids_left[:, None]]
            >> _LENGTH_BITS
        )
        return RaggedArray.of_sizes(ids.astype(ID_TYPE), sizes)

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of lookup table entries for each."""
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        ids, entry_counts = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = prefix_sums(entry_counts)[:-1].view(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The lookup table from each ``_width``-bit pattern to its first code's id and length."""
        ids, entry_counts = self._canonical
        entries = np.repeat(ids << _LENGTH_BITS | self.lengths[ids], entry_counts)
        return np.resize(entries, 1 << self._width).astype(np.uint32)


def _checkpoint_counts(sizes: np.ndarray) -> np.ndarray:
    return (sizes + TOKENS_PER_CHECKPOINT - 1) // TOKENS_PER_CHECKPOINT
