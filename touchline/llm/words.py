"""Vectorized tokenization and hashing of text batches, without a Python object per token.

Tokens and n-grams are compared by 64-bit hashes. The probability of any n-gram hash collision
within a million-token text is about one in forty million.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.ragged import RaggedArray, concat_ranges, prefix_sums

WHITESPACE = b" \t\n\v\f\r"

_IS_WORD_BYTE = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]

# Byte-to-class lookup tables. A token is a run of bytes with the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))
NON_NEWLINE_CLASSES = bytes(byte != ord("\n") for byte in range(256))
WORD_CLASSES = bytes(_IS_WORD_BYTE)
WORD_OR_SYMBOL_CLASSES = bytes(
    NON_WHITESPACE_CLASSES[byte] + _IS_WORD_BYTE[byte] for byte in range(256)
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens for a batch of texts, stored as byte ranges in a concatenated UTF-8 buffer."""

    utf8: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, class_table: bytes = NON_WHITESPACE_CLASSES
    ) -> TokenizedTexts:
        utf8 = RaggedArray.of_binary(texts)
        byte_classes = np.frombuffer(
            utf8.values.tobytes().translate(class_table), np.uint8
        )
        runs, lengths = utf8.with_values(byte_classes).runs()
        run_offsets = prefix_sums(lengths)
        token_run_indices = np.flatnonzero(runs.values)
        return cls(
            utf8, run_offsets[token_run_indices], run_offsets[token_run_indices + 1]
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters, marks and digits, preserving character offsets."""
        normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls.split(pc.utf8_lower(normalized), WORD_CLASSES)

    @cached_property
    def by_text(self) -> RaggedArray:
        """Token indices, grouped into one row per text."""
        return RaggedArray(
            np.arange(len(self.starts)), np.searchsorted(self.starts, self.utf8.bounds)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hash_sums = self._block_hashes(self.starts, lengths) + lengths.view(np.uint64)
        long_token_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_token_indices] - 1) // 8
        token_indices = np.repeat(long_token_indices, extra_block_counts)
        block_offsets = 8 * (concat_ranges(extra_block_counts) + 1)
        extra_hashes = self._block_hashes(
            self.starts[token_indices] + block_offsets,
            lengths[token_indices] - block_offsets,
        )
        np.add.at(
            hash_sums,
            token_indices,
            mix64(extra_hashes + block_offsets.view(np.uint64)),
        )
        return mix64(hash_sums)

    def stem_hashes(self, suffix_bytes: int, min_stem_bytes: int) -> np.ndarray:
        """Hash each token without its last ``suffix_bytes``; stems under ``min_stem_bytes`` get 0."""
        stems = TokenizedTexts(
            self.utf8, self.starts, np.maximum(self.ends - suffix_bytes, self.starts)
        )
        return stems.hashes * (stems.ends - stems.starts >= min_stem_bytes)

    def windows(self, width: int) -> RaggedArray:
        """Return the start index of each sliding window of ``width`` tokens, grouped by text."""
        tokens = self.by_text
        return tokens.where(tokens.values + width <= tokens.spread(tokens.bounds[1:]))

    def window_hashes(self, offsets: Sequence[int]) -> np.ndarray:
        """Combine the token hashes at ``offsets`` from each token; see :meth:`windows`."""
        return hash_windows(self.hashes, offsets)

    def ngrams(self, width: int) -> RaggedArray:
        """Return the hashes of all n-grams of ``width`` tokens, grouped by text."""
        window_starts = self.windows(width)
        return window_starts.with_values(
            self.window_hashes(range(width))[window_starts.values]
        )

    def character_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.utf8.values & 0xC0 == 0x80)
        starts, ends, text_starts = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (self.starts, self.ends, self.utf8.bounds[:-1])
        )
        text_starts = self.by_text.spread(text_starts)
        return starts - text_starts, ends - text_starts

    @cached_property
    def _eight_bytes_at(self) -> np.ndarray:
        padded = self.utf8.values.tobytes() + bytes(8)
        return np.ndarray(len(self.utf8.values), "<u8", padded, strides=(1,))

    def _block_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at ``offsets`` from each position, padding past the end with zeros."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= _ODD_MULTIPLIER
    return combined
