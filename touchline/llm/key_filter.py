"""A fixed-size Bloom filter for dropping non-matching rows before a join's shuffle.

It has no false negatives. The false positive rate climbs with tens of millions of keys, which
makes the downstream join more expensive but does not change its result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned

from touchline.llm.tasks import ship_package

# A key's top bits select a 64-bit cell (8 MB in total); three 6-bit fields each select a bit in it.
_CELL_BITS = 20
_BIT_SHIFTS = (26, 32, 38)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored sparsely as the indices and bits of its non-empty cells."""

    cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def broadcast(cls, df: DataFrame, key: Column) -> Broadcast[BloomFilter]:
        """Build and broadcast a filter from a column of 64-bit hashes."""
        first_bit, second_bit, third_bit = (
            expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
            for shift in _BIT_SHIFTS
        )
        non_empty_cells = (
            df.select(key.alias("key"))
            .groupBy(shiftrightunsigned("key", 64 - _CELL_BITS))
            .agg(bit_or(first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)))
            .toArrow()
        )
        cells, bits = (column.to_numpy() for column in non_empty_cells.columns)
        return df.sparkSession.sparkContext.broadcast(cls(cells, bits.view(np.uint64)))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned ``keys`` that might be in the filter."""
        bits = self._table[(keys >> (64 - _CELL_BITS)).view(np.int64)]
        mask = bits != 0
        candidates = np.flatnonzero(mask)
        for shift in _BIT_SHIFTS:
            mask[candidates] &= (
                bits[candidates] >> ((keys[candidates] >> shift) & 63)
            ) & 1 == 1
        return mask

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << _CELL_BITS, np.uint64)
        table[self.cells] = self.bits
        return table


def might_contain_key(key: Column, build_df: DataFrame, build_key: Column) -> Column:
    """Test the hash ``key`` against a Bloom filter of ``build_key``. May give false positives."""
    ship_package(build_df.sparkSession)
    bloom = BloomFilter.broadcast(build_df, build_key)

    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(bloom.value.passes(keys.to_numpy().view(np.uint64)))

    return arrow_udf(might_contain, "boolean")(key)
