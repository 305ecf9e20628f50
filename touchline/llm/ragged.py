"""Ragged arrays: variable-length rows stored in one flat array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Flat values with row offsets, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, prefix_sums(sizes))

    @classmethod
    def of_binary(
        cls, array: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View the bytes of a non-null string or binary array as rows of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_characters(cls, texts: pa.Array) -> RaggedArray:
        """Decode non-null strings into rows of Unicode code points."""
        utf32 = str(cls.of_binary(texts).values.data, "utf-8").encode("utf-32-le")
        return cls.of_sizes(
            np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self.sizes)))

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return concat_ranges(self.sizes)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's entry once per value of that row."""
        return np.repeat(per_row, self.sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer or boolean array aligned with ``self.values``."""
        return np.diff(prefix_sums(values)[self.bounds])

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        indices = np.repeat(self.bounds[:-1], sizes) + concat_ranges(sizes)
        return RaggedArray.of_sizes(self.values[indices], sizes)

    def sorted(self) -> RaggedArray:
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def runs(self, weights: np.ndarray | None = None) -> tuple[RaggedArray, np.ndarray]:
        """Run-length encode each row, returning run values and their lengths or total weights."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        offsets = np.flatnonzero(is_run_start)
        totals = np.diff(offsets if weights is None else prefix_sums(weights)[offsets])
        return (
            RaggedArray(
                self.values[offsets[:-1]], np.searchsorted(offsets, self.bounds)
            ),
            totals,
        )

    def to_lists(self, items: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, using ``items`` in place of the values if given."""
        offsets = pa.array(self.bounds, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.values if items is None else items
        )

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers).cast(
            pa.binary()
        )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. size - 1`` for each size in ``sizes``."""
    offsets = prefix_sums(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
