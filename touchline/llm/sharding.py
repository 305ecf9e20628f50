"""Deterministically shuffle rows into shards using a keyed permutation of the row numbers.

A Feistel network permutes the integers below a power of four. Reapplying it to out-of-range
results (cycle walking; Black and Rogaway, "Ciphers with arbitrary finite domains", 2002) restricts
the permutation to valid row numbers. The mapping from row to shuffled position, and its inverse,
can therefore be computed from the seed and the row count alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, to_json, xxhash64

from touchline.llm.tasks import ship_package
from touchline.llm.words import mix64
from touchline.operators.ordering import ascending, number_rows

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudo-random permutation of ``0 .. size - 1``."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert the permutation. Slot ``s`` of shard ``k`` is position ``s * num_shards + k``."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys[::-1])
        )

    @property
    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        return mix64(mix64(seeds) + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Rows are ordered by ``key`` (nulls last) with a content hash as tiebreaker, so the result is
    independent of partitioning. Every row gets a unique position, including duplicate, null, empty
    and very long rows. Shard sizes differ by at most one row and slots are contiguous. Existing
    columns with the same names are replaced, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(df.sparkSession)
    rows = df.drop("row_number", "shard", "slot").select(struct("*").alias("row"))
    keyed = rows.withColumns({"key": col("row")[key], "tie": xxhash64(to_json("row"))})
    numbered = number_rows(keyed, "number", ascending("key", "tie"), has_copies=True)
    permutation = Permutation(df.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    row_number = col("number") - 1
    return numbered.withColumn(
        "position", arrow_udf(permute, "bigint")(row_number)
    ).select(
        "row.*",
        row_number.alias("row_number"),
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards}").alias("slot"),
    )


def write_shards(df: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by ``shard``, with rows in slot order when files are read by name.

    Multiple tasks can write to one shard, so the number of shards does not limit parallelism.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
