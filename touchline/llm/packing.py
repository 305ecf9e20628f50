"""Pack documents into fixed-size sequences with the Sum-of-Squares bin packing algorithm.

The algorithm (Csirik et al., "On the Sum-of-Squares algorithm for bin packing", 2006) is online:
it counts the open bins at each fill level and assigns each piece to the bin that minimises the sum
of the squared counts. This keeps bins available for pieces of every size.

Pieces are hash-partitioned into independent lanes of roughly equal size. Each task streams its
lanes and holds a single fill-level histogram, so only the number of lanes grows with the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    pmod,
    repeat,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.llm.tasks import ship_package
from touchline.llm.tokenizer import ID_TYPE, id_count, tokenize

WINDOW = 4096
DOCUMENTS_PER_LANE = 20_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = WINDOW,
    with_ids: bool = False,
    documents_per_lane: int = DOCUMENTS_PER_LANE,
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``) into sequences of up to ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Only documents longer than the
    window are split. Token ids are shuffled and returned only if ``with_ids`` is set.

    A null or empty text yields only the EOS token. Each row is treated as a document, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored, and empty input gives empty output.
    The result is independent of partitioning and row order. Sequence ids are unique but may have
    gaps.
    """
    pieces = split_into_pieces(tokenize(docs, tokenizer_path, eos_id), window)
    num_lanes = max(1, math.ceil(docs.count() / documents_per_lane))
    return assign_pieces_to_sequences(
        pieces if with_ids else pieces.drop("ids"), window, num_lanes
    )


def split_into_pieces(tokenized: DataFrame, window: int) -> DataFrame:
    """Split each document's ``ids`` into pieces of ``window`` tokens plus any remainder."""
    starts = sequence(lit(0).cast("bigint"), id_count("ids") - 1, lit(window))
    first_byte = (col("start") * ID_TYPE.itemsize + 1).cast("int")
    pieces = tokenized.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        id_count("ids").alias("doc_tokens"),
        substring("ids", first_byte, window * ID_TYPE.itemsize).alias("ids"),
    )
    length = id_count("ids").alias("length")
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", length, checksum, "doc_tokens", "ids")


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int, num_lanes: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_pieces`.

    Pieces are processed in hash order because the algorithm works best on randomly ordered sizes.
    """
    ship_package(pieces.sparkSession)
    columns = pieces.columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lanes_and_lengths = zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            )
            for row, (lane, length) in enumerate(lanes_and_lengths):
                if lane != current_lane:
                    current_lane = lane
                    packer = SumOfSquaresPacker(window)
                bin_id, offset = packer.place(length)
                assignments[:, row] = bin_id * num_lanes + lane, offset
            packed = batch.select(columns).append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield packed.append_column("offset", pa.array(assignments[1]))

    assignment_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    return (
        pieces.withColumn("arrival", xxhash64("doc_id", "start", "ids_crc32"))
        .withColumn("lane", pmod("arrival", lit(num_lanes)))
        .repartition("lane")
        .sortWithinPartitions("lane", "arrival", "doc_id", "start", "doc_tokens")
        .mapInArrow(pack_partition, StructType([*pieces.schema, *assignment_schema]))
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Build training rows (``sequence_id``, ``piece_lengths``, ``ids``) from packed pieces.

    The pieces must have been packed with ``with_ids=True``. Each sequence is padded to ``window``
    tokens unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    num_tokens = col("used")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(window - num_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            col("pieces.length").alias("piece_lengths"),
            concat(token_ids, padding).alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks the open bins (partly filled sequences) of one lane."""

    def __init__(self, window: int) -> None:
        self._window = window
        # Entries 0 and ``window`` stay zero, since empty and full bins are not counted.
        self._count_at = np.zeros(window + 1, np.int32)
        self._open_at: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        level = self._best_level(length)
        if level:
            bin_id = self._open_at[level].pop()
            self._count_at[level] -= 1
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level + length < self._window:
            self._open_at[level + length].append(bin_id)
            self._count_at[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares, taking the highest on a tie."""
        max_level = self._window - length
        src_counts = self._count_at[: max_level + 1]
        dst_counts = self._count_at[length:]
        delta = np.where(
            src_counts > 0, 2 * (dst_counts - src_counts) + 2, np.iinfo(np.int32).max
        )
        delta[0] = 2 * dst_counts[0] + 1
        delta[max_level] -= 1
        return max_level - int(np.argmin(delta[::-1]))
