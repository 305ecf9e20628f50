"""Read and write compressed token id files, sorted by document.

All files share one Huffman code, built from corpus-wide token id frequencies. Documents are
encoded before sorting, so the only large shuffle moves compressed bytes.

A directory contains ``part-*.huff`` files and a ``manifest.json``, written last, that lists them
in order with their token counts. Numbers are little-endian. The file layout is::

    "HUFFIDS1", u32 size, zlib(one byte per id: its code length), blocks...

Each block can be decoded independently given the Huffman code. The block layout is::

    u32 documents, u32 checkpoints, u32 body size, u32 body CRC-32,
    per document (i64 doc_id, u8 doc_id is null, u32 tokens),
    per checkpoint (u32 bit offset in the payload), payload

Each document is byte-aligned and has one checkpoint per 256 ids.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id, xxhash64

from touchline.llm.files import create_file, open_file, task_file_name
from touchline.llm.huffman import HuffmanCode, compute_code_lengths
from touchline.llm.ragged import RaggedArray
from touchline.llm.tasks import ship_package, slice_by_bytes
from touchline.llm.tokenizer import ID_TYPE
from touchline.sources.filesystem import Location
from touchline.sources.scratch import temporary_table

MAX_CODE_BITS = 18
BLOCK_BYTES = 1 << 19

_MAGIC = b"HUFFIDS1"
_MANIFEST = "manifest.json"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<4I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype("<u4")
_MAX_PAYLOAD_BYTES = 1 << 28


def write_token_files(
    tokenized: DataFrame,
    folder: str,
    max_code_bits: int = MAX_CODE_BITS,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write the output of :func:`~touchline.llm.tokenizer.tokenize` to a new or empty directory.

    Documents are sorted by ascending ``doc_id``, nulls last. Rows with duplicate ids are all
    written, with ties broken by content. A null or empty text is stored as just its end id, and a
    long text makes its block exceed ``block_bytes``. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = tokenized.sparkSession
    ship_package(spark)
    target = Location(spark, str(folder))
    target.create_folder()
    with ExitStack() as stack:
        with temporary_table(spark, tokenized.select("doc_id", "ids")) as ids_df:
            code = HuffmanCode(compute_code_lengths(count_ids(ids_df), max_code_bits))
            encoded_df = stack.enter_context(
                temporary_table(spark, _encode(ids_df, code))
            )
        sort_keys = [asc_nulls_last("doc_id"), "content", "copy"]
        sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        files = _write_partitions(sorted_df, target.uri, code, block_bytes).collect()
    (target / _MANIFEST).create_text(
        json.dumps([file.asDict() for file in sorted(files)])
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``ids``.

    The read fails if a file is corrupt or its token count does not match the manifest.
    """
    ship_package(spark)
    source = Location(spark, str(folder))
    files = json.loads((source / _MANIFEST).read_text())
    uri = source.uri
    starts = [0, *accumulate(file["tokens"] for file in files)]
    ranges_bc = spark.sparkContext.broadcast([*zip(files, starts, starts[1:])])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            file, start, end = ranges_bc.value[file_index]
            with open_file(f"{uri}/{file['name']}") as stream:
                for doc_ids, ids in read_blocks(stream):
                    columns = [doc_ids, start + ids.bounds[:-1], ids.to_binary()]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])
                    start += len(ids.values)
            if start != end:
                raise ValueError(
                    f"{file['name']} does not hold the ids that the manifest lists"
                )

    file_indices = spark.range(0, len(files), numPartitions=max(1, len(files)))
    return file_indices.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def count_ids(tokenized: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                ids = RaggedArray.of_binary(batch["ids"][row_slice], ID_TYPE).values
                counts = np.bincount(ids, minlength=len(totals))
                totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    ids, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("count").toArrow()
    )
    totals = np.zeros(ids.max(initial=0) + 1, np.int64)
    totals[ids] = counts
    return totals


def read_blocks(stream: BinaryIO) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the document ids and token ids of each block in a file."""
    magic, size = _FILE_HEADER.unpack(stream.read(_FILE_HEADER.size))
    if magic != _MAGIC:
        raise ValueError("This is not a token file")
    code = HuffmanCode(np.frombuffer(zlib.decompress(stream.read(size)), np.uint8))
    while header := stream.read(_BLOCK_HEADER.size):
        document_count, checkpoint_count, size, checksum = _BLOCK_HEADER.unpack(header)
        body = stream.read(size)
        if zlib.crc32(body) != checksum:
            raise ValueError("A block of a token file is damaged")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, document_count)
        checkpoints = np.frombuffer(
            body, _CHECKPOINT_DTYPE, checkpoint_count, documents.nbytes
        )
        payload = body[documents.nbytes + checkpoints.nbytes :]
        doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
        yield doc_ids, code.decode(
            payload, checkpoints, documents["tokens"].astype(np.int64)
        )


def _encode(tokenized: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                ids = RaggedArray.of_binary(batch["ids"][row_slice], ID_TYPE)
                payload, checkpoints = code.encode(ids)
                doc_ids = batch["doc_id"][row_slice].cast(pa.int64())
                columns = [
                    doc_ids,
                    ids.sizes,
                    checkpoints.to_binary(),
                    payload.to_binary(),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "tokens", "checkpoints", "payload"]
                )

    schema = "doc_id bigint, tokens bigint, checkpoints binary, payload binary"
    # A unique row id lets range partition boundaries fall between duplicates, avoiding skew.
    tiebreakers = {
        "content": xxhash64("tokens", "payload"),
        "copy": monotonically_increasing_id(),
    }
    return tokenized.mapInArrow(encode_partition, schema).withColumns(tiebreakers)


def _write_partitions(
    encoded_df: DataFrame, uri: str, code: HuffmanCode, block_bytes: int
) -> DataFrame:
    compressed_lengths = zlib.compress(code.lengths.tobytes())
    header = _FILE_HEADER.pack(_MAGIC, len(compressed_lengths)) + compressed_lengths

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            rows[row_slice]
            for rows in batches
            for row_slice in slice_by_bytes(rows["payload"], block_bytes)
        )
        first_block = next(blocks, None)
        if first_block is None:
            return
        file = {"name": task_file_name(".huff"), "documents": 0, "tokens": 0}
        with create_file(f"{uri}/{file['name']}") as stream:
            stream.write(header)
            for rows in chain([first_block], blocks):
                stream.write(_serialize_block(rows))
                file["documents"] += len(rows)
                file["tokens"] += rows["tokens"].sum().as_py()
        yield pa.RecordBatch.from_pylist([file])

    return encoded_df.mapInArrow(
        write_partition, "name string, documents bigint, tokens bigint"
    )


def _serialize_block(rows: pa.RecordBatch) -> bytes:
    payload = RaggedArray.of_binary(rows["payload"])
    bit_offsets = RaggedArray.of_binary(rows["checkpoints"], "<i8")
    if len(payload.values) > _MAX_PAYLOAD_BYTES:
        raise ValueError("A document is too long for the 32-bit offsets of a block")
    documents = np.empty(len(rows), _DOCUMENT_DTYPE)
    documents["doc_id"] = rows["doc_id"].fill_null(0)
    documents["is_null"] = rows["doc_id"].is_null()
    documents["tokens"] = rows["tokens"]
    checkpoints = (
        bit_offsets.values + bit_offsets.spread(8 * payload.bounds[:-1])
    ).astype(_CHECKPOINT_DTYPE)
    body = documents.tobytes() + checkpoints.tobytes() + payload.values.tobytes()
    return (
        _BLOCK_HEADER.pack(len(rows), len(checkpoints), len(body), zlib.crc32(body))
        + body
    )
