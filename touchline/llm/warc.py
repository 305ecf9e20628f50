"""Write, read and deduplicate WARC archives.

Only headers are shuffled: first by payload digest to select the canonical record for each payload,
then by archive. Payloads stream from each source archive to its output within a single task.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm import warc_format
from touchline.llm.files import create_file, open_file, task_file_name
from touchline.llm.tasks import SLICE_BYTES, ship_package, slice_by_bytes
from touchline.llm.warc_format import Record
from touchline.operators.lookups import lookup_optional, lookup_required
from touchline.operators.projections import project
from touchline.session import estimate_partition_count
from touchline.sources.filesystem import Location
from touchline.sources.scratch import materialize, temporary_table

HEADER_SCHEMA = (
    "archive string, ordinal bigint, record_id string, record_type string, page_id bigint, "
    "url string, date string, payload_bytes bigint, payload_digest string, refers_to_record string"
)

_SUCCESS_MARKER = "_SUCCESS"


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Write a response record per row (``page_id``, ``url``, ``html``), one file per partition.

    The output directory must be new or empty. Null ``html`` becomes an empty payload, a null
    ``url`` becomes ``about:blank`` and a null ``page_id`` stays null. Pages are neither truncated
    nor deduplicated, and other columns are ignored. Empty input produces no archive.
    """
    target = _create_output_folder(pages.sparkSession, output_dir)
    warc_date = _format_warc_date(captured_at)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"{uri}/{task_file_name('.warc.gz')}"
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in slice_by_bytes(batch["html"])
        )
        records = (
            warc_format.build_response_record(
                warc_format.make_record_id(archive, ordinal), warc_date, **page
            )
            for ordinal, page in enumerate(chain.from_iterable(chunks))
        )
        yield pa.record_batch(
            {"records": [_write_archive(archive, warc_date, records)]}
        )

    html = coalesce(col("html").cast("binary"), lit(b""))
    _write_and_mark_complete(
        project(pages, "page_id", "url", html=html).mapInArrow(
            write_partition, "records bigint"
        ),
        target,
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payload: bool = False
) -> DataFrame:
    """Read response and revisit records as :data:`HEADER_SCHEMA` rows, optionally with ``payload``.

    A response's size and digest are computed from its payload. A revisit has a null size and
    payload until :func:`resolve_revisits` joins it to its response. A corrupt archive fails the read.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(
        HEADER_SCHEMA + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _read_captures(archive):
                rows.append(row)
                buffered_bytes += len(archive) + (row["payload_bytes"] or 0)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _list_archives(spark, input_dir).mapInArrow(read_partition, spark_schema)


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_payload_bytes: int = 0
) -> None:
    """Copy archives to a new or empty directory, deduplicating their payloads.

    Among responses with identical payloads of at least ``min_payload_bytes``, the one with the
    highest page id is canonical. Nulls rank lowest, and ties go to the last record by archive and
    ordinal. Duplicates become revisits of that record, and existing revisits are updated to
    reference it. Other records pass through. Each file gets a new warcinfo record; copied records
    keep their ids but have their lengths and digests recomputed.
    """
    target = _create_output_folder(spark, output_dir)
    warc_date = _format_warc_date(None)
    uri = target.uri

    def rewrite_archive(changes: pa.Table) -> pa.Table:
        source_archive = changes["archive"][0].as_py()
        revisits = {change["ordinal"]: change for change in changes.to_pylist()}
        with open_file(source_archive) as stream:
            records = _replace_with_revisits(warc_format.read_records(stream), revisits)
            count = _write_archive(
                f"{uri}/{_output_file_name(source_archive)}", warc_date, records
            )
        return pa.table({"records": [count]})

    archives = _list_archives(spark, input_dir)
    with temporary_table(spark, read_archives(spark, input_dir)) as headers:
        revisits = plan_revisits(headers, min_payload_bytes)
        changes = revisits.unionByName(archives, allowMissingColumns=True)
        # These partitions are tiny but expensive to process, so they must not be coalesced.
        num_partitions = estimate_partition_count(
            spark, 2 * archives.count(), rows_per_task=1
        )
        by_archive = changes.repartition(num_partitions, "archive").groupBy("archive")
        _write_and_mark_complete(
            by_archive.applyInArrow(rewrite_archive, "records bigint"), target
        )


def plan_revisits(headers: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return each duplicate capture's ``archive``, ``ordinal``, digest and canonical ``original``."""
    captures = headers.where(
        coalesce(col("payload_bytes") >= min_payload_bytes, lit(True))
    )
    candidate = struct("page_id", "archive", "ordinal", "record_id", "url", "date")
    original = F.max(when(col("record_type") == "response", candidate)).alias(
        "original"
    )
    originals = (
        captures.groupBy("payload_digest")
        .agg(original, F.count("*").alias("captures"))
        .where("captures > 1 AND original IS NOT NULL")
    )
    return (
        lookup_required(captures, originals, "payload_digest")
        .where("archive != original.archive OR ordinal != original.ordinal")
        .select("archive", "ordinal", "payload_digest", "original")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich revisits with the referenced response's size, payload and page id (``refers_to``).

    These columns are null if the response is missing from ``records``.
    """
    records = materialize(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    originals = project(
        responses, *payload_columns, refers_to_record="record_id", refers_to="page_id"
    )
    resolved = lookup_optional(revisits, originals, "refers_to_record")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List archives recursively without reading them, balancing partitions by file size."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(str(input_dir))
    return project(files, archive="_metadata.file_path")


def _read_captures(archive: str) -> Iterator[dict]:
    with open_file(archive) as stream:
        for ordinal, record in enumerate(warc_format.read_records(stream)):
            fields = record.named()
            record_type, page_id = fields.get("warc-type"), fields.get(
                warc_format.PAGE_ID.lower()
            )
            if record_type not in ("response", "revisit"):
                continue
            payload = record.split()[1] if record_type == "response" else None
            declared_digest = (
                fields.get("warc-payload-digest", "").rpartition(":")[2] or None
            )
            yield {
                "archive": archive,
                "ordinal": ordinal,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(page_id) if page_id else None,
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_bytes": None if payload is None else len(payload),
                "payload_digest": (
                    declared_digest if payload is None else warc_format.digest(payload)
                ),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload": payload,
            }


def _replace_with_revisits(
    records: Iterable[Record], revisits: dict[int, dict]
) -> Iterator[Record]:
    for ordinal, record in enumerate(records):
        if change := revisits.get(ordinal):
            yield warc_format.to_revisit_record(
                record, change["payload_digest"], change["original"]
            )
        elif record.named().get("warc-type") != "warcinfo":
            yield record


def _write_archive(archive: str, warc_date: str, records: Iterator[Record]) -> int:
    first_record, count = next(records, None), 0
    if first_record is not None:
        warcinfo_id = warc_format.make_record_id(archive, "warcinfo")
        with create_file(archive) as stream:
            stream.write(
                warc_format.build_warcinfo_record(
                    warcinfo_id, warc_date, posixpath.basename(archive)
                ).to_gzip()
            )
            for record in chain([first_record], records):
                stream.write(record.to_gzip(warcinfo_id))
                count += 1
    return count


def _output_file_name(archive: str) -> str:
    """Build the output file name, adding a path hash to avoid collisions across subdirectories."""
    stem = posixpath.basename(archive).rpartition(".warc")[0]
    return f"{stem}-{hashlib.sha1(archive.encode()).hexdigest()[:16]}.warc.gz"


def _create_output_folder(spark: SparkSession, output_dir: str) -> Location:
    ship_package(spark)
    location = Location(spark, str(output_dir))
    location.create_folder()
    return location


def _write_and_mark_complete(write_job: DataFrame, target: Location) -> None:
    write_job.write.format("noop").mode("append").save()
    (target / _SUCCESS_MARKER).create_text("")


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
