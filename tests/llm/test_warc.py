"""WARC archives are well formed, and deduplication preserves every page."""

from __future__ import annotations

import gzip
import io

import pytest

from tests.llm.corpus import (
    make_documents_df,
    odd_rows,
    fetch_sql_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows
from touchline.llm import warc, warc_format
from touchline.llm.queries import deduplicated_pages

DATE = "2026-01-01T00:00:00Z"
# A synthetic payload that looks like the boundary between two WARC records.
HEADER_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def read_folder_records(archive_dir):
    contents = (
        gzip.decompress(file.read_bytes())
        for file in sorted(archive_dir.glob("*.warc.gz"))
    )
    return list(warc_format.read_records(io.BytesIO(b"".join(contents))))


def test_deduplicated_pages_match_reference_sql(spark, sample_dir, tmp_path):
    bodies = [
        None,
        "",
        HEADER_LIKE_PAYLOAD,
        "<p>é</p>",
        "<p>é</p> ",
        "hot",
        "hot",
        "hot",
    ]
    pages = [(7 * i % 61, None, bodies[i % 8]) for i in range(60)]
    for corpus_dir in (
        sample_dir,
        write_corpus(tmp_path, pages=[*pages, (99, "u", "alone")]),
    ):
        assert_rows(
            deduplicated_pages(spark, corpus_dir),
            fetch_sql_rows(corpus_dir, "deduplicated_pages"),
        )


def test_deduplication_preserves_edge_case_rows(spark, tmp_path):
    pages_df = make_documents_df(spark, odd_rows()).selectExpr(
        "doc_id AS page_id",
        "text AS html",
        "concat('http://a.example/', left(text, 30)) AS url",
    )
    crawl_dir = tmp_path / "a crawl"
    deduped_dir = tmp_path / "kept é"
    warc.write_archives(
        with_conflicting_columns(pages_df, "archive date payload"), str(crawl_dir)
    )
    warc.deduplicate_archives(spark, str(crawl_dir), str(deduped_dir))
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(deduped_dir), with_payload=True)
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in odd_rows()]
    assert_rows(resolved_df.select("page_id", "payload"), expected)
    revisits_df = resolved_df.where("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert_rows(revisits_df, [(0, 1), (None, 1), (21, 21), (None, 21)])

    records = {
        record.named()["warc-record-id"]: record
        for record in read_folder_records(deduped_dir)
    }
    for record in records.values():
        fields = record.named()
        assert len(fields) == len(record.fields)
        assert fields["warc-block-digest"] == f"sha1:{warc_format.digest(record.block)}"
        if fields["warc-type"] != "warcinfo":
            assert (
                records[fields["warc-warcinfo-id"]].named()["warc-type"] == "warcinfo"
            )
        if fields["warc-type"] == "revisit":
            original = records[fields["warc-refers-to"]].named()
            assert fields["warc-payload-digest"] == original["warc-payload-digest"]
            assert fields["warc-refers-to-target-uri"] == original["warc-target-uri"]
            assert record.split()[1] == b""


def test_deduplication_repoints_revisits_to_later_crawl_and_skips_small_payloads(
    spark, tmp_path
):
    def write_crawl(name, *pages):
        pages_df = spark.createDataFrame(
            pages, "page_id bigint, url string, html string"
        )
        warc.write_archives(pages_df.coalesce(1), str(tmp_path / name))
        return str(tmp_path / name)

    first_crawl_dir = write_crawl(
        "first", (1, "u", "large"), (2, "v", "large"), (3, "w", "tiny")
    )
    warc.deduplicate_archives(spark, first_crawl_dir, str(tmp_path / "all" / "first"))
    write_crawl("all/second", (4, "x", "large"), (5, "y", "tiny"))
    warc.deduplicate_archives(spark, str(tmp_path / "all"), str(tmp_path / "merged"), 5)
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "merged"))
    )
    expected = [(1, 5, 4), (2, 5, 4), (3, 4, None), (4, 5, None), (5, 4, None)]
    assert_rows(resolved_df.select("page_id", "payload_bytes", "refers_to"), expected)
    with pytest.raises(FileExistsError):
        warc.deduplicate_archives(spark, first_crawl_dir, first_crawl_dir)


def test_reader_rejects_truncated_records_and_unfolds_headers():
    record_bytes = gzip.decompress(
        warc_format.build_response_record("<urn:x>", DATE, 1, None, b"body").to_gzip()
    )
    for length in (3, 30, len(record_bytes) - 6, len(record_bytes) - 1):
        with pytest.raises(ValueError, match="WARC record"):
            list(warc_format.read_records(io.BytesIO(record_bytes[:length])))
    folded = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    (record,) = warc_format.read_records(io.BytesIO(folded))
    assert (record.named()["note"], record.block) == ("one two", b"ok")
