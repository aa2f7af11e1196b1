"""Round-trip tests for writing, normalising and reading WARC files. Corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import json
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.jobs import normalise_and_report_pages
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.warc import (
    GZIP_WBITS,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tallyhouse.llm.warc_records import parse_record, split_records
from tests.compare import sort_rows, rows

FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


def _make_warc_record(record_type: str, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_duplicates_as_revisit_records(
    table_of, as_if_large, tmp_path
):
    large_body, small_body = "é" * 500, "x" * 999
    responses = [
        (9, "u", large_body),
        (9, "u", large_body),
        (4, "u", small_body),
        (5, "u", small_body),
    ]
    responses += [
        (6, None, None),
        (7, "a\r\nb é", ""),
        (8, "u", FAKE_WARC_HEADER * 100_000),
    ]
    revisits = [(None, "u", large_body), *((-n, "u", large_body) for n in range(200))]
    pages_df = table_of(responses + revisits, SCHEMAS["pages"])
    archives_df = write_archives(
        pages_df, str(tmp_path / "whole files"), archive_bytes=10_000
    )
    assert archives_df.count() > 3

    def make_report_row(page: tuple, *record_fields) -> tuple:
        payload = (page[2] or "").encode()
        return (
            page[0],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        )

    expected = [make_report_row(page, "response", None) for page in responses]
    expected += [make_report_row(page, "revisit", 9) for page in revisits]
    assert rows(
        normalise_and_report_pages(archives_df, str(tmp_path / "100% members"))
    ) == sort_rows(expected)


def test_each_record_becomes_a_gzip_member_indexed_by_sidecar(table_of, tmp_path):
    blocks = [b"", FAKE_WARC_HEADER.encode(), bytes(range(256)) * 20_000]
    records = [_make_warc_record("resource", block) for block in blocks]
    source = tmp_path / "crawl.warc.gz"
    target = tmp_path / "members"
    source.write_bytes(gzip.compress(b"".join(records)))
    archives_df = table_of([(str(source),), (str(source),), (None,)], "path string")
    for _ in range(2):
        index_df = normalise_archives(archives_df, str(target))

    archive, sidecar = sorted(target.iterdir())
    entries = [json.loads(line) for line in sidecar.read_text().splitlines()]
    assert sidecar.name == f"{archive.name}.idx"
    assert rows(index_df.drop("path")) == [tuple(entry.values()) for entry in entries]
    assert gzip.decompress(compressed := archive.read_bytes()) == b"".join(records)
    for entry, record in zip(entries, records, strict=True):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        assert (
            decompressor.decompress(compressed[entry["offset"] :][: entry["length"]])
            == record
        )
        assert decompressor.eof and not decompressor.unused_data
    second_record_df = read_records(index_df.filter(f"offset = {entries[1]['offset']}"))
    assert rows(second_record_df.select("record_type", "payload")) == [
        ("resource", blocks[1])
    ]


def test_reads_index_of_previous_runs_from_sidecars(spark, table_of, tmp_path):
    target, index_rows = tmp_path / "all members", []
    target.mkdir()
    assert read_index(spark, str(target)).isEmpty()
    for name in ("plain", "a+b 100%"):
        source = tmp_path / f"{name}.warc.gz"
        source.write_bytes(gzip.compress(_make_warc_record("resource", name.encode())))
        index_rows += rows(
            normalise_archives(table_of([(str(source),)], "path string"), str(target))
        )

    index_df = read_index(spark, str(target))
    assert rows(index_df) == sort_rows(index_rows)
    assert rows(read_records(index_df).select("payload")) == [
        (b"a+b 100%",),
        (b"plain",),
    ]


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (b"HTTP/1.0 200 OK\nServer: old\n\none\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (b"HTTP/1.1 200 OK\r\n\r\n\n\none", b"\n\none"),
        (b"HTTP/1.1 204 No Content\r\n", b""),
        (
            CHUNKED_HTTP_HEADER + b"3;x=y\r\none\r\nA\r\n\r\n0\r\n\r\ntwo\r\n0\r\n\r\n",
            b"one\r\n0\r\n\r\ntwo",
        ),
        (CHUNKED_HTTP_HEADER + b"3\r\none\r\nff\r\ncut", b"onecut"),
        (
            CHUNKED_HTTP_HEADER + b"<p>joined by the crawler",
            b"<p>joined by the crawler",
        ),
        (CHUNKED_HTTP_HEADER + b"2\r\nnumbers", b"2\r\nnumbers"),
    ],
)
def test_payload_is_decoded_http_body(response, payload):
    record = _make_warc_record("response\r\nContent-Type: application/http", response)
    assert parse_record(record)["payload"] == payload


def test_parses_header_continuation_lines():
    record = _make_warc_record(
        "resource\r\nWARC-Target-URI:\r\n\t<http://example.org/>", b""
    )
    [fields] = [
        fields for fields, chunks in split_records(io.BytesIO(record)) if list(chunks)
    ]
    assert (
        fields["warc-target-uri"]
        == parse_record(record)["url"]
        == "<http://example.org/>"
    )


@pytest.mark.parametrize(
    "damaged",
    [
        b"HTTP/1.1\r\n\r\n",
        b"WARC/1.1\r\nA: b",
        _make_warc_record("x", b"abc")[:-5],
        _make_warc_record("x", b"") + b"?",
    ],
)
def test_rejects_malformed_records(damaged):
    with pytest.raises(ValueError, match="a record"):
        for _, chunks in split_records(io.BytesIO(damaged)):
            list(chunks)


def test_truncated_archive_raises_with_filename_and_leaves_no_output(
    table_of, tmp_path
):
    source = tmp_path / "cut.warc.gz"
    target = tmp_path / "members"
    source.write_bytes(gzip.compress(_make_warc_record("resource", b"abc" * 100))[:-12])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        normalise_archives(table_of([(str(source),)], "path string"), str(target))
    assert not list(Path(target).iterdir())
