"""Tests for WARC I/O and derived records. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from gatemeter.llm.warc import read_archives, write_archives
from gatemeter.llm.warc_derivatives import derive_records
from tests.llm.support import random_text, with_conflicting_columns

PAGE_HTML = """<html><head><title>Café</title><meta name="author" content="A &amp; B">
    <style>p {}</style></head><p>One <a href="/two?a=1&amp;b=2">two</a><p>Thr<b>ee</b>"""
PAGE_TEXT = "Café\nOne two\nThree"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(number, body, *http_headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{number}>",
        "WARC-Date: 2025-06-01T00:00:00Z",
        f"WARC-Target-URI: http://example.org/{number}",
        "WARC-IP-Address: 192.0.2.1",
        f"WARC-Payload-Digest: {sha1(body)}",
        f"WARC-Block-Digest: {sha1(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block


def parse_warc_record(record):
    header_bytes, block = bytes(record).split(b"\r\n\r\n", 1)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    assert headers["Content-Length"] == str(len(block))
    assert headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def table(spark, records):
    return spark.createDataFrame(list(enumerate(records)), "number long, record binary")


def test_derived_records_are_linked_and_preserve_source_headers(spark):
    http_headers = ("Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b")
    rows = derive_records(
        table(spark, [make_warc_record(1, PAGE_HTML.encode(), *http_headers)])
    ).collect()
    (conversion, text), (metadata, metadata_json) = (
        parse_warc_record(row.record) for row in rows
    )
    assert text.decode() == PAGE_TEXT
    assert conversion["WARC-Refers-To"] == metadata["WARC-Refers-To"] == "<urn:test:1>"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert conversion["WARC-Record-ID"] != metadata["WARC-Record-ID"]

    envelope = json.loads(metadata_json)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["WARC-IP-Address"] == "192.0.2.1"
    assert http["Entity-Digest"] == rows[0].source_digest == sha1(PAGE_HTML.encode())
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b"]}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "author", "content": "A & B"}]},
        "Links": [{"path": "A@/href", "url": "/two?a=1&b=2"}],
    }


def test_handles_encodings_corrupt_records_and_edge_cases(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    long_text = random_text(1, 100_000)
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (
            make_warc_record(
                0, PAGE_HTML.encode("latin1"), "Content-Type: text/html; charset=latin1"
            ),
            PAGE_TEXT,
            None,
        ),
        (
            make_warc_record(
                1, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
            PAGE_TEXT,
            None,
        ),
        (
            make_warc_record(
                2, PAGE_HTML.encode(), "Content-Type: text/html; charset=unheard-of"
            ),
            PAGE_TEXT,
            None,
        ),
        (
            make_warc_record(3, b"<p> plain", "Content-Type: text/plain"),
            "<p> plain",
            None,
        ),
        (make_warc_record(4, b""), "", None),
        (make_warc_record(4, b""), "", None),
        (make_warc_record(6, long_text.encode()), long_text, None),
        (make_warc_record(7, b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            make_warc_record(8, b"before").replace(b"before", b"after!"),
            "after!",
            "digest mismatch",
        ),
        (
            make_warc_record(9, b"\xff\xff", "Content-Encoding: gzip"),
            None,
            "undecodable",
        ),
        (make_warc_record(10, b"cut off")[:-2], None, "malformed"),
        (None, None, "malformed"),
    ]
    records_df = table(
        spark, [case[0] for case in cases] + [make_warc_record(12, b"", kind="request")]
    )
    extra_columns_df = with_conflicting_columns(records_df.select("number")).drop(
        "record"
    )
    rows = derive_records(
        records_df.join(extra_columns_df, "number"), carried=["number"]
    ).collect()
    texts = {
        r.number: parse_warc_record(r.record)[1].decode()
        for r in rows
        if r.record_type == "conversion"
    }
    actual = {row.number: (texts.get(row.number), row.problem) for row in rows}
    assert actual == {number: case[1:] for number, case in enumerate(cases)}
    assert [row[1:] for row in rows if row.number == 4] == [
        r[1:] for r in rows if r.number == 5
    ]


@pytest.mark.parametrize("seekable", [False, True])
def test_write_read_round_trip(spark, tmp_path, seekable):
    records_df = table(
        spark,
        [
            make_warc_record(n, bytes(range(n)) + b"\r\n\r\nWARC/1.0")
            for n in range(256)
        ],
    )
    expected_df = records_df.select("record").union(
        derive_records(records_df).select("record")
    )
    write_archives(expected_df, f"{tmp_path}/out", seekable)
    actual_df = read_archives(spark, f"{tmp_path}/out").select("record")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_seekable_archive_has_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(0, b"first"),
        make_warc_record(1, b"x" * 2**24),
        make_warc_record(2, b""),
    ]
    write_archives(
        table(spark, [*records, None]).coalesce(1), f"{tmp_path}/out", seekable=True
    )
    (file,) = tmp_path.glob("out/part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(map(sha1, filter(None, members))) == [
        sha1(r + b"\r\n\r\n") for r in records
    ]


def test_truncated_file_returns_complete_records_and_a_null(spark, tmp_path):
    records = [
        make_warc_record(number, random_text(number, 200).encode())
        for number in range(3)
    ]
    members = b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    (tmp_path / "crawl.warc.gz").write_bytes(members[:-200])
    rows = read_archives(spark, str(tmp_path)).orderBy("number").collect()
    assert [row.record for row in rows] == [*records[:2], None]


def test_empty_table(spark):
    assert derive_records(table(spark, [])).collect() == []
