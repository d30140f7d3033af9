"""Tests for WARC records and their derivatives. The valid and corrupt responses are synthetic."""

import gzip
import json
import time

import pytest

from factload.llm.derivatives import build_derivatives
from factload.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from factload.llm.web_pages import parse_html, extract_page
from tests.support import assert_rows_equal, make_df

PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><meta name=robots content="all">
<script>var t = "</p>";</script><style>p{}</style></head><body><!-- <p>hidden</p> -->
<h1>Crêpes</h1><p>One <b>bold</b>ly,\n  1 < 2 &amp; <a title="a > b" href='/x?a=1&amp;b=2'>more</a>
<br>Last"""
TEXT = "Crêpes\nOne boldly, 1 < 2 & more\nLast"


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(record_id, block, *extra_headers, kind="response"):
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", "2025-01-02T03:04:05Z"),
    ]
    return format_record(
        [*headers, ("WARC-Target-URI", "http://example.org/"), *extra_headers], block
    )


def test_parse_html_extracts_text_title_and_links():
    page = parse_html(PAGE)
    assert (page.text, page.title) == (TEXT, "Café menu")
    assert page.metas == [{"name": "robots", "content": "all"}]
    assert page.links == [{"path": "A@/href", "url": "/x?a=1&b=2"}]


@pytest.mark.parametrize(
    "raw",
    [
        http("é".encode("latin-1"), "Content-Type: text/html;\r\n charset=ISO-8859-1"),
        http("<meta charset=windows-1252>é".encode("cp1252")),
        http("é".encode("utf-16"), "Content-Type: text/plain; charset=utf-8"),
        http("é".encode(), "Content-Type: text/html; charset=unheard-of"),
        http(gzip.compress("é".encode()), "Content-Encoding: gzip"),
        http(b"1\r\n\xc3\r\n1;x\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
    ],
)
def test_extract_page_decodes_charsets_and_http_encodings(raw):
    assert extract_page(Message.parse(raw)).text == "é"


def test_malformed_html_parses_in_subquadratic_time():
    start_time = time.process_time()
    for fragment in ("<", "<a ", "<!--", "<script>", '<a b="', "<a b ", "&#9"):
        parse_html(fragment * 100_000)
    assert time.process_time() - start_time < 20


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    payload = PAGE.encode()
    block = http(payload, "Set-Cookie: a=1", "Set-Cookie: b=2")
    source = response("<urn:x:1>", block, ("WARC-Payload-Digest", digest(payload)))
    rows = (
        build_derivatives(make_df("record binary", [(source,)]))
        .orderBy("warc_type")
        .collect()
    )
    conversion, metadata = records = [parse_record(row.record) for row in rows]

    for row, record, concurrent_row in zip(rows, records, rows[::-1]):
        fields = record.named()
        assert fields["warc-refers-to"] == row.refers_to == "<urn:x:1>"
        assert (fields["warc-record-id"], fields["warc-type"]) == (
            row.record_id,
            row.warc_type,
        )
        assert fields["warc-concurrent-to"] == concurrent_row.record_id != row.record_id
        assert digest_matches(fields["warc-block-digest"], record.body)
        assert (row.source_digest, row.source_intact) == (digest(payload), True)
    assert conversion.body.decode() == TEXT
    metadata_json = json.loads(metadata.body)
    assert (
        list(map(tuple, metadata_json["warc"]["headers"]))
        == parse_record(source).fields
    )
    assert metadata_json["http"]["headers"] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]


def test_build_derivatives_handles_edge_case_records(spark):
    records = [
        *[response("empty", http(b""))] * 2,
        response("long", http(b"<p>word " * 200_000)),
        response("altered", http(b"x"), ("WARC-Payload-Digest", digest(b"y"))),
        response("image", http(b"\x89PNG", "Content-Type: image/png")),
        response("request", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
        response("packed", http(b"?!", "Content-Encoding: br")),
        response("cut", http(b"some more text"))[:-10],
        *[None, b"", b"\xff\r\n\r\n"],
    ]
    derived_df = build_derivatives(
        make_df("record binary, error int", [(raw, 0) for raw in records])
    )
    convertible = [("empty", True), ("empty", True), ("long", True), ("altered", False)]
    expected = [
        (kind, *row, False)
        for row in convertible
        for kind in ("metadata", "conversion")
    ]
    expected += [("metadata", "image", True, False), (None, "packed", None, True)]
    actual_df = derived_df.selectExpr(
        "warc_type", "refers_to", "source_intact", "error IS NOT NULL"
    )
    assert_rows_equal(actual_df, expected + [(None, None, None, True)] * 4)
    longest_row = derived_df.where(
        "refers_to = 'long' AND warc_type = 'conversion'"
    ).first()
    assert parse_record(longest_row.record).body.count(b"word") == 200_000
    assert build_derivatives(make_df("record binary")).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_write_read_round_trip(spark, tmp_path, compression):
    blocks = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    records_df = make_df(
        "record binary", [(response("id", block),) for block in blocks]
    )
    write_warc(records_df, str(tmp_path / "crawl"), compression)
    assert_rows_equal(
        read_warc(spark, str(tmp_path / "crawl")).select("record"), records_df
    )


def test_truncated_file_yields_valid_records_and_a_null_record(spark, tmp_path):
    valid_record = response("first", http(b"text"))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:40]
    )
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("record"), [(valid_record,), (None,)]
    )
