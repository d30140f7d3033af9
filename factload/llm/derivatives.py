"""Derive a metadata record and a plain-text record from each crawled response.

Both reference the source response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``.
The metadata record is JSON containing all of the response's WARC and HTTP headers, its digests, and
the page's title, meta tags and links. The conversion record contains the extracted text.

Record IDs and dates are derived from the response, so task retries write byte-identical output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factload.llm.tasks import Batches, map_batches
from factload.llm.warc import (
    MalformedRecordError,
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
)
from factload.llm.web_pages import Page, extract_page

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


class _Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    source_intact: bool | None = None
    record: bytes | None = None
    error: str | None = None


_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string,"
    " source_digest string, source_intact boolean, record binary, error string"
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build ``metadata`` and ``conversion`` records for the responses in the ``record`` column.

    Each output row has the serialized ``record``, its ``warc_type``, ``record_id``, ``refers_to``
    and ``target_uri``, and the ``source_digest`` of the response payload. ``source_intact`` shows
    whether the response's declared digests match its content, and is null if it declares none.

    Other record types are skipped, and non-text responses produce only metadata. A null or
    malformed record produces one row with ``error`` set. Empty pages produce an empty conversion
    record, and long pages are not truncated. Duplicates are preserved, other columns are ignored,
    and empty input produces empty output. No shuffle is required.
    """

    def derive_batches(batches: Batches):
        for batch in batches:
            if rows := [
                row
                for raw in batch["record"].to_pylist()
                for row in _derive_records(raw or b"")
            ]:
                yield list(zip(*rows))

    return map_batches(
        records.select(col("record").cast("binary")), derive_batches, _DERIVATIVE_SCHEMA
    )


def _derive_records(raw: bytes) -> Iterator[_Derivative]:
    source = _Derivative()
    try:
        record = parse_record(raw)
        fields = record.named()
        if fields.get("warc-type", "").lower() != "response":
            return
        source = _Derivative(
            refers_to=fields.get("warc-record-id") or _make_record_id(digest(raw)),
            target_uri=fields.get("warc-target-uri"),
        )
        response = _parse_http_response(record)
        page = extract_page(response)
    except MalformedRecordError as error:
        yield source._replace(error=str(error))
        return

    digest_checks = {
        digest_matches(fields.get("warc-block-digest"), record.body),
        digest_matches(fields.get("warc-payload-digest"), response.body),
    } - {None}
    source = source._replace(
        source_digest=fields.get("warc-payload-digest") or digest(response.body),
        source_intact=all(digest_checks) if digest_checks else None,
    )
    blocks = {"metadata": _build_metadata_json(record, response, page, source)}
    if page is not None:
        blocks["conversion"] = page.text
    record_ids = {
        warc_type: _make_record_id(f"{warc_type} {source.refers_to}")
        for warc_type in blocks
    }
    for warc_type, block in blocks.items():
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", fields.get("warc-date")),
            ("WARC-Target-URI", source.target_uri),
            ("WARC-Refers-To", source.refers_to),
            *(
                ("WARC-Concurrent-To", record_ids[other])
                for other in record_ids
                if other != warc_type
            ),
            ("WARC-Truncated", fields.get("warc-truncated")),
            ("Content-Type", _CONTENT_TYPES[warc_type]),
        ]
        serialized = format_record(headers, block.encode(errors="replace"))
        yield source._replace(
            warc_type=warc_type, record_id=record_ids[warc_type], record=serialized
        )


def _parse_http_response(record: Message) -> Message:
    """Parse the record block as an HTTP message, treating a non-HTTP block as a raw payload."""
    if record.body.startswith(b"HTTP/"):
        return Message.parse(record.body)
    media_type = record.named().get("content-type", "application/octet-stream")
    return Message("", [("Content-Type", media_type)], record.body)


def _build_metadata_json(
    record: Message, response: Message, page: Page | None, source: _Derivative
) -> str:
    metadata = {
        "warc": {"version": record.first_line, "headers": record.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "payload": {
            "length": len(response.body),
            "digest": source.source_digest,
            "intact": source.source_intact,
        },
        "page": page
        and {"title": page.title, "metas": page.metas, "links": page.links},
    }
    return json.dumps(metadata, separators=(",", ":"))


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
