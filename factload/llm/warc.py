"""Read and write records and files in the Web ARChive (WARC) format (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from factload.llm.tasks import Batches, map_batches

RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_RECORD_BATCH_BYTES = 4 << 20


class MalformedRecordError(ValueError):
    """Raised when bytes cannot be parsed as a WARC record or HTTP message."""


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        """Split ``raw`` at its first blank line, unfolding headers and preserving duplicates."""
        separator = _BLANK_LINE.search(raw)
        if not separator:
            raise MalformedRecordError("the header does not end")
        header = _HEADER_FOLD.sub(
            " ", raw[: separator.start()].decode(errors="replace")
        )
        first_line, *lines = header.split("\n")
        pairs = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in pairs if colon
        ]
        return cls(first_line.strip(), fields, raw[separator.end() :])

    def named(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, trimming its body to ``Content-Length``."""
    record = Message.parse(raw)
    length = _get_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("the block is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block's digest and length."""
    all_fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    header = "".join(f"{name}: {value}\r\n" for name, value in all_fields if value)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format commonly used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Return whether a hex or base32 digest matches ``content``, or None if it can't be checked."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into rows of ``file`` and ``record`` bytes.

    A task holds one stored file in memory at a time. A corrupt file yields the records before the
    corruption, followed by a final row with a null record.
    """

    def split_records(batches: Batches):
        for batch in batches:
            for file_path, content in zip(*batch.to_pydict().values()):
                buffer, buffer_bytes = [], 0
                for record in _iter_records(content):
                    buffer.append(record)
                    if (
                        buffer_bytes := buffer_bytes + len(record or b"")
                    ) >= _RECORD_BATCH_BYTES:
                        yield [file_path] * len(buffer), buffer
                        buffer, buffer_bytes = [], 0
                yield [file_path] * len(buffer), buffer

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files_df, split_records, "file string, record binary")


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to the new directory ``path``, one WARC file per partition."""
    record = col("record")
    # Spark's text writer passes bytes through unchanged, and its line separator ends the record.
    unterminated = substring(record, lit(1), F.length(record) - len(RECORD_END)).cast(
        "string"
    )
    lines_df = records_df.where(record.isNotNull()).select(unterminated)
    lines_df.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _get_content_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecordError("the version line is missing")
    length = record.named().get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise MalformedRecordError("the block has no length")
    return int(length)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    try:
        for line in stream:
            if line.strip():
                lines = [line]
                while lines[-1].strip():
                    lines.append(stream.readline())
                header = b"".join(lines)
                length = _get_content_length(Message.parse(header))
                if len(block := stream.read(length)) < length:
                    raise MalformedRecordError("the block is cut short")
                yield header + block + RECORD_END
    except (MalformedRecordError, OSError, EOFError, zlib.error):
        yield None
