"""Extract the readable text, title and links from a crawled HTTP response."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from factload.llm.warc import MalformedRecordError, Message

_MAX_INFLATED_BYTES = 1 << 28
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,16})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Matches a comment, an element treated as raw text, or a tag. Each may extend to the end of the
# page, so that malformed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template|title)(?=[\s>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
    |([/!?]?[a-z\[][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"?|=\s*'[^']*+'?|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


@dataclass
class Page:
    """The text, title, meta tags and links extracted from a web page."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def extract_page(response: Message) -> Page | None:
    """Extract the page from an HTTP response. Return None if it is neither HTML nor plain text."""
    headers = response.named()
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body = response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk_body(body)
    if headers.get("content-encoding", "identity").lower() not in ("", "identity"):
        body = _decompress_body(body)
    source = _decode_body(body, content_type)
    return Page(source) if media_type == "text/plain" else parse_html(source)


def parse_html(source: str) -> Page:
    """Parse HTML into a ``Page``, with one line per text block and whitespace collapsed."""
    page, lines = Page(), []
    leading_text, *parts = _MARKUP.split(source)
    line = [leading_text]
    for raw_element, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        name = (tag or raw_element or "").lower()
        if name.lstrip("/") in _BLOCK_ELEMENTS:
            lines.append("".join(line))
            line = []
        elif name == "title" and page.title is None:
            page.title = _normalize_text(content or "")
        elif name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[name]):
                page.links.append(
                    {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
                )
        line.append(text)
    page.text = "\n".join(
        filter(None, map(_normalize_text, filter(None, [*lines, "".join(line)])))
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return text


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _unescape_html("".join(value)) for name, *value in matches}


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode ``body``. Charset precedence is BOM, then HTTP header, then in-page declaration."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared = _CHARSET.findall(content_type) or _CHARSET.findall(
        body[:1024].decode("latin-1")
    )
    for charset in (*bom_charsets, *declared):
        try:
            return body.decode(charset, errors="replace")
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


def _dechunk_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        length := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + length, len(body))
        chunks.append(body[size_match.end() : offset])
    # Some crawlers store the body already dechunked but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or size_match else body


def _decompress_body(body: bytes) -> bytes:
    decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(body, _MAX_INFLATED_BYTES)
    except zlib.error as error:
        raise MalformedRecordError("the content encoding cannot be undone") from error
    if decompressor.unconsumed_tail:
        raise MalformedRecordError("the content inflates beyond any real page")
    return content
