"""Derives metadata and plain-text records from web archive responses.

Each response gives two records that refer to it by its id: a ``metadata`` record with the response's own headers,
digests and links as JSON, and a ``conversion`` record with the visible text. Ids of new records follow from the id of
their source, so reruns give the same files.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from claimflow.llm.texts import steps

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_LINKED = re.compile(r"<(a|img|link|script|iframe|form|area|source)\b[^>]*", re.I)
_TARGET = re.compile(r"\s(href|src|action)\s*=\s*", re.I)
_ADDRESS = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>]+)""")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

DERIVED = ("record_type", "record_id", "refers_to", "target_uri", "source_digest", "record")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line, and names and values of the headers; folded lines are joined."""
    first, _, rest = block.decode("utf-8", "replace").partition("\n")
    found: list[tuple[str, str]] = []
    for line in rest.split("\n"):
        line = line.rstrip("\r")
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            found.append((name.strip(), value.strip()))
    return first.strip(), found


def _value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((v for k, v in headers if k.lower() == name.lower()), None)


def _by_name(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Values by name; a repeated header has the list of all its values."""
    found: dict[str, list[str]] = {}
    for name, value in headers:
        found.setdefault(name, []).append(value)
    return {name: values if len(values) > 1 else values[0] for name, values in found.items()}


def _joined_chunks(body: bytes) -> bytes:
    out, at = [], 0
    while chunk := _CHUNK.match(body, at):
        end = chunk.end() + int(chunk[1], 16)
        if end == chunk.end():
            return b"".join(out)
        if end < len(body) and body[end : end + 1] not in (b"\r", b"\n"):
            break
        out.append(body[chunk.end() : end])
        at = end + (2 if body[end : end + 2] == b"\r\n" else 1)
    return b"".join([*out, body[at:]])


def _inflated(body: bytes, window: int) -> bytes:
    """All members of a compressed body, as far as they are intact."""
    out, rest = [], body
    try:
        while rest:
            stream = zlib.decompressobj(window)
            for k in range(0, len(rest), 1 << 16):
                out.append(stream.decompress(rest[k : k + (1 << 16)]))
                if stream.eof:
                    rest = stream.unused_data + rest[k + (1 << 16) :]
                    break
            else:
                break
    except zlib.error:
        pass
    return b"".join(out)


def _unpacked(body: bytes, codec: str) -> bytes:
    out = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
            while some := stream.read(1 << 16):
                out.append(some)
    except OSError:
        pass
    return b"".join(out)


def decoded_body(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without its transfer and content codings (chunked, gzip, deflate, br and zstd).

    Many archives store bodies decoded but keep the headers, so a body that isn't in a named coding stays as it is. Of
    damaged and truncated bodies the readable beginning is kept.
    """
    for header in ("transfer-encoding", "content-encoding"):
        codings = ",".join(v for k, v in headers if k.lower() == header).lower().split(",")
        for coding in map(str.strip, reversed(codings)):
            if coding == "chunked":
                body = _joined_chunks(body)
            elif coding in ("gzip", "x-gzip"):
                body = _inflated(body, 31) or body
            elif coding == "deflate":
                body = _inflated(body, 15) or _inflated(body, -15) or body
            elif coding in ("br", "zstd"):
                body = _unpacked(body, {"br": "brotli"}.get(coding, coding)) or body
    return body


def _split(content: bytes) -> tuple[bytes, bytes]:
    """Headers and what follows the first empty line."""
    head, mark, body = content.partition(b"\r\n\r\n")
    return (head, body) if mark else content.partition(b"\n\n")[::2]


def build_record(headers: list[tuple[str, str]], content: bytes) -> bytes:
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in headers), f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


def visible_text(page: str) -> str:
    """Text outside tags, scripts and comments; block elements begin new lines. A tag that is never closed is text."""
    page = _HIDDEN.sub(" ", page)
    end = page.rfind(">") + 1  # no tag ends after it, so none is looked for there
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", page[:end])) + page[end:])
    return _LINES.sub("\n", _SPACES.sub(" ", text)).strip()


def links(page: str) -> list[dict[str, str]]:
    """Addresses that a page's tags name, the first of each tag. The time grows with the page, whatever is left unclosed."""
    found, at = [], 0
    while tag := _LINKED.search(page, at):
        at = tag.end()
        for target in _TARGET.finditer(page, tag.end(1), tag.end()):
            if address := _ADDRESS.match(page, target.end()):
                url = address[1] or address[2] or address[3] or ""
                found.append({"path": f"{tag[1].upper()}@/{target[1].lower()}", "url": html.unescape(url)})
                at = max(at, address.end())
                break
    return found


def title(page: str) -> str | None:
    """What the first title element holds; null if it is missing or unclosed."""
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _TITLE_END.search(page, start.end())
    return html.unescape(page[start.end() : end.start()]).strip() if end else None


def derive_one(record: bytes) -> list[tuple[str, str, str, str | None, str | None, bytes]]:
    """The metadata and conversion records of one response; other and broken records give none."""
    head, rest = _split(record)
    version, headers = _headers(head)
    source = _value(headers, "WARC-Record-ID")
    if not version.startswith("WARC/") or (_value(headers, "WARC-Type") or "").lower() != "response" or not source:
        return []
    size = _value(headers, "Content-Length") or ""
    block = rest[: int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    http, body = _split(block)
    status, http_headers = _headers(http)
    charset = _CHARSET.search(_value(http_headers, "Content-Type") or "")
    content = decoded_body(body, http_headers)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    about = {
        "Envelope": {
            "WARC-Header-Metadata": _by_name(headers),
            "Payload-Metadata": {
                "HTTP-Response-Metadata": {
                    "Response-Message": status,
                    "Headers": _by_name(http_headers),
                    "Entity-Length": len(body),
                    "Entity-Digest": digest(body),
                    "HTML-Metadata": {"Head": {"Title": title(page)}, "Links": links(page)},
                }
            },
        }
    }
    uri, date = _value(headers, "WARC-Target-URI"), _value(headers, "WARC-Date")
    payload = _value(headers, "WARC-Payload-Digest")
    out = []
    for kind, media, content in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
        ("conversion", "text/plain", visible_text(page).encode("utf-8", "replace")),
    ):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}')}>"
        new = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source)]
        new += [(k, v) for k, v in (("WARC-Target-URI", uri), ("WARC-Date", date)) if v]
        new += [("WARC-Block-Digest", digest(content)), ("Content-Type", media)]
        out.append((kind, own, source, uri, payload, build_record(new, content)))
    return out


def derive(df: DataFrame, record: str = "record") -> DataFrame:
    """Two rows for each response in ``record``: its metadata and its conversion record.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest`` (the response's payload digest
    as archived) and ``record``, ready to be written one after another. Null, empty and broken records, and those of other
    types, give no rows; a response without a text has an empty conversion. A repeated response repeats its records.
    """
    schema = StructType([StructField(n, BinaryType() if n == "record" else StringType()) for n in DERIVED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in steps(batch, record):
                rows = [row for content in some.strings() for row in derive_one(content)]
                columns = list(zip(*rows)) or [[]] * len(DERIVED)
                types = [pa.binary() if n == "record" else pa.string() for n in DERIVED]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(DERIVED))

    return df.select(record).mapInArrow(run, schema)
