"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")

Fields = list[tuple[str, str]]


def record_id(
    record_type: str, page_id: int | None, url: str | None, digest: str
) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    id_hash = hashlib.sha1(
        repr((record_type, page_id, url, digest)).encode()
    ).hexdigest()
    return f"<urn:uuid:{id_hash[:8]}-{id_hash[8:12]}-5{id_hash[12:15]}-8{id_hash[15:18]}-{id_hash[18:30]}>"


def serialize_capture(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a page's request, response and metadata records.

    If ``original`` is given, a revisit record replaces the response.
    """
    digest = hashlib.sha1(payload)
    target_uri = _escape_target_uri(url)
    response_id, request_id, metadata_id = (
        record_id(record_type, page_id, url, digest.hexdigest())
        for record_type in ("response", "request", "metadata")
    )
    common_headers = [("WARC-Date", date), ("WARC-Target-URI", target_uri)]
    auxiliary_headers = [*common_headers, ("WARC-Concurrent-To", response_id)]
    response_headers = [
        *common_headers,
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest.digest()).decode()}"),
    ]
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original:
        response_headers += [
            ("WARC-Profile", _REVISIT_PROFILE),
            (
                "WARC-Refers-To",
                record_id(
                    "response", original["page_id"], original["url"], digest.hexdigest()
                ),
            ),
            ("WARC-Refers-To-Target-URI", _escape_target_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
    response_type, response = (
        ("revisit", response) if original else ("response", response + payload)
    )
    host, path = _HOST_AND_PATH.match(target_uri).groups("")
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = _serialize_fields([] if page_id is None else [("page-id", page_id)])
    return (
        _serialize_record(
            "request",
            request_id,
            auxiliary_headers,
            "application/http; msgtype=request",
            request,
        )
        + _serialize_record(
            response_type,
            response_id,
            response_headers,
            "application/http; msgtype=response",
            response,
        )
        + _serialize_record(
            "metadata",
            metadata_id,
            auxiliary_headers,
            "application/warc-fields",
            metadata,
        )
    )


def serialize_warcinfo(filename: str, date: str) -> bytes:
    """Serialize the warcinfo record that starts an archive."""
    block = _serialize_fields(
        [("software", "larder"), ("format", "WARC File Format 1.1")]
    )
    headers = [("WARC-Date", date), ("WARC-Filename", filename)]
    return _serialize_record(
        "warcinfo",
        record_id("warcinfo", None, filename, ""),
        headers,
        "application/warc-fields",
        block,
    )


def parse_archive(source: io.BufferedReader) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. On corrupt input, yield a ``damaged`` record and stop."""
    stream = (
        gzip.GzipFile(fileobj=source)
        if source.peek(2).startswith(_GZIP_MAGIC)
        else source
    )
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_type": "damaged", "fields": [("error", str(error))]}


def _escape_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _serialize_fields(fields: Iterable[tuple]) -> bytes:
    return "".join([f"{name}: {value}\r\n" for name, value in fields]).encode()


def _serialize_record(
    record_type: str, identifier: str, headers: Fields, content_type: str, block: bytes
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    leading_headers = [("WARC-Type", record_type), ("WARC-Record-ID", identifier)]
    header_bytes = _serialize_fields(
        [
            *leading_headers,
            *headers,
            ("Content-Type", content_type),
            ("Content-Length", len(block)),
        ]
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_bytes, block),
        _COMPRESSION_LEVEL,
        wbits=31,
    )


def _parse_fields(lines: bytes) -> Fields:
    """Parse header lines into (name, value) pairs, lowercasing names and unfolding continuation lines."""
    text = (
        lines.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = [line.partition(":") for line in text.split("\n")]
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]


def _parse_record(version_line: bytes, stream) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    header_fields = _parse_fields(b"".join(header_lines))
    headers = dict(header_fields)
    content_length = int(headers.get("content-length", -1))
    if (
        content_length < 0
        or len(payload := stream.read(content_length)) < content_length
    ):
        raise ValueError("the record is cut off")

    content_type = headers.get("content-type", "")
    http_line = None
    fields = []
    if content_type.startswith("application/http"):
        http_headers, payload, *_ = *_END_OF_HEAD.split(payload, maxsplit=1), b""
        start_line, _, http_headers = http_headers.partition(b"\n")
        http_line = start_line.strip().decode(errors="replace")
        fields = _parse_fields(http_headers)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(payload), b""
    has_payload = bool(payload) or headers.get("warc-type") in ("response", "resource")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_line": http_line,
        "fields": fields,
        "payload_bytes": len(payload) if has_payload else None,
        "payload_digest": hashlib.sha1(payload).hexdigest() if has_payload else None,
        "payload": payload if has_payload else None,
    }
