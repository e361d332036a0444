"""Serialize and parse WARC 1.1 records (ISO 28500) that contain HTTP responses."""

import gzip
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

_END_OF_HEADERS = b"\r\n\r\n"
# Some servers use bare LF line endings instead of CRLF.
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
# Visible ASCII characters are safe in header values. All others, notably line breaks, are percent-encoded.
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


def compress_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Null headers are omitted."""
    lines = [
        f"{name}: {quote(value, _VISIBLE_ASCII)}"
        for name, value in headers.items()
        if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"".join([head, _END_OF_HEADERS, block, _END_OF_HEADERS]),
        compresslevel=1,
        mtime=0,
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (with lowercased names) and content block of each record in a plain or gzipped archive.

    Raises ``ValueError`` on malformed records instead of skipping them.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut short")
        yield headers, block


def split_response(headers: dict[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    end = _head_length(block) or len(block)
    return block[:end], block[end:]


def join_response(head: bytes, payload: bytes) -> bytes:
    """Build a record's content block so that the payload round-trips through ``split_response``.

    This requires the head to end at its first blank line. Other heads are normalized, keeping all non-blank lines.
    """
    if _head_length(head) != len(head):
        head = b"\r\n".join(filter(None, head.splitlines())) + _END_OF_HEADERS
    return head + payload


def _head_length(block: bytes) -> int | None:
    blank_line = _END_OF_HTTP_HEAD.search(block)
    return blank_line and blank_line.end()
