"""Serialize and parse single WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

# read(offset, length) returns up to ``length`` bytes of a file, starting at ``offset``.
Reader = Callable[[int, int], bytes]

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HEADER_READ_SIZES = (1 << 11, 1 << 16, 1 << 24)
_INFLATE_CHUNK_BYTES = 1 << 13
_GZIP_WBITS = 31
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as is conventional for WARC files."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _escape_target_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest)))}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit with no payload if ``original`` (``page_id``, ``url``) is given."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if original else payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def compress_record(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def _parse_block_bounds(prefix: bytes) -> tuple[int, int] | None:
    """Parse the content block's start and end offsets from a record's leading bytes. Return None if malformed."""
    header_end = prefix.find(_BLANK_LINE) if _VERSION.match(prefix) else -1
    length_match = _CONTENT_LENGTH.search(prefix, 0, header_end + 2)
    return length_match and (header_end + 4, header_end + 4 + int(length_match[1]))


def _inflate(read: Reader, offset: int) -> Iterator[tuple[bytes, int]]:
    """Decompress the gzip member at ``offset``, yielding (chunk, next offset). Raise ``zlib.error`` if corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := read(offset, _INFLATE_CHUNK_BYTES)):
            raise zlib.error("the member is cut short")
        chunk = decompressor.decompress(compressed)
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _next_gzip_offset(read: Reader, offset: int) -> int | None:
    prefix = b""
    try:
        for chunk, offset in _inflate(read, offset):
            prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
            if not PLAIN_MAGIC.startswith(prefix):
                return None
    except zlib.error:
        return None
    return offset if prefix == PLAIN_MAGIC else None


def _next_plain_offset(read: Reader, offset: int) -> int | None:
    for size in _HEADER_READ_SIZES:
        prefix = read(offset, size)
        if (
            _BLANK_LINE in prefix
            or not _VERSION.match(prefix)
            or b"\n" + PLAIN_MAGIC in prefix
        ):
            break
    bounds = _parse_block_bounds(prefix)
    return (
        offset + bounds[1] + 4
        if bounds and read(offset + bounds[1], 4) == _BLANK_LINE
        else None
    )


def next_record_offset(read: Reader, offset: int, magic: bytes) -> int | None:
    """Return the next record's offset, or None if the ``magic`` at ``offset`` does not start a well-formed record."""
    return (_next_gzip_offset if magic == GZIP_MAGIC else _next_plain_offset)(
        read, offset
    )


def parse_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload (the content block minus any HTTP headers)."""
    record = (
        zlib.decompress(raw_record, _GZIP_WBITS)
        if raw_record.startswith(GZIP_MAGIC)
        else raw_record
    )
    bounds = _parse_block_bounds(record)
    if not bounds or record[bounds[1] :] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one record")
    lines = _HEADER_CONTINUATION.sub(
        " ", record[: bounds[0] - 4].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = record[bounds[0] : bounds[1]]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block
