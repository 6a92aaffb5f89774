"""Serialize, parse and scan WARC records (ISO 28500)."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

from answermill.llm.zip_directory import (
    GZIP_WINDOW_BITS,
    CorruptArchiveError,
    decompress_chunks,
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Archives store raw server responses, and some servers use bare LF line endings or send no headers at all.
_HEADER_END_RE = re.compile(rb"\n\r?\n")
_HTTP_START_RE = re.compile(rb"(?:[A-Z]+ [^\n]+ )?HTTP/")
_HEADER_FOLD_RE = re.compile(r"\n[ \t]+")

# A scan treats the file as corrupt if a record's headers do not end within this many bytes.
_MAX_HEADER_BYTES = 1 << 22

# A record's file offset, stored length and headers.
RecordLocation = tuple[int, int, dict[str, str]]


def format_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Headers set to None are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        GZIP_WINDOW_BITS,
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one gzipped or uncompressed record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body with chunked transfer encoding decoded. For any other record, it
    is the entire content block.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW_BITS)
    headers, block_slice = _parse_record_header(data)
    if block_slice.stop > len(data):
        raise CorruptArchiveError("a range holds only part of a WARC record")
    block = data[block_slice]
    if not headers.get("content-type", "").lower().startswith(
        "application/http"
    ) or not _HTTP_START_RE.match(block):
        return headers, block
    http_headers, body = _split_message(block)
    return headers, (
        _decode_chunked_body(body)
        if http_headers.get("transfer-encoding", "").lower() == "chunked"
        else body
    )


def walk_plain(chunks: Iterable[bytes]) -> Iterator[RecordLocation]:
    """Yield the location of each record in an uncompressed WARC file.

    Content blocks are skipped using Content-Length, so they are never accumulated or searched.
    """
    buffer, buffer_start, offset = b"", 0, 0
    for chunk in chunks:
        consumed = min(offset - buffer_start, len(buffer))
        buffer = buffer[consumed:] + chunk
        buffer_start = buffer_start + consumed
        while header_end := _HEADER_END_RE.search(buffer, offset - buffer_start):
            headers, block_slice = _parse_record_header(
                buffer[offset - buffer_start : header_end.end()]
            )
            yield offset, block_slice.stop + len(_BLANK_LINE), headers
            offset += block_slice.stop + len(_BLANK_LINE)
        if buffer_start + len(buffer) - offset > _MAX_HEADER_BYTES:
            break
    if offset != buffer_start + len(buffer):
        raise CorruptArchiveError("a WARC record has no end")


def walk_gzipped(chunks: Iterable[bytes]) -> Iterator[RecordLocation]:
    """Yield the record locations in a WARC file with one gzip member per record, buffering only a prefix of each."""
    offset, prefix, size = 0, b"", 0
    for chunk, end in decompress_chunks(chunks, GZIP_WINDOW_BITS):
        prefix = prefix + chunk[: _MAX_HEADER_BYTES - len(prefix)]
        size = size + len(chunk)
        if end is not None:
            headers, block_slice = _parse_record_header(prefix)
            if not 0 <= size - block_slice.stop <= len(_BLANK_LINE):
                raise CorruptArchiveError(
                    "a gzip member does not hold exactly one WARC record"
                )
            yield offset, end - offset, headers
            offset, prefix, size = end, b"", 0


def _parse_record_header(data: bytes) -> tuple[dict[str, str], slice]:
    """Return the headers and the content block slice of the record at the start of `data`."""
    headers, rest = _split_message(data)
    length = headers.get("content-length", "")
    start = len(data) - len(rest)
    if not data.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptArchiveError("there is no WARC record where one should start")
    return headers, slice(start, start + int(length))


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, *body = _HEADER_END_RE.split(message, maxsplit=1)
    lines = _HEADER_FOLD_RE.sub(
        " ", header.decode(errors="replace").replace("\r", "")
    ).split("\n")
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, b"".join(
        body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed.

    Some crawlers decode the body themselves but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    try:
        while (
            size := int(
                body[pos : (line_end := body.index(b"\r\n", pos))].partition(b";")[0],
                16,
            )
        ) > 0:
            chunks.append(body[line_end + 2 : line_end + 2 + size])
            pos = line_end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)
