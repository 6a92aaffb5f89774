"""Locate ZIP members from the central directory using range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_WINDOW_BITS = zlib.MAX_WBITS + 16

# Signatures and struct layouts of ZIP records. Unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<40xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11

_CHUNK_BYTES = 1 << 20

# zlib copies the unused input at the end of each stream, so feed it small chunks.
_FEED_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt or unsupported. Unreadable archives are never silently skipped."""


class Member(NamedTuple):
    """A file in the archive.

    It occupies `stored_bytes` starting at `data_offset`. `size_bytes` and `crc32` describe the uncompressed data.
    """

    name: str
    method: int
    data_offset: int
    stored_bytes: int
    size_bytes: int
    crc32: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory, reading each local header to find the data offset."""
    directory = file.read_at(*_locate_central_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        entry = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_start = pos + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + name_size
        pos = extra_start + extra_size + comment_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"member {name} is encrypted")
        size, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset],
            directory[extra_start : extra_start + extra_size],
        )
        data_offset = (
            header_offset
            + _LOCAL_HEADER[1].size
            + sum(_read_record(file, _LOCAL_HEADER, header_offset))
        )
        members.append(Member(name, method, data_offset, stored_size, size, crc32))
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    signature, layout = _END_OF_CENTRAL_DIR
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(len(tail) - layout.size + len(signature), 0)
    # The signature can also appear in the archive comment. Accept only a record whose comment ends at EOF.
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        size, offset, comment_size = layout.unpack_from(tail, pos)
        if pos + layout.size + comment_size != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            return _read_record(
                file,
                _ZIP64_END_OF_CENTRAL_DIR,
                *_unpack(_ZIP64_LOCATOR, tail, pos - locator_size),
            )
        return size, offset
    raise CorruptArchiveError(
        "there is no end of central directory: not a ZIP file, or one that was cut short"
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values with the 64-bit values in the ZIP64 extra field, which use the same order."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values


def _read_record(
    file: pa.NativeFile, record_format: tuple[bytes, struct.Struct], offset: int
) -> tuple[int, ...]:
    return _unpack(record_format, file.read_at(record_format[1].size, offset), 0)


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise CorruptArchiveError(
            f"a record with the signature {signature!r} is not where the directory puts it"
        )
    return layout.unpack_from(data, offset)


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a text member, also decompressing gzip if its name ends in `.gz`."""
    chunks = iter_member_chunks(file, member)
    if member.name.endswith(".gz"):
        chunks = (data for data, _ in decompress_chunks(chunks, GZIP_WINDOW_BITS))
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member, then verify it against the central directory's CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"member {member.name} uses the unknown compression method {member.method}"
        )
    end = member.data_offset + member.stored_bytes
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.data_offset, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = (data for data, _ in decompress_chunks(chunks, -zlib.MAX_WBITS))
    crc32 = 0
    for chunk in chunks:
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"member {member.name} does not match its checksum")


def decompress_chunks(
    chunks: Iterable[bytes], window_bits: int
) -> Iterator[tuple[bytes, int | None]]:
    """Decompress one or more concatenated streams into chunks of bounded size.

    The last chunk of each stream is paired with the input offset at which that stream ends, all others with None.
    """
    decompressor, bytes_read = None, 0
    for data in (
        chunk[pos : pos + _FEED_BYTES]
        for chunk in chunks
        for pos in range(0, len(chunk), _FEED_BYTES)
    ):
        bytes_read = bytes_read + len(data)
        output_pending = False
        while data or output_pending:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            output = decompressor.decompress(data, _CHUNK_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            output_pending = len(output) == _CHUNK_BYTES and not decompressor.eof
            yield output, bytes_read - len(data) if decompressor.eof else None
    if decompressor is not None and not decompressor.eof:
        raise CorruptArchiveError("a compressed member ends early")
