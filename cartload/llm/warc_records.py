"""Encode and decode WARC records as gzip members, and find record boundaries from any offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The first bytes of a gzip member that uses deflate compression.
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

COMPRESSION_LEVEL = 3
READ_BYTES = 1 << 14
# Deflate may store a payload uncompressed, so an archive nested in a payload can look like real
# records. A stored block holds at most this many bytes, which bounds any run of false positives.
MAX_STORED_BYTES = 65_535

_GZIP_FORMAT = zlib.MAX_WBITS | 16


class CorruptArchiveError(ValueError):
    """Raised when no complete WARC record starts at the expected offset."""


class Record(NamedTuple):
    """A WARC record's byte range, ``headers`` keyed by lower-case name, and content block."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, _GZIP_FORMAT
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lower-case name, and body."""
    header, _, body = message.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records that start within the byte range ``[start, end)``."""
    candidates = _magic_offsets(file, start, end)
    offset = (
        next(
            (pos for pos in candidates if _is_record_boundary(file, pos, file_size)),
            None,
        )
        if start
        else 0
    )
    if offset is None:
        return
    while offset < end:
        record = _read_record(file, offset)
        yield record
        offset = record.end
    # Validate past the end: the next split would skip corruption near its start as a false positive.
    _validate_record_sequence(file, offset, file_size)


def _magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
            yield chunk_start + pos


def _is_record_boundary(file: BinaryIO, offset: int, file_size: int) -> bool:
    try:
        _validate_record_sequence(file, offset, file_size)
    except CorruptArchiveError:
        return False
    return True


def _validate_record_sequence(file: BinaryIO, offset: int, file_size: int) -> None:
    """Check that records decode from ``offset`` to EOF or beyond the maximum stored block size."""
    stop_offset = min(file_size, offset + MAX_STORED_BYTES + 1)
    while offset < stop_offset:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> Record:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no gzip member at byte {offset}: {error}"
            ) from error
        if not chunk or not VERSION_PREFIX.startswith(content[: len(VERSION_PREFIX)]):
            raise CorruptArchiveError(f"no complete WARC record at byte {offset}")
    headers, body = split_message(bytes(content))
    length = headers.get("content-length", "")
    if (
        not length.isdecimal()
        or int(length) > len(body)
        or body[int(length) :].strip(b"\r\n")
    ):
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} is not exactly one WARC record"
        )
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )
