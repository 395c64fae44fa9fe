"""Byte-level parsing and serialization of WARC records and their HTTP messages."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

# Default size limit for a header line and for a decompressed body, so that a maliciously large
# record cannot exhaust a task's memory.
MAX_BYTES = 128 << 20
# Payload decoding statuses. Damaged and oversized payloads are returned undecoded.
WHOLE = "whole"
DAMAGED = "damaged"
OVERSIZED = "oversized"

_VERSION = "WARC/1.1"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, "sl", which holds the member's compressed and
# uncompressed sizes. They let a reader skip a record without decompressing it.
_GZIP_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_GZIP_MEMBER_PREFIX) + struct.calcsize(_MEMBER_SIZES_FORMAT)
_HEADER_BUFFER_BYTES = 512
# zlib `wbits` values for a gzip- or zlib-wrapped stream, and for a raw deflate stream.
_WRAPPED = zlib.MAX_WBITS | 32
_BARE = -zlib.MAX_WBITS
_COMPRESSIONS = ("gzip", "x-gzip", "deflate")
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class WarcError(ValueError):
    """Raised when an archive is corrupt or truncated."""


class Record:
    """A WARC record with parsed `headers`, keyed by lowercase name, and a lazily read block.

    The block can be read only until the reader advances to the next record.
    """

    def __init__(self, stream: BinaryIO, max_bytes: int) -> None:
        self.headers = _read_fields(iter(lambda: _read_line(stream, max_bytes), b""))
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise WarcError("A record lacks its Content-Length")
        self._stream = stream
        self._unread = int(length)
        self._http = None
        self._max_bytes = max_bytes

    @property
    def is_read(self) -> bool:
        """Whether the block has been fully read."""
        return not self._unread

    def http(self) -> tuple[int | None, dict[str, str] | None]:
        """Return the status code and headers of the block's HTTP message, if it has one."""
        if self._http is None:
            self._http = (None, None)
            if (
                self.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                lines = iter(self._block_line, b"")
                _, status, *_ = *next(lines, b"").split(), b"", b""
                is_status_code = len(status) == 3 and status.isdigit()
                self._http = (
                    int(status) if is_status_code else None,
                    _read_fields(lines),
                )
        return self._http

    def payload(self) -> tuple[bytes, str]:
        """Return the dechunked, decompressed body, without HTTP headers, and its payload status."""
        headers = self.http()[1] or {}
        body = self._stream.read(self._unread)
        if len(body) < self._unread:
            raise WarcError("A record is cut short")
        self._unread = 0
        decoded = body
        try:
            if decoded and "chunked" in headers.get("transfer-encoding", "").lower():
                decoded = _decode_chunked_body(decoded)
            if decoded and headers.get("content-encoding", "").lower() in _COMPRESSIONS:
                decoded = _decompress_body(decoded, self._max_bytes)
        except ValueError:
            return body, DAMAGED
        except OverflowError:
            return body, OVERSIZED
        return decoded, WHOLE

    def pass_over(self) -> None:
        """Advance the stream to the end of the record."""
        if self._unread:
            self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise WarcError("A record is cut short or has a wrong Content-Length")

    def _block_line(self) -> bytes:
        line = self._stream.readline(self._unread) if self._unread else b""
        self._unread -= len(line)
        return line


def read_records(
    file: io.BufferedReader,
    start: int = 0,
    stop: int | None = None,
    max_bytes: int = MAX_BYTES,
) -> Iterator[Record]:
    """Yield the records of an archive that is uncompressed, or gzipped per record or as a whole.

    A compressed record whose block was read must match its checksum. `start` and `stop` must be
    boundaries between records that are uncompressed or declare their compressed size.
    """
    file_size = file.seek(0, io.SEEK_END)
    if (stop := file_size if stop is None else stop) > file_size:
        raise WarcError("The archive is cut short")
    while start < stop:
        file.seek(start)
        header = file.read(_MEMBER_HEADER_BYTES)
        file.seek(start)
        # Ignore the six bytes in between, which hold the timestamp, extra flags and OS.
        if (
            header[:4] + header[10:16]
            != _GZIP_MEMBER_PREFIX[:4] + _GZIP_MEMBER_PREFIX[10:]
        ):
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if header[:2] == _GZIP_MAGIC
                else file
            )
            while record := _read_next_record(stream, max_bytes):
                yield record
                record.pass_over()
                if stream is file and file.tell() >= stop:
                    break
            return
        member_size = int.from_bytes(header[len(_GZIP_MEMBER_PREFIX) :][:4], "little")
        if not _MEMBER_HEADER_BYTES < member_size <= file_size - start:
            raise WarcError("A compressed record is cut short")
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER_BYTES)
        while record := _read_next_record(member, max_bytes):
            yield record
            if not record.is_read:
                break
            record.pass_over()
        start += member_size


def serialize_message(
    start_line: str, fields: Iterable[tuple[str, object]], body: bytes
) -> bytes:
    """Serialize a start line, header fields and body, percent-encoding line breaks in fields."""
    lines = (
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES) for name, value in fields
    )
    return "\r\n".join([start_line, *lines, "", ""]).encode() + body


def serialize_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """One whole record. Its Content-Length is added to `fields`."""
    return serialize_message(
        _VERSION, [*fields, ("Content-Length", len(block))], block + _END_OF_RECORD
    )


def compress_record(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member whose header declares its size."""
    compressor = zlib.compressobj(wbits=_BARE)
    trailer = struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    sizes = struct.pack(
        _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
    )
    return _GZIP_MEMBER_PREFIX + sizes + body


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_WRAPPED)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise WarcError("A compressed record is cut short")
        return 0


def _read_next_record(stream: BinaryIO, max_bytes: int) -> Record | None:
    line = _read_line(stream, max_bytes)
    while line.isspace():
        line = _read_line(stream, max_bytes)
    if line and not line.startswith(b"WARC/"):
        raise WarcError(f"Expected a record, but found {line[:20]!r}")
    return Record(stream, max_bytes) if line else None


def _read_line(stream: BinaryIO, max_bytes: int) -> bytes:
    line = stream.readline(max_bytes + 1)
    if len(line) > max_bytes:
        raise WarcError(f"A header line has more than the {max_bytes} bytes allowed")
    return line


def _read_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first empty line, joining folded lines and repeated headers."""
    fields, name = {}, None
    for raw_line in lines:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            break
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decompress_body(body: bytes, max_bytes: int) -> bytes:
    """Decompress an HTTP body. Servers may send wrapped or raw deflate, or multi-member gzip."""
    for wbits in (_WRAPPED, _BARE):
        decompressed, remaining = bytearray(), body
        with suppress(zlib.error):
            while True:
                decompressor = zlib.decompressobj(wbits)
                decompressed += decompressor.decompress(
                    remaining, max_bytes + 1 - len(decompressed)
                )
                if len(decompressed) > max_bytes:
                    raise OverflowError
                if not (remaining := decompressor.unused_data).startswith(_GZIP_MAGIC):
                    break
            if decompressor.eof and (wbits == _WRAPPED or not remaining):
                return bytes(decompressed)
    raise ValueError


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
