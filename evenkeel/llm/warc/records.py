"""Serialisation and parsing of WARC records, uncompressed or with one gzip member per record.

Members written here store their size in the conventional gzip extra field ``sl`` ("skip length"), so a reader can
skip a record after decompressing only its headers. Without that field, the rest is decompressed and discarded.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

Headers = list[tuple[str, str]]

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: magic, deflate, FEXTRA flag, no mtime, no level hint, unknown OS; then a 12-byte extra field for `sl`.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_TWO_NUMBERS, _TWO_NUMBERS_BYTES = "<II", 8
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _TWO_NUMBERS_BYTES
_HEADER_READ_BYTES = 1024
_READ_BYTES = 1 << 16


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialise a WARC 1.1 record. Line breaks within a header are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    head = "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return b"".join([head.encode(), b"\r\n\r\n", block, _END_OF_RECORD])


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack(_TWO_NUMBERS, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _TWO_NUMBERS, _MEMBER_HEADER_BYTES + len(compressed) + len(trailer), len(record)
    )
    return b"".join([_MEMBER_START, _SKIP_FIELD, sizes, compressed, trailer])


def iter_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lower-case name, and a function that reads its content block.

    A block that is still unread when the iterator advances is skipped. The values of a repeated header are joined
    with commas. A malformed or truncated archive raises ``ValueError``.
    """
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    stream = buffered_file = io.BufferedReader(file, _READ_BYTES)
    if buffered_file.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(
            _GzipMemberStream(buffered_file, size), _HEADER_READ_BYTES
        )

    def read_block() -> bytes:
        nonlocal remaining_bytes
        block, remaining_bytes = stream.read(remaining_bytes - len(_END_OF_RECORD)), 0
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError("a record does not end where its length says")
        return block

    while headers := _read_headers(stream):
        remaining_bytes = int(headers["content-length"]) + len(_END_OF_RECORD)
        yield headers, read_block
        if (
            remaining_bytes
            and stream.seek(remaining_bytes, io.SEEK_CUR) > size
            and stream is buffered_file
        ):
            raise ValueError("the last record is cut off")


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, decoding any chunked transfer encoding."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    chunked_headers = [
        line
        for line in lines
        if line.lower().replace(" ", "") == "transfer-encoding:chunked"
    ]
    if chunked_headers and (decoded_body := _decode_chunked_body(body)) is not None:
        return (
            "\r\n".join(line for line in lines if line not in chunked_headers),
            decoded_body,
        )
    return head.decode("latin-1"), body


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Return the concatenated chunks of ``body``, or None if it was not stored in chunked encoding."""
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return None
    return b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (line := stream.readline(_HEADER_READ_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if not line:
            raise ValueError("the last record is cut off")
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t\r\n")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t\r\n")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


class _GzipMemberStream(io.RawIOBase):
    """A stream that decompresses concatenated gzip members and supports forward-only seeking."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._position = 0
        self._inflater = None
        # End of the current member as (decompressed offset, file offset), if it has a skip length.
        self._member_end: tuple[int, int] | None = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (self._inflater or self._open_member()):
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(len(buffer), _READ_BYTES)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not decompressed:
                raise ValueError("the last gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence != io.SEEK_CUR or offset < 0:
            raise io.UnsupportedOperation("an archive is read forwards")
        target = self._position + offset
        while self._position < target:
            if self._inflater and self._member_end and self._member_end[0] <= target:
                self._position, self._inflater = self._member_end[0], None
                self._file.seek(self._member_end[1])
            elif not self.read(min(target - self._position, _READ_BYTES)):
                raise ValueError("the last record is cut off")
        return self._position

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        if not header:
            return False
        self._file.seek(start)
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        if (
            header.startswith(_MEMBER_START[:4])
            and header[len(_MEMBER_START) : -_TWO_NUMBERS_BYTES] == _SKIP_FIELD
        ):
            compressed_size, decompressed_size = struct.unpack(
                _TWO_NUMBERS, header[-_TWO_NUMBERS_BYTES:]
            )
            if start + len(header) < start + compressed_size <= self._size:
                self._member_end = (
                    self._position + decompressed_size,
                    start + compressed_size,
                )
        return True
