"""WARC record serialisation and parsing. Headers are read eagerly and content blocks lazily."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
# A gzip header whose extra field "sl" stores the member's compressed and uncompressed sizes.
# Crawlers write these skip lengths so that a reader can skip a record without decompressing it.
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WITH_EXTRA = GZIP_MAGIC + b"\x08\x04"
GZIP_MTIME_XFL_OS = b"\x00\x00\x00\x00\x00\xff"
SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"

_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_FIELD_NAME = re.compile(r"[!-9;-~]+")
_CHUNK_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def serialise_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise a record as one gzip member. Line breaks in header values are percent-encoded."""
    lines = [VERSION_LINE]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if not _FIELD_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is no valid name for a WARC header")
        lines.append(f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A"))
    record = b"".join(["\r\n".join(lines).encode(), RECORD_END, block, RECORD_END])
    deflater = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = deflater.compress(record) + deflater.flush() + trailer
    sizes = _MEMBER_HEADER_BYTES + len(body), len(record)
    header = struct.pack(
        _MEMBER_HEADER_FORMAT,
        GZIP_WITH_EXTRA,
        GZIP_MTIME_XFL_OS,
        SKIP_LENGTH_FIELD,
        *sizes,
    )
    return header + body


class Record:
    """A WARC record with parsed headers. Header names are lowercase."""

    def __init__(self, offset: int, headers: dict[str, str], stream: BinaryIO):
        self.offset = offset
        self.headers = headers
        self._stream = stream
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            raise CorruptArchiveError(
                f"the record at byte {offset} has no valid Content-Length"
            )
        self.length = self.unread = int(headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. Must be called before advancing to the next record."""
        return b"".join(self._chunks())

    def discard_block(self) -> None:
        """Consume and discard the rest of the content block."""
        for _ in self._chunks():
            pass

    def _chunks(self) -> Iterator[bytes]:
        while self.unread:
            if not (chunk := self._stream.read(min(self.unread, _CHUNK_BYTES))):
                raise CorruptArchiveError(
                    f"the record at byte {self.offset} breaks off"
                )
            self.unread -= len(chunk)
            yield chunk


def read_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """Yield records from a seekable file of ``size`` bytes: plain, or gzipped per record or whole."""
    is_gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(0)
    while file.tell() < size:
        if is_gzipped:
            yield from _read_member_records(file)
        elif record := _read_next_record(file):
            yield record
            file.seek(min(file.tell() + record.unread, size + 1))
    if file.tell() > size:
        raise CorruptArchiveError("the last record breaks off")


def _read_member_records(file: BinaryIO) -> Iterator[Record]:
    offset = file.tell()
    header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
    prefix, _, extra, compressed_size, uncompressed_size = struct.unpack(
        _MEMBER_HEADER_FORMAT, header
    )
    can_skip = (prefix, extra) == (
        GZIP_WITH_EXTRA,
        SKIP_LENGTH_FIELD,
    ) and compressed_size > len(header)
    file.seek(offset)
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, buffer_size=1024)
    while record := _read_next_record(stream, offset):
        yield record
        is_last = stream.tell() + record.unread + len(RECORD_END) == uncompressed_size
        if can_skip and is_last and record.unread:
            file.seek(offset + compressed_size)
            return
        record.discard_block()
    file.seek(-member.overshoot, io.SEEK_CUR)


def _read_next_record(stream: BinaryIO, offset: int | None = None) -> Record | None:
    """Parse the next record's headers, stopping at its block. Repeated headers are comma-joined."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(MAX_HEADER_BYTES)
    if not line:
        return None
    offset = stream.tell() - len(line) if offset is None else offset
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"no record starts at byte {offset}")
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError(f"the headers at byte {offset} do not end")
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name is not None and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return Record(offset, headers, stream)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file, self._position = file, 0
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    @property
    def overshoot(self) -> int:
        """The number of bytes read from the file past the end of the member."""
        return len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"before byte {self._file.tell()}: {error}"
                ) from error
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                self._position += len(decompressed)
                return len(decompressed)
            if not compressed:
                raise CorruptArchiveError("the last gzip member breaks off")
        return 0
