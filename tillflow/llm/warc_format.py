"""Encode and parse individual WARC records. Headers are parsed without reading the content block."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Gzip member header with an "sl" extra field that stores the compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_RAW_DEFLATE = -15

# Decompression buffer size, kept small so that reading the headers decompresses little of the block.
_HEADER_BYTES = 512


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name. Read its block before advancing to the next record."""

    headers: dict[str, str]
    stream: BinaryIO

    def payload(self) -> bytes:
        """Read the content block, stripping the start line and headers if it is an HTTP message."""
        length = int(self.headers["content-length"])
        block = self.stream.read(length)
        if len(block) < length:
            raise ValueError("a WARC record is cut short")
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return block.partition(b"\r\n\r\n")[2] if is_http else block


def encode_gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member that readers can skip without decompressing it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    if fields.count("\n") != len(headers):
        raise ValueError("a WARC header cannot hold a line break")
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        fields.encode(),
        len(block),
        block,
    )
    compressor = zlib.compressobj(level, wbits=_RAW_DEFLATE)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    member_size = _GZIP_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS,
            member_size,
            len(record),
        )
        + body
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable archive, plain or gzipped. Raises if the archive is corrupt.

    Unread blocks are skipped. They still need decompressing only if the gzip header has no size field.
    """
    while prefix := file.read(_GZIP_HEADER_BYTES):
        magic, extra, member_size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, prefix.ljust(_GZIP_HEADER_BYTES)
        )
        if (magic, extra) == (_GZIP_WITH_EXTRA, _SKIP_LENGTHS):
            member = prefix + file.read(member_size - len(prefix))
            if len(member) < member_size:
                raise ValueError("a WARC record is cut short")
            stream = io.BufferedReader(_GzipMemberReader(member), _HEADER_BYTES)
            yield Record(_read_headers(stream), stream)
        else:
            file.seek(-len(prefix), io.SEEK_CUR)
            stream = (
                gzip.GzipFile(fileobj=file)
                if prefix.startswith(_GZIP_WITH_EXTRA[:2])
                else file
            )
            while headers := _read_headers(stream):
                block_end = stream.tell() + int(headers["content-length"])
                yield Record(headers, stream)
                stream.seek(block_end)
            return


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, member: bytes):
        self._inflater = zlib.decompressobj(wbits=31)
        self._rest = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._inflater.decompress(self._rest, len(buffer))
        self._rest = self._inflater.unconsumed_tail
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, or return an empty dict at the end of the stream."""
    version = next((line for line in stream if line.strip()), None)
    if version and not version.startswith(b"WARC/"):
        raise ValueError(f"a WARC record cannot begin with {version[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            field, _, value = line.partition(":")
            headers[name := field.lower()] = value.strip(" \t")
    return headers
