"""Encode WARC records (ISO 28500) as gzip members and read them from any byte offset of an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")

# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when there is no complete, valid record at an offset where one is expected."""


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    stop: int
    headers: Mapping[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block with any HTTP headers stripped. Transfer and content encodings are not decoded."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        separator = _END_OF_HTTP_HEADERS.search(self.block)
        return self.block[separator.end() :] if separator else b""


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding line breaks in the rest."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        "WARC/1.1",
        *(field.replace("\r", "%0D").replace("\n", "%0A") for field in fields),
    ]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class ArchiveReader:
    """Random-access reader for the records of a single WARC file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._buffer_start = 0
        self._buffer = memoryview(b"")

    def records(
        self, start: int, stop: int, report_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in the byte range. The last record may end well past `stop`.

        Corrupt data raises `CorruptArchiveError`, or yields a `damaged` record if `report_damage` is set.
        A split skips leading bytes that it cannot validate, so the preceding split keeps reading until
        it reaches a record boundary that later splits will also accept.
        """
        offset = self._first_boundary(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop or not self._is_boundary(offset):
            try:
                record = self._record_at(offset)
            except CorruptArchiveError as error:
                if not report_damage:
                    raise
                record = self._damage_at(offset, str(error))
            offset = record.stop
            yield record

    def _damage_at(self, start: int, reason: str) -> Record:
        stop = self._first_boundary(start + 1, self._size) or self._size
        return Record(
            start,
            stop,
            {
                "warc-type": "damaged",
                "reason": reason,
                "skipped-bytes": str(stop - start),
            },
            b"",
        )

    def _first_boundary(self, start: int, stop: int) -> int | None:
        for window_start in range(start, stop, _READ_BYTES):
            window_size = min(_READ_BYTES, stop - window_start) + len(_GZIP_MAGIC) - 1
            for magic_match in re.finditer(
                _GZIP_MAGIC, self._bytes(window_start, window_size)
            ):
                if self._is_boundary(window_start + magic_match.start()):
                    return window_start + magic_match.start()
        return None

    def _is_boundary(self, offset: int) -> bool:
        """Check whether valid records run from `offset` to EOF, or for more than the maximum stored block size.

        A single valid record can be a false positive: a payload may itself be an archive, stored verbatim.
        """
        validation_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        try:
            while offset < validation_end:
                offset = self._record_at(offset).stop
        except CorruptArchiveError:
            return False
        return True

    def _record_at(self, start: int) -> Record:
        content, stop = self._inflate(start)
        header_bytes, _, body = content.partition(_BLANK_LINE)
        if not _VERSION_PATTERN.match(header_bytes):
            raise CorruptArchiveError(
                f"The gzip member at byte {start} holds no WARC record"
            )
        fields = (
            line.partition(":")
            for line in _HEADER_FOLD_PATTERN.sub(
                " ", header_bytes.decode(errors="replace")
            ).split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip(b"\r\n")
        ):
            raise CorruptArchiveError(
                f"The record at byte {start} does not have its stated length"
            )
        return Record(start, stop, headers, body[: int(length)])

    def _inflate(self, start: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        offset = start
        while not decompressor.eof:
            compressed = self._bytes(offset, _INFLATE_BYTES)
            if not compressed:
                raise CorruptArchiveError(
                    f"The file ends inside the gzip member at byte {start}"
                )
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"No valid gzip member starts at byte {start}"
                ) from error
            offset += len(compressed)
        return b"".join(chunks), offset - len(decompressor.unused_data)

    def _bytes(self, start: int, num_bytes: int) -> memoryview:
        stop = min(start + num_bytes, self._size)
        if start < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._file.seek(start)
            self._buffer_start, self._buffer = start, memoryview(
                self._file.read(max(num_bytes, _READ_BYTES))
            )
        return self._buffer[start - self._buffer_start : stop - self._buffer_start]
