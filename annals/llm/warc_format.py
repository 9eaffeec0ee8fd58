"""Encode and decode WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# The magic bytes that start a gzip member, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31

_SIGNATURE = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"

# Maximum size of an uncompressed deflate block. An archive nested in a payload cannot appear verbatim for longer.
_MAX_STORED_BLOCK_BYTES = 65_535

_WINDOW_BYTES = 2**20
_FEED_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A WARC record, with the ``offset`` of its gzip member and its headers keyed by lowercase name."""

    offset: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that contains no readable gzip member."""

    offset: int
    length: int


class _InvalidMemberError(Exception):
    """Raised when the bytes at an offset are not a complete gzip member of WARC records."""


def encode(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is ``None``."""
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head and body."""
    head, _, body = block.partition(_BLANK_LINE)
    return head, body


class ArchiveReader:
    """Reads records from any byte range of an open file, without needing the preceding bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def read(self, offset: int, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` at ``offset``, buffering to avoid many small requests to remote storage."""
        if offset < self._window_start or min(
            offset + num_bytes, self._size
        ) > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(_WINDOW_BYTES, offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + num_bytes
        ]

    def records(self, start: int, stop: int) -> Iterator[Record | CorruptRange]:
        """Yield the records whose member starts in ``[start, stop)``, even if they extend past ``stop``.

        Adjacent ranges compute the same ``_boundary`` between them, so each record is read exactly once.
        """
        offset = self._boundary(start, stop) if start else 0
        end = self._boundary(stop, self._size) if offset < stop else offset
        while offset < end:
            member = _GzipMember(self, offset)
            try:
                yield from member.records()
                offset = member.end
            except _InvalidMemberError:
                resume_offset = next(
                    filter(self._end_of_member, self._candidates(offset + 1, end)), end
                )
                yield CorruptRange(offset, resume_offset - offset)
                offset = resume_offset

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        """Yield each offset in the range at which the gzip magic bytes start."""
        for chunk_start in range(start, stop, _FEED_BYTES):
            chunk = self.read(
                chunk_start, min(_FEED_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            index = -1
            while (index := chunk.find(GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _boundary(self, start: int, stop: int) -> int:
        """Return the offset of the first top-level member in the range, or the end of the range if there is none."""
        return next(
            filter(self._is_outermost, self._candidates(start, stop)),
            min(stop, self._size),
        )

    def _is_outermost(self, offset: int) -> bool:
        """Check whether valid members run from ``offset`` to EOF, or further than they could inside a payload."""
        position = offset
        while (
            position is not None
            and position < self._size
            and position - offset <= _MAX_STORED_BLOCK_BYTES
        ):
            position = self._end_of_member(position)
        return position is not None

    def _end_of_member(self, offset: int) -> int | None:
        member = _GzipMember(self, offset)
        try:
            for _ in member.records():
                pass
        except _InvalidMemberError:
            return None
        return member.end


class _GzipMember:
    """A candidate gzip member, decompressed lazily. ``end`` is the file offset reached so far."""

    def __init__(self, archive: ArchiveReader, offset: int) -> None:
        self._archive = archive
        self._offset = offset
        self.end = offset
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    def records(self) -> Iterator[Record]:
        """Yield the member's records, usually one. The checksum is verified before the last record is yielded."""
        is_last = False
        while not is_last:
            headers = self._headers()
            content_length = headers.get("content-length", "")
            if not (
                content_length.isascii()
                and content_length.isdigit()
                and len(content_length) < 20
            ):
                raise _InvalidMemberError
            block = self._take(int(content_length))
            if self._take(len(_BLANK_LINE)) != _BLANK_LINE:
                raise _InvalidMemberError
            is_last = not self._holds(1)
            yield Record(self._offset, headers, block)

    def _headers(self) -> dict[str, str]:
        if self._take(len(_SIGNATURE)) != _SIGNATURE:
            raise _InvalidMemberError
        while (header_length := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._holds(
                len(self._inflated) + 1
            ):
                raise _InvalidMemberError
        header_text = self._take(header_length + len(_BLANK_LINE)).decode(
            errors="replace"
        )
        _, *lines = (
            header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        )
        fields = (line.partition(":") for line in lines if line)
        return {name.lower(): value.strip(" \t") for name, _, value in fields}

    def _take(self, num_bytes: int) -> bytes:
        if not self._holds(num_bytes):
            raise _InvalidMemberError
        data = bytes(memoryview(self._inflated)[:num_bytes])
        del self._inflated[:num_bytes]
        return data

    def _holds(self, num_bytes: int) -> bool:
        """Decompress until ``num_bytes`` are buffered or the member ends, and return whether enough are available."""
        while len(self._inflated) < num_bytes and not self._inflater.eof:
            compressed = self._archive.read(self.end, _FEED_BYTES)
            if not compressed:
                raise _InvalidMemberError
            try:
                self._inflated += self._inflater.decompress(compressed)
            except zlib.error as exc:
                raise _InvalidMemberError from exc
            self.end += len(compressed) - len(self._inflater.unused_data)
        return len(self._inflated) >= num_bytes
