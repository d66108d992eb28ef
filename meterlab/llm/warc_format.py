"""Serialize and parse WARC 1.1 records (ISO 28500), with recovery from corrupt archives."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD = re.compile(r"([!#-'*+.\w^`|~-]+):[ \t]*(.*)", re.ASCII)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")

READ_STEP = 1 << 22


class Record(NamedTuple):
    """A valid WARC record. ``offset`` is the start of its version line or gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """An unreadable byte range in an archive. ``reason`` identifies the first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptDataError(Exception):
    """Raised when validation fails. The message is the reason code."""


class _StreamBuffer:
    """A sliding buffer over a stream, addressed by absolute stream offsets and filled on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._start = 0
        self._data = bytearray()

    @property
    def end(self) -> int:
        """The number of bytes read from the stream so far."""
        return self._start + len(self._data)

    def read(self, start: int, length: int) -> bytes:
        """Return ``length`` bytes from ``start``, or fewer if the stream ends first."""
        while self.end < start + length and self._extend():
            pass
        return bytes(self._data[start - self._start : start - self._start + length])

    def find(self, mark: bytes, start: int, max_bytes: int) -> int | None:
        """Return the offset of the first ``mark`` within ``max_bytes`` of ``start``, or None if not found."""
        buffer_offset = start - self._start
        while (
            index := self._data.find(mark, buffer_offset, buffer_offset + max_bytes)
        ) < 0:
            if self.end >= start + max_bytes or not self._extend():
                return None
        return self._start + index

    def skip_to(self, pattern: re.Pattern, start: int) -> int:
        """Return the offset of the first match of ``pattern`` from ``start``, or the end of the stream.

        Skipped bytes are discarded as the search advances.
        """
        while not (match := pattern.search(self._data, start - self._start)):
            start = max(start, self.end - _MAX_MARKER_BYTES)
            self.forget(start)
            if not self._extend():
                return self.end
        return self._start + match.start()

    def forget(self, before: int) -> None:
        del self._data[: before - self._start]
        self._start = before

    def _extend(self) -> bool:
        chunk = self._stream.read(READ_STEP)
        self._data += chunk
        return bool(chunk)


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block digest and content length."""
    integrity_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **integrity_fields}.items()
    )
    return b"".join((f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE))


def compress_gzip_member(data: bytes, level: int) -> bytes:
    return zlib.compress(data, level, _GZIP)


def recover_records(
    archive: bytes | BinaryIO, max_member_bytes: int = 1 << 28
) -> Iterator[Record | Gap]:
    """Yield the valid records of a gzipped, uncompressed or mixed archive, and the gaps between them, in order.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks.
    A member may contain multiple records. If only some are valid, they are returned and the member is also
    reported as a gap. Streams are read in a single pass, buffering little more than the current member or
    record. A member or record larger than ``max_member_bytes`` is reported as a gap.
    """
    stream = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    return _recover_from_stream(stream, max_member_bytes, _MEMBER_OR_VERSION_LINE)


def _recover_from_stream(
    stream: BinaryIO, max_member_bytes: int, resync_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    data = _StreamBuffer(stream)
    position = 0
    gap_start = 0
    reason = None
    while magic := data.read(position, len(_GZIP_MAGIC)):
        data.forget(position)
        try:
            if resync_pattern is _MEMBER_OR_VERSION_LINE and magic == _GZIP_MAGIC:
                items, end = _read_member(data, position, max_member_bytes)
            else:
                items, end = _read_record(data, position, max_member_bytes)
        except _CorruptDataError as error:
            if reason is None:
                gap_start, reason = position, str(error)
            position = data.skip_to(resync_pattern, position + 1)
            continue
        if reason is not None:
            yield Gap(gap_start, position - gap_start, reason)
        yield from items
        position, reason = end, None
    if reason is not None:
        yield Gap(gap_start, data.end - gap_start, reason)


def _read_member(
    data: _StreamBuffer, start: int, max_bytes: int
) -> tuple[list[Record | Gap], int]:
    decompressor, content, end = zlib.decompressobj(_GZIP), bytearray(), start
    while not decompressor.eof:
        if not (chunk := data.read(end, _INFLATE_CHUNK_BYTES)):
            raise _CorruptDataError("truncated")
        end += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptDataError("bad_gzip") from None
        if max(len(content), end - start - len(decompressor.unused_data)) > max_bytes:
            raise _CorruptDataError("too_large")
    end -= len(decompressor.unused_data)
    items = list(_recover_from_stream(io.BytesIO(content), max_bytes, _VERSION_LINE))
    records = [
        item._replace(offset=start) for item in items if isinstance(item, Record)
    ]
    gaps = [
        Gap(start, end - start, item.reason) for item in items if isinstance(item, Gap)
    ]
    return records + gaps[:1], end


def _read_record(
    data: _StreamBuffer, start: int, max_bytes: int
) -> tuple[list[Record], int]:
    version = _VERSION_LINE.match(data.read(start, _MAX_MARKER_BYTES))
    if not version:
        raise _CorruptDataError("no_version_line")
    header_end = data.find(_BLANK_LINE, start, _MAX_HEADER_BYTES)
    if header_end is None:
        raise _CorruptDataError("bad_header")
    header = data.read(start, header_end - start)[version.end() :].decode(
        errors="replace"
    )
    matches = [
        _FIELD.fullmatch(line) for line in _HEADER_FOLD.sub(" ", header).split("\r\n")
    ]
    names = [match[1].lower() for match in matches if match]
    # A mandatory field appears twice when a truncated header runs into the next record's header.
    if not all(matches) or any(names.count(name) != 1 for name in _MANDATORY_FIELDS):
        raise _CorruptDataError("bad_header")
    fields = {name: match[2].rstrip(" \t") for name, match in zip(names, matches)}
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("bad_length")
    block_start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptDataError("too_large")
    if (terminator := data.read(block_start + length, len(_BLANK_LINE))) != _BLANK_LINE:
        raise _CorruptDataError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "bad_length"
        )
    block = data.read(block_start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("bad_digest")
    return [Record(start, fields, block)], block_start + length + len(_BLANK_LINE)


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check ``block`` against a base32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
