"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record. ``offset`` points to its version line or enclosing gzip member."""

    offset: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A skipped byte range and the first validation error found in it."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record fails validation."""


class _CorruptGzipMemberError(CorruptRecordError):
    """Raised when corrupt compressed data makes the rest of a gzip member unreadable."""


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member with its length and block digest, omitting null headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WINDOW_BITS
    )


def recover_records(
    read_chunks: Callable[[int], Iterator[bytes]], limit: int
) -> Iterator[Record | Gap]:
    """Yield records and gaps from a plain or gzipped file, buffering up to about ``limit`` bytes.

    ``read_chunks(offset)`` streams the file from the given offset. After a validation error,
    parsing resumes at the next valid gzip member or record. The skipped bytes form a single gap.
    """
    stream = _PeekableStream(read_chunks(0))
    gap = None
    while stream.peek(1):
        start = stream.position
        try:
            is_gzip = stream.peek(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            for entry in (
                _read_gzip_member(stream, limit)
                if is_gzip
                else [_read_record(stream, limit)]
            ):
                if gap:
                    yield gap._replace(length=start - gap.offset)
                    gap = None
                yield entry
        except CorruptRecordError as exc:
            gap = gap or Gap(start, 0, str(exc))
            if stream.position > start:
                # Rewind, since reading a corrupt member may have consumed the start of the next.
                stream = _PeekableStream(read_chunks(start), start)
            stream.skip_to(_RECORD_START_PATTERN)
    if gap:
        yield gap._replace(length=stream.position - gap.offset)


class _PeekableStream:
    """A buffered byte stream with lookahead."""

    def __init__(self, chunks: Iterator[bytes], position: int = 0):
        self._chunks = chunks
        self._ahead = bytearray()
        self.position = position

    def peek(self, size: int) -> bytes:
        while len(self._ahead) < size and self._extend():
            pass
        return bytes(self._ahead[:size])

    def find(self, needle: bytes, limit: int) -> int:
        search_start = 0
        while (index := self._ahead.find(needle, search_start, limit)) < 0:
            search_start = max(len(self._ahead) - len(needle), 0)
            if len(self._ahead) >= limit or not self._extend():
                break
        return index

    def advance(self, size: int) -> None:
        self.position += min(size, len(self._ahead))
        del self._ahead[:size]

    def skip_to(self, pattern: re.Pattern) -> None:
        """Advance to the next match after the current byte, or to EOF if there is none."""
        self.advance(len(self.peek(1)))
        while not (match := pattern.search(self._ahead)):
            self.advance(max(len(self._ahead) - _MAX_START_MARKER_BYTES, 0))
            if not self._extend():
                break
        self.advance(match.start() if match else len(self._ahead))

    def _extend(self) -> bool:
        chunk = next(self._chunks, None)
        self._ahead += chunk or b""
        return chunk is not None


def _read_gzip_member(
    compressed: _PeekableStream, limit: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's records, deferring the last until the checksum is verified."""
    start = compressed.position
    decompressed = _PeekableStream(_inflate(compressed))
    pending_record, reason = None, None
    while decompressed.peek(1):
        if pending_record:
            yield pending_record
        try:
            pending_record = _read_record(decompressed, limit)._replace(offset=start)
        except _CorruptGzipMemberError:
            raise
        except CorruptRecordError as exc:
            pending_record, reason = None, reason or str(exc)
            decompressed.skip_to(_VERSION_LINE)
    if pending_record:
        yield pending_record
    if reason:
        yield Gap(start, compressed.position - start, reason)


def _inflate(stream: _PeekableStream) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
    while not decompressor.eof:
        if not (chunk := stream.peek(_CHUNK_BYTES)):
            raise _CorruptGzipMemberError("truncated gzip member")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptGzipMemberError("corrupt gzip member") from None
        stream.advance(len(chunk) - len(decompressor.unused_data))
        yield decompressed


def _read_record(stream: _PeekableStream, limit: int) -> Record:
    """Parse and validate one record. On failure, raise without advancing the stream."""
    if not _VERSION_LINE.match(stream.peek(_MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    if (header_size := stream.find(_BLANK_LINE, limit)) < 0:
        raise CorruptRecordError("unterminated header")
    headers = _parse_headers(stream.peek(header_size))
    content_length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length) or "warc-type" not in headers:
        raise CorruptRecordError("no type or length")
    block_start = header_size + len(_BLANK_LINE)
    block_end = block_start + int(content_length)
    if block_end > limit:
        raise CorruptRecordError("record too large")
    raw_record = stream.peek(block_end + len(_BLANK_LINE))
    if raw_record[block_end:] != _BLANK_LINE:
        raise CorruptRecordError("wrong length")

    block = payload = raw_record[block_start:block_end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if "warc-block-digest" in headers:
        if not _digest_matches(block, headers["warc-block-digest"]):
            raise CorruptRecordError("wrong block digest")
    elif headers["warc-type"] != "revisit" and not is_partial:
        if not _digest_matches(payload, headers.get("warc-payload-digest", "")):
            raise CorruptRecordError("wrong payload digest")
    record = Record(stream.position, headers, payload)
    stream.advance(len(raw_record))
    return record


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse headers keyed by lowercase name, merging continuation lines and repeated fields."""
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        # A duplicate WARC-Type means a truncated header has run into the next record's header.
        if not colon or name == "warc-type" and name in headers:
            raise CorruptRecordError("malformed header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _digest_matches(content: bytes, digest_header: str) -> bool:
    """Verify a hex or Base32 digest. Missing digests and unsupported algorithms count as valid."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
