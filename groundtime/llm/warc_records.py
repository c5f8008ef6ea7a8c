"""Serialise WARC records (ISO 28500) and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Upper bound on the size of a single Spark value.
MAX_RECORD_BYTES = 1 << 31

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_MAX_START_MARKER_BYTES = 16
_SEARCH_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 12


class Record(NamedTuple):
    """A valid record. ``offset`` is the start of the record or its gzip member; header names are lower-case."""

    offset: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and its first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Validation failed. If the gzip member already yielded valid records, the corrupt range starts at ``since``."""

    since: int | None = None


def compute_payload_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in upper-case base32, the format used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(
    headers: Mapping[str, str | None], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record with its length and block digest, as one gzip member unless ``gzip_level`` is ``None``."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{compute_payload_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW)
    )


def recover_records(
    file: BinaryIO,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Record | Gap]:
    """Yield a file's valid records and the gaps between them, holding one record in memory at a time.

    A valid record passes the gzip checksum, if compressed, and has a version line, well-formed headers,
    a trailing blank line, and the declared length and digests. After a failure, reading resumes at
    the next gzip member or version line that passes all checks. ``start`` and ``stop`` restrict reading
    to the section between two offsets returned by :func:`find_split_offset`. In a multi-record gzip member,
    a gap starts at the compressed chunk (a few kilobytes) that contains the first lost record.
    """
    stop = file.seek(0, io.SEEK_END) if stop is None else stop
    offset = start
    gap = None
    while offset < stop:
        try:
            for record in _read_records_at(file, offset, max_record_bytes):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                    gap = None
                yield record
            offset = file.tell()
        except _CorruptRecordError as error:
            offset = error.since or offset
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, stop)
    if gap:
        yield gap._replace(length=stop - gap.offset)


def find_split_offset(
    file: BinaryIO, start: int, stop: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> int | None:
    """Scan from ``start`` and return the end offset of the valid record or gzip member reaching ``stop``, if any."""
    offset = start
    while offset < stop:
        try:
            deque(_read_records_at(file, offset, max_record_bytes), maxlen=0)
        except _CorruptRecordError:
            offset = _find_next_record_start(file, offset + 1, stop)
        else:
            if (offset := file.tell()) >= stop:
                return offset
    return None


def _find_next_record_start(file: BinaryIO, start: int, stop: int) -> int:
    for offset in range(start, stop, _SEARCH_BYTES):
        file.seek(offset)
        if match := _RECORD_START.search(
            file.read(_SEARCH_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return offset + match.start()
    return stop


def _read_records_at(
    file: BinaryIO, offset: int, max_record_bytes: int
) -> Iterator[Record]:
    """Read one uncompressed record or all records in one gzip member, leaving the file positioned after them."""
    file.seek(offset)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_gzip:
        yield _read_record(file, offset, max_record_bytes)
        return
    member, has_more, last_read_offset = (
        io.BufferedReader(gzip_reader := _GzipMemberReader(file)),
        True,
        None,
    )
    while has_more:
        try:
            record = _read_record(member, offset, max_record_bytes)
            # Peek so that the member's checksum is verified before its last record is yielded.
            has_more, last_read_offset = (
                bool(member.peek(1)),
                gzip_reader.last_read_from,
            )
        except _CorruptRecordError as error:
            error.since = last_read_offset
            raise
        yield record


def _read_record(stream: BinaryIO, offset: int, max_record_bytes: int) -> Record:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    headers, remaining_bytes = {}, max_record_bytes
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        name, colon, value = line.decode(errors="replace").partition(":")
        name = name.lower()
        remaining_bytes = remaining_bytes - len(line)
        if headers and line.startswith((b" ", b"\t")):
            headers[next(reversed(headers))] += (
                " " + line.decode(errors="replace").strip()
            )
        elif (
            colon
            and line.endswith(b"\r\n")
            and (name not in headers or name == "warc-concurrent-to")
        ):
            headers[name] = value.strip()
        else:
            raise _CorruptRecordError("malformed header")

    length = headers.get("content-length", "")
    if not (
        length.isdecimal()
        and len(length) < 20
        and "warc-type" in headers
        and "warc-record-id" in headers
    ):
        raise _CorruptRecordError("missing header")
    if int(length) > max_record_bytes:
        raise _CorruptRecordError("record too large")
    block = stream.read(int(length))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest"), block, "block")
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return Record(offset, headers, payload)


def _check_digest(declared_digest: str | None, data: bytes, digest_type: str) -> None:
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError(f"wrong {digest_type} digest")


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the file's position. Reading to the end leaves the file just after the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self.last_read_from = file.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data, self.last_read_from = b"", self._file.tell() - len(
            self._inflater.unconsumed_tail
        )
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _INFLATE_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise _CorruptRecordError("truncated gzip member")
        buffer[: len(data)] = data
        return len(data)
