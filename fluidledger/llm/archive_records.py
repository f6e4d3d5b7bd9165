"""Streaming I/O for one ARC or WARC file within a task, holding one record in memory at a time."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>.*)"
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_VERSION_BLOCK = b"filedesc:"
_HTTP_HEADER = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.S)
_MAX_HEADER_BYTES = 1 << 16
_READ_CHUNK_BYTES = 1 << 20
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record at byte `offset` of the uncompressed file. `head` is its HTTP header, if any."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    head: bytes
    payload: bytes
    truncated: bool


class ArcReader:
    """Iterates over ARC v1 or v2 records, detecting the version from the stream's version blocks.

    Lines that fail to parse where a header is expected are skipped and counted in
    `skipped_lines`. A record truncated by EOF is kept and flagged. Invalid dates default to
    1970-01-01.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_lines = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := self._read_line():
            start, offset = offset, offset + len(line)
            is_version_block = line.startswith(_VERSION_BLOCK)
            header = _ARC_HEADERS[1 if is_version_block else version].fullmatch(line)
            if not header:
                self.skipped_lines += not line.isspace()
                continue
            length = int(header["length"])
            content = _read_up_to(self._stream, length)
            offset += len(content)
            if is_version_block:
                version = _parse_arc_version(content)
                header = _ARC_HEADERS[version].fullmatch(line) or header
            url, ip, date, content_type = (
                header[name].decode(errors="replace")
                for name in ("url", "ip", "date", "type")
            )
            payload_start = (
                http_header.end() if (http_header := _HTTP_HEADER.match(content)) else 0
            )
            parts = content[:payload_start], content[payload_start:]
            yield ArcRecord(
                start,
                url,
                ip,
                _parse_arc_date(date),
                content_type,
                *parts,
                len(content) < length,
            )

    def _read_line(self) -> bytes:
        try:
            return self._stream.readline(_MAX_HEADER_BYTES)
        except EOFError:
            return b""


def build_warc_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record as a separate gzip member so that readers can seek to it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return compress_gzip_member(header.encode() + block + b"\r\n\r\n")


def compress_gzip_member(data: bytes) -> bytes:
    """Gzip data at the fastest compression level, with deterministic output across task retries."""
    return gzip.compress(data, compresslevel=1, mtime=0)


def iter_warc_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield each record's fields (keyed by lowercase name), HTTP header (if any) and payload."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = _read_up_to(stream, length)
        if len(block) < length:
            raise ValueError(
                f"record {fields.get('warc-record-id')} ends before its length"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        payload_start = (
            http_header.end()
            if is_http and (http_header := _HTTP_HEADER.match(block))
            else 0
        )
        yield fields, block[:payload_start], block[payload_start:]


@contextmanager
def reading(path: str) -> Iterator[BinaryIO]:
    """Open a plain or multi-member gzip file as a stream of uncompressed bytes.

    Corrupt gzip data makes all subsequent records unreadable, so it raises a ValueError that
    includes the file path.
    """
    filesystem, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_file(file_path), _READ_CHUNK_BYTES
    ) as raw:
        try:
            yield gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
        except (gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} can't be decompressed: {error}") from error


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and move it to `path` on success.

    A failed task leaves at most a hidden temporary file.
    """
    filesystem, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length can't allocate beyond file size."""
    content = bytearray()
    try:
        while len(content) < length:
            if not (
                chunk := stream.read1(min(length - len(content), _READ_CHUNK_BYTES))
            ):
                break
            content += chunk
    except EOFError:
        pass
    return bytes(content)


def _parse_arc_version(block: bytes) -> int:
    version_field = block.split(maxsplit=1)[:1]
    if version_field not in ([b"1"], [b"2"]):
        raise ValueError(f"unknown ARC version: {block[:20]!r}")
    return int(version_field[0])


def _parse_arc_date(digits: str) -> datetime:
    padded = digits.ljust(14, "0")
    fields = [int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))]
    try:
        return datetime(*fields, tzinfo=timezone.utc)
    except ValueError:
        return _EPOCH
