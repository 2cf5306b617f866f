"""Streaming reader and writer for WARC 1.1. At most one chunk of a record is held in memory at a time."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

MAX_HEAD_BYTES = 1 << 20

_RECORD_END = b"\r\n\r\n"
_COMPRESSION_LEVEL = 2


class Chunk(NamedTuple):
    """A slice of a record's payload. Only chunk 0 carries ``headers`` and ``http_head``, which precede the payload.

    ``headers`` holds the WARC header lines, excluding record ID and length. ``payload_bytes`` is the full payload size.
    """

    record_id: str
    chunk_no: int
    headers: str | None
    http_head: bytes | None
    payload_bytes: int
    data: bytes | None


def write_records(chunks: Iterable[Chunk], stream: BinaryIO) -> int:
    """Write consecutive chunks as WARC records, one gzip member per record, and return the record count."""
    chunks, record_count = iter(chunks), 0
    for first in chunks:
        if first.chunk_no != 0:
            raise ValueError(f"record {first.record_id} does not start with chunk 0")
        length = len(first.http_head) + first.payload_bytes
        head = f"WARC/1.1\r\nWARC-Record-ID: {first.record_id}\r\n{first.headers}\r\nContent-Length: {length}\r\n\r\n"
        with gzip.GzipFile("", "wb", _COMPRESSION_LEVEL, stream, mtime=0) as member:
            member.write(head.encode() + first.http_head + first.data)
            chunk, remaining_bytes = first, first.payload_bytes - len(first.data)
            while remaining_bytes:
                expected, chunk = (first.record_id, chunk.chunk_no + 1), next(
                    chunks, None
                )
                if (
                    remaining_bytes < 0
                    or chunk is None
                    or (chunk.record_id, chunk.chunk_no) != expected
                ):
                    raise ValueError(
                        f"the chunks of record {first.record_id} are not whole and in order"
                    )
                remaining_bytes -= member.write(chunk.data)
            member.write(_RECORD_END)
        record_count += 1
    return record_count


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of an uncompressed stream, with the size and SHA-256 of the record's payload read so far.

    A record with no payload yields one empty chunk. Raises ``ValueError`` on reaching corrupt or truncated data.
    """
    while version := stream.readline(MAX_HEAD_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        lines = re.split(
            r"\r?\n",
            _read_head(stream, MAX_HEAD_BYTES).decode(errors="replace").rstrip("\r\n"),
        )
        names = [line.partition(":")[0].strip().lower() for line in lines]
        fields = {
            name: line.partition(":")[2].strip() for name, line in zip(names, lines)
        }
        if (
            "warc-record-id" not in fields
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError("a record has no id or no length")
        record_id = fields["warc-record-id"]
        length = int(fields["content-length"])
        headers = "\r\n".join(
            line
            for name, line in zip(names, lines)
            if name not in ("warc-record-id", "content-length")
        )
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = _read_head(stream, min(length, MAX_HEAD_BYTES)) if is_http else b""

        payload_bytes = length - len(http_head)
        bytes_read = 0
        digest = hashlib.sha256()
        for chunk_no in itertools.count():
            data = stream.read(min(chunk_bytes, payload_bytes - bytes_read))
            if len(data) < min(chunk_bytes, payload_bytes - bytes_read):
                raise ValueError(f"record {record_id} is cut off")
            bytes_read += len(data)
            digest.update(data)
            yield Chunk(
                record_id, chunk_no, headers, http_head, payload_bytes, data
            ), bytes_read, digest.hexdigest()
            headers = http_head = None
            if bytes_read == payload_bytes:
                break


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)
