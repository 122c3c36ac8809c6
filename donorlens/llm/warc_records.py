"""Streaming reader and writer for individual WARC 1.1 (ISO 28500) records."""

import base64
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_HEADER_BYTES = 32 << 20
_WRITE_CHUNK_BYTES = 1 << 20
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31


def labelled_sha1(digest: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def write_record(
    archive: BinaryIO,
    fields: Mapping[str, str],
    http_header: bytes,
    payload: memoryview,
) -> None:
    """Append a record as a separate gzip member, with ``http_header`` and ``payload`` as its content block."""
    lines = [
        f"{name}: {value}"
        for name, value in {
            **fields,
            "Content-Length": len(http_header) + len(payload),
        }.items()
    ]
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
    archive.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_header
        )
    )
    for start in range(0, len(payload), _WRITE_CHUNK_BYTES):
        archive.write(compressor.compress(payload[start : start + _WRITE_CHUNK_BYTES]))
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, or ``limit`` bytes, whichever comes first."""
    header = bytearray()
    while len(header) < limit:
        line = archive.readline(min(limit, _MAX_HEADER_BYTES) - len(header))
        if not line:
            raise ValueError(
                f"a header is cut off or longer than {_MAX_HEADER_BYTES} bytes"
            )
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_payload(
    archive: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    for start in range(0, max(length, 1), chunk_bytes):
        expected_bytes = min(chunk_bytes, length - start)
        chunk = archive.read(expected_bytes)
        if len(chunk) < expected_bytes:
            raise ValueError("a record is cut off")
        yield chunk, start + expected_bytes == length


def read_records(
    archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], bytes, Iterator[tuple[bytes, bool]]]]:
    """Yield each record's WARC fields (keyed by lowercase name), HTTP header (if any) and payload iterator.

    The payload iterator yields at least one ``(chunk, is_last)`` pair and must be consumed before advancing to
    the next record. Raises ``ValueError`` if the archive is corrupt.
    """
    while version := archive.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        header = (
            _read_header(archive, _MAX_HEADER_BYTES + 1)
            .decode(errors="replace")
            .replace("\r\n", "\n")
        )
        unfolded = header.replace("\n ", " ").replace("\n\t", " ").split("\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in unfolded if line)
        }
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record does not state its length")
        length = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_header = _read_header(archive, length) if is_http else b""
        yield fields, http_header, _read_payload(
            archive, length - len(http_header), chunk_bytes
        )
