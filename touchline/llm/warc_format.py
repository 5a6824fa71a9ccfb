"""Serialize and parse WARC records (ISO 28500), with recovery from file corruption."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class Span:
    """A byte range of a file: either one record, or unparseable bytes with no ``headers``."""

    offset: int
    length: int
    headers: Mapping[str, str] | None = None
    content: bytes | None = None


def build_resource_record(
    key: str, uri: str | None, content: bytes, date: str, level: int = 3
) -> bytes:
    """Serialize an HTML resource record as one gzip member. The output is deterministic."""
    digest = hashlib.sha256(content).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _CONTROL_CHARACTERS.sub(
            lambda match: quote(match[0]), uri or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + content + _BLANK_LINE, level, mtime=0
    )


def scan_spans(
    file: BinaryIO, compressed: bool, with_content: bool = True
) -> Iterator[Span]:
    """Yield spans covering the whole file. Full records are buffered only if ``with_content``.

    In a ``compressed`` file each record is one gzip member; a member containing anything else is
    treated as corrupt. After corrupt data, the scan resumes at the next complete record. Header
    names are lowercased.
    """
    marker, read_record = (
        (_GZIP_MAGIC, _read_gzip_record)
        if compressed
        else (_VERSION, _read_uncompressed_record)
    )
    size = file.seek(0, io.SEEK_END)
    offset = 0
    last_record_end = 0
    while offset < size:
        record = read_record(file, offset, size, with_content)
        if record is None:
            offset = _find_marker(marker, file, offset + 1, size)
            continue
        if last_record_end < offset:
            yield Span(last_record_end, offset - last_record_end)
        yield record
        offset = last_record_end = offset + record.length
    if last_record_end < size:
        yield Span(last_record_end, size - last_record_end)


def compute_span_digest(file: BinaryIO, span: Span) -> bytes:
    """Return the SHA-256 digest of a span's bytes as stored in the file."""
    file.seek(span.offset)
    digest = hashlib.sha256()
    for bytes_read in range(0, span.length, _CHUNK_BYTES):
        digest.update(file.read(min(_CHUNK_BYTES, span.length - bytes_read)))
    return digest.digest()


def _read_gzip_record(
    file: BinaryIO, offset: int, size: int, with_content: bool
) -> Span | None:
    file.seek(offset)
    chunks = _decompress_member(file, size)
    content_chunks = []
    trailer = b""
    try:
        header_bytes, first_chunk = _split_header(chunks)
        if (headers := _parse_headers(header_bytes)) is None:
            return None
        remaining_bytes = int(headers["content-length"]) + len(_BLANK_LINE)
        for chunk in chain([first_chunk], chunks):
            remaining_bytes -= len(chunk)
            if remaining_bytes < 0:
                return None
            trailer = (trailer + chunk)[-len(_BLANK_LINE) :]
            if with_content:
                content_chunks.append(chunk)
    except (zlib.error, EOFError):
        return None
    if remaining_bytes or trailer != _BLANK_LINE:
        return None
    content = (
        b"".join(content_chunks).removesuffix(_BLANK_LINE) if with_content else None
    )
    return Span(offset, file.tell() - offset, headers, content)


def _decompress_member(file: BinaryIO, size: int) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned at the member's end.

    Deflate expands at most 1,032-fold, which limits a chunk to about 8 MiB.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    while not decompressor.eof:
        if file.tell() >= size:
            raise EOFError("the file ends within a gzip member")
        yield decompressor.decompress(file.read(_CHUNK_BYTES))
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _split_header(chunks: Iterator[bytes]) -> tuple[bytes, bytes]:
    """Consume chunks up to the first blank line and return the bytes before and after it."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        header_bytes, blank_line, rest = buffer.partition(_BLANK_LINE)
        if blank_line:
            return header_bytes, rest
        if len(buffer) > _MAX_HEADER_BYTES:
            break
    return b"", b""


def _read_uncompressed_record(
    file: BinaryIO, offset: int, size: int, with_content: bool
) -> Span | None:
    file.seek(offset)
    buffer = file.read(_CHUNK_BYTES)
    if _BLANK_LINE not in buffer:
        buffer += file.read(_MAX_HEADER_BYTES)
    header_bytes = buffer.partition(_BLANK_LINE)[0]
    headers = _parse_headers(header_bytes)
    if headers is None:
        return None
    content_start = offset + len(header_bytes) + len(_BLANK_LINE)
    content_length = int(headers["content-length"])
    file.seek(min(content_start + content_length, size))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    length = file.tell() - offset
    file.seek(content_start)
    return Span(
        offset, length, headers, file.read(content_length) if with_content else None
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str] | None:
    """Parse header fields. Return None unless the version line and content length are valid."""
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    return headers if header_bytes.startswith(_VERSION) and has_length else None


def _find_marker(marker: bytes, file: BinaryIO, offset: int, size: int) -> int:
    for chunk_offset in range(offset, size, _CHUNK_BYTES):
        file.seek(chunk_offset)
        if (index := file.read(_CHUNK_BYTES + len(marker)).find(marker)) >= 0:
            return chunk_offset + index
    return size
