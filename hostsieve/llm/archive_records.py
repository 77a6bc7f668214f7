"""Record parsing for ARC (versions 1 and 2), and record parsing and serialization for WARC 1.1."""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from hostsieve.errors import HostsieveError

# Record header fields for each version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        *("url", "ip", "date", "content_type", "status"),
        *("checksum", "location", "offset", "filename", "length"),
    ),
}
# Legacy crawlers left spaces in URLs and content types, so the other fields anchor the match.
_ARC_FIELD_PATTERNS = {
    "url": ".+?",
    "date": "[0-9]{8,17}",
    "content_type": ".*?",
    "status": "[0-9]+|-",
    "offset": "[0-9]+|-",
    "length": "[0-9]{1,18}",
}
_ARC_HEADER_PATTERNS = {
    version: re.compile(
        " ".join(
            f"(?P<{name}>{_ARC_FIELD_PATTERNS.get(name, '[^ ]+')})" for name in names
        )
    )
    for version, names in ARC_FIELDS.items()
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 24


class CorruptArchiveError(HostsieveError):
    """Raised when a record cannot be parsed, leaving the offset of the next record unknown."""


@dataclass(frozen=True)
class ArcRecord:
    """A single capture. `ordinal` is 0 for the version block, which describes the file itself."""

    ordinal: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed ARC stream, delimited only by their declared lengths."""
    line = _read_next_line(stream)
    if line is None:
        return
    file_header = re.fullmatch(r"filedesc:.* ([0-9]{1,18})", line)
    if not file_header:
        raise CorruptArchiveError("there is no version block")
    block = _read_exactly(stream, int(file_header[1]))
    version = re.match(rb"([12])\s", block)
    if not version:
        raise CorruptArchiveError("the version is neither 1 nor 2")
    header_pattern = _ARC_HEADER_PATTERNS[int(version[1])]
    ordinal = 0
    while line is not None:
        fields = header_pattern.fullmatch(line)
        if not fields:
            raise CorruptArchiveError(f"record {ordinal} has a malformed header line")
        if ordinal:
            block = _read_exactly(stream, int(fields["length"]))
        date = _to_iso_date(fields["date"])
        yield ArcRecord(
            ordinal, fields["url"], fields["ip"], date, fields["content_type"], block
        )
        line = _read_next_line(stream)
        ordinal = ordinal + 1


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block from an uncompressed stream."""
    while (line := _read_next_line(stream)) is not None:
        if not line.startswith("WARC/"):
            raise CorruptArchiveError("a record does not start with a WARC version")
        fields = {}
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        yield fields, _read_exactly(stream, int(fields["content-length"]))


def build_warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding its length and block digest and omitting empty fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Return the HTTP headers (with the blank line) and payload. Other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_next_line(stream: BinaryIO) -> str | None:
    for line in iter(stream.readline, b""):
        if line.strip():
            return line.rstrip(b"\r\n").decode(errors="surrogateescape")
    return None


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(f"a record lacks {remaining} of its {length} bytes")
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str:
    """Convert YYYYMMDDhhmmss, whose time part may be truncated, to an ISO 8601 UTC timestamp."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        raise CorruptArchiveError(f"{digits} is not a date") from None
