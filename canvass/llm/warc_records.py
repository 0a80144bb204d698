"""Serialization, validation and corruption recovery for individual WARC records."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Maximum size of a single Spark value.
MAX_RECORD_BYTES = (1 << 31) - 1024

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_REQUIRED_FIELDS = "warc-type", "warc-record-id", "warc-date", "content-length"
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 64 << 20


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def build_gzip_member(fields: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member so that readers can resume after corruption."""
    integrity_fields = {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | integrity_fields).items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(_BLANK_LINE.join([header, block, b""]), level, wbits=31)


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of the data in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest_header: str) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, bytes), or None if the algorithm is unknown."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""


def recover_records(
    file: BinaryIO, size: int, members: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records in a seekable file, plain or gzipped, and the gaps between them.

    After a validation failure, reading resumes at the next gzip magic number or WARC version line
    that passes all checks. Records and gaps together cover the whole file.
    """
    offset, gap = 0, None
    while offset < size:
        try:
            if members and _read_at(file, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_member(file, offset)
            else:
                entries = [_read_record(file, offset, size)]
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_record_start(file, offset + 1, size)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from (
            entry for entry in entries if not isinstance(entry, Gap) or entry.problem
        )
        offset, gap = entries[0].end, None
    if gap:
        yield gap


def _read_member(file: BinaryIO, start: int) -> list[Record | Gap]:
    """Read the records and gaps in a gzip member, assigning each the member's byte range.

    An empty member is not an error; it returns a single gap with an empty `problem`.
    """
    decompressor = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    file.seek(start)
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise _CorruptRecordError("truncated_member")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("bad_member") from None
        if content.tell() > MAX_RECORD_BYTES:
            raise _CorruptRecordError("too_large")
    end = file.tell() - len(decompressor.unused_data)
    entries = list(recover_records(content, content.tell(), members=False)) or [
        Gap(0, 0, "")
    ]
    return [entry._replace(start=start, end=end) for entry in entries]


def _read_record(file: BinaryIO, start: int, size: int) -> Record:
    fields, block_start = _read_header(file, start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_header")
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated_record")
    if _read_at(file, block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("too_large")
    http_head = b""
    payload = _read_at(file, block_start, length)
    _check_digest(payload, fields.get("warc-block-digest", ""))
    if fields.get("content-type", "").startswith("application/http"):
        http_head, payload = [*re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b""][:2]
    needs_payload_check = (
        "warc-block-digest" not in fields and "warc-truncated" not in fields
    )
    if needs_payload_check and fields["warc-type"] == "response":
        _check_digest(payload, fields.get("warc-payload-digest", ""))
    return Record(start, end, fields, http_head, payload)


def _read_header(file: BinaryIO, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at `start` and return its fields and the offset of the content block."""
    header = _read_at(file, start, _READ_BYTES)
    if not _VERSION_LINE.match(header):
        raise _CorruptRecordError("no_version_line")
    while (
        _BLANK_LINE not in header
        and b"\nWARC/" not in header
        and len(header) < _MAX_HEADER_BYTES
    ):
        if not (chunk := file.read(len(header))):
            raise _CorruptRecordError("truncated_record")
        header += chunk
    header, terminator, _ = header.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_HEADER_FIELD.fullmatch(line) for line in unfolded.split("\r\n")[1:]]
    names = [match and match[1].lower() for match in matches]
    # A truncated header runs into the next header, which shows up as a duplicate field.
    if (
        not terminator
        or None in names
        or any(names.count(name) != 1 for name in _REQUIRED_FIELDS)
    ):
        raise _CorruptRecordError("bad_header")
    fields = {name: match[2].strip(" \t") for name, match in zip(names, matches)}
    return fields, start + len(header) + len(_BLANK_LINE)


def _check_digest(data: bytes, digest_header: str) -> None:
    expected = parse_digest(digest_header)
    if expected and hashlib.new(expected[0], data).digest() != expected[1]:
        raise _CorruptRecordError("bad_digest")


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    overlap = len("WARC/0.18\r\n")
    for start in range(offset, size, _READ_BYTES):
        if match := _RECORD_START.search(_read_at(file, start, _READ_BYTES + overlap)):
            return start + match.start()
    return size


def _read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)
