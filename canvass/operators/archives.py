"""Extract ZIP and gzip files into one row per entry, which Spark has no built-in for."""

import gzip
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.functions.text import decode_utf8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's size limit for a single value. The total uncompressed size of an archive is unbounded.
MAX_ENTRY_BYTES = (1 << 31) - (1 << 20)

_BATCH_BYTES = 32 << 20
_ENTRY_SCHEMA = "path string, entry_no int, entry string, content binary, status string"

# Raised by the standard library decoders on truncated, corrupt, encrypted or unsupported input.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def has_suffix(suffix: str) -> Column:
    """Check whether the lowercased `path` column ends with `suffix`."""
    return lower("path").endswith(suffix)


def extract_archives(
    archives: DataFrame,
    derived_columns: tuple[str, Callable[[str], dict]] | None = None,
    max_entry_bytes: int = MAX_ENTRY_BYTES,
) -> DataFrame:
    """Extract `(path, content)` rows as gzip if the path ends in '.gz', otherwise as ZIP.

    Returns `path`, `entry_no`, `entry`, the decompressed `content`, its UTF-8 text as `body`, and
    a `status` of 'ok', 'bad_encoding' or 'too_large' (over `max_entry_bytes`). An archive that
    cannot be fully extracted produces a single row with entry_no 0 and status 'bad_archive'.
    `derived_columns` is a DDL schema of extra columns and a function computing them from the text.
    """
    derived_ddl, derive_fn = derived_columns or ("", lambda text: {})
    output_ddl = ", ".join(filter(None, [_ENTRY_SCHEMA, derived_ddl]))
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for archive in batch.to_pylist():
                for row in _iter_entry_rows(
                    *archive.values(), max_entry_bytes, derive_fn
                ):
                    rows.append(row)
                    buffered_bytes += len(row.get("content") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    entries = archives.select("path", "content").mapInArrow(extract_batches, output_ddl)
    return entries.withColumn("body", decode_utf8("content"))


def _iter_entry_rows(
    path: str, compressed: bytes, max_bytes: int, derive_fn: Callable
) -> Iterator[dict]:
    """Validate the whole archive in a streaming pass, then yield one row per entry."""
    try:
        sizes = [_drain(stream) for _, stream in _open_entries(path, compressed)]
    except _ARCHIVE_ERRORS:
        yield {"path": path, "entry_no": 0, "status": "bad_archive"}
        return
    for entry_no, (name, stream) in enumerate(_open_entries(path, compressed), start=1):
        row = {"path": path, "entry_no": entry_no, "entry": name, "status": "too_large"}
        if sizes[entry_no - 1] <= max_bytes:
            row["content"] = stream.read()
            try:
                row |= {"status": "ok", **derive_fn(row["content"].decode())}
            except UnicodeDecodeError:
                row["status"] = "bad_encoding"
        yield row


def _drain(stream: io.BufferedIOBase) -> int:
    return sum(map(len, iter(lambda: stream.read(1 << 20), b"")))


def _open_entries(
    path: str, compressed: bytes
) -> Iterator[tuple[str | None, io.BufferedIOBase]]:
    if not compressed:
        raise EOFError("archive is empty")
    if path.lower().endswith(".gz"):
        yield None, gzip.GzipFile(fileobj=io.BytesIO(compressed))
        return
    with zipfile.ZipFile(io.BytesIO(compressed)) as archive:
        for member in archive.infolist():
            if not member.is_dir():
                yield member.filename, archive.open(member)
