"""Write web pages to WARC archives and read them back, recovering from corrupt records."""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.llm.arrays import SLICE_BYTES, map_slices
from canvass.llm.storage import Scratch, write_blobs
from canvass.llm.warc_records import (
    Gap,
    Record,
    build_gzip_member,
    format_sha1_digest,
    parse_digest,
    recover_records,
)
from canvass.operators.skew import detect_skewed_keys, salted_join
from canvass.sources.filesystem import qualify_path
from canvass.sources.folders import list_folder, repartition_by_size

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length: *(\d{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)
_CHECKSUM_FILE = r"(^|/)\.[^/]+\.crc\z"
_ROW_BYTES = 512
_SCHEMA = """
    path string, start bigint, end bigint, problem string, record_type string, record_id string,
    page_id bigint, url string, refers_to bigint, payload_bytes bigint, payload_digest string,
    payload binary
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 3,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to gzipped WARC files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is
    stored as a response, and the others as revisit records that refer to it. Null html becomes an
    empty payload. A null id or URL omits its header, and a null id is never a revisit target.
    Duplicate rows each produce a record of the same type. Other columns are not stored, and empty
    input produces a folder with no records.
    """
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))

    def serialize_batch(batch: pa.RecordBatch) -> list:
        members = [
            _build_gzip_member(page, date, gzip_level) for page in batch.to_pylist()
        ]
        # `write_blobs` requires a trailing zero byte. A gzip member ends with the high byte of its
        # uncompressed size, so append an empty member if that byte is nonzero.
        return [
            [
                b"".join(members)
                + (gzip.compress(b"", mtime=0) if members[-1][-1] else b"")
            ]
        ]

    with Scratch(pages.sparkSession) as scratch:
        sizes_df = payloads_df.select(
            "page_id", "digest", octet_length("payload").alias("size")
        )
        sizes_df = scratch.store(sizes_df)
        originals_df = scratch.store(
            sizes_df.where(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        joined_df = salted_join(
            payloads_df,
            originals_df,
            ["digest"],
            detect_skewed_keys(sizes_df, ["digest"]),
            "left",
        )
        write_blobs(
            map_slices(joined_df, serialize_batch, "blob binary", "payload"),
            folder,
            per_file=32,
        )


def read_warc(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    stream_threshold_bytes: int = 64 << 20,
) -> DataFrame:
    """Read a folder of WARC files into one row per valid record or corrupt byte range (gap).

    Every row has the file `path` and the byte offsets `start` and `end`. A gap adds only `problem`.
    A record adds `record_type`, `record_id`, `page_id`, `url`, `payload` (unless `payloads` is
    False), `payload_bytes` and the hex SHA-1 `payload_digest`. For a revisit, the last two describe
    the payload of the page it `refers_to`. Missing headers are returned as null.

    Intended for Spark job output: Spark's file listing skips names starting with an underscore or
    a dot as markers or uncommitted output. Spark also loads the files, except for those larger than
    `stream_threshold_bytes`, which tasks stream one gzip member or record at a time.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files_df = files_df.select(
        col("_metadata.file_path").alias("path"), "length", "content"
    )
    small_df = files_df.where(col("length") <= stream_threshold_bytes)
    large_df = files_df.where(col("length") > stream_threshold_bytes).withColumn(
        "content", lit(None)
    )
    return _parse_files(small_df.union(large_df), payloads)


def salvage_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all files under a folder, including hidden ones, into the same rows as `read_warc`.

    A crashed crawler leaves its last archives under hidden or temporary names, so only Hadoop
    checksum files are skipped. The executors list the folder and stream the files.
    """
    scheme, host, path = qualify_path(spark, folder)
    root = f"{scheme}:{host and '//'}{host}{quote(path.rstrip('/'))}/"

    def resolve_uris(batch: pa.RecordBatch) -> list:
        uris = [root + quote(name) for name in batch["path"].to_pylist()]
        return [uris, batch["size"], pa.nulls(len(batch), pa.binary())]

    listing_df = list_folder(spark, folder).where(~col("path").rlike(_CHECKSUM_FILE))
    schema = "path string, length bigint, content binary"
    return _parse_files(
        map_slices(repartition_by_size(listing_df), resolve_uris, schema, "path"),
        payloads,
    )


def _parse_files(files_df: DataFrame, payloads: bool) -> DataFrame:
    """Parse `(path, length, content)` rows into records and gaps, streaming if content is null."""
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, file, size in _open_files(batches):
            for entry in recover_records(file, size):
                rows.append(_to_row(entry, payloads) | {"path": path})
                buffered_bytes += _ROW_BYTES + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.mapInArrow(parse_partition, _SCHEMA)


def _build_gzip_member(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    url = page["url"]
    is_revisit = original_id not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_id, page["digest"])
        fields["WARC-Refers-To-Page-ID"] = original_id
    return build_gzip_member(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        level,
    )


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record id so a revisit can refer to its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO, int]]:
    for batch in batches:
        for row in range(len(batch)):
            path, size, content = (column[row].as_py() for column in batch.columns)
            if content is not None:
                yield path, io.BytesIO(content), size
                continue
            fs, fs_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
            with fs.open_input_file(fs_path) as file:
                yield path, io.BufferedReader(file, SLICE_BYTES), size


def _to_row(entry: Record | Gap, with_payload: bool) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    fields = entry.fields
    size = len(entry.payload)
    digest = hashlib.sha1(entry.payload).digest()
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(entry.http_head)
        algorithm, declared_digest = parse_digest(
            fields.get("warc-payload-digest", "")
        ) or (None, None)
        size = length_match and int(length_match[1])
        digest = declared_digest if algorithm == "sha1" else None
    return {
        "start": entry.start,
        "end": entry.end,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _page_id(fields.get("warc-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _page_id(fields.get("warc-refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest.hex() if digest else None,
        "payload": entry.payload if with_payload else None,
    }


def _page_id(text: str) -> int | None:
    is_bigint = (
        re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_bigint else None
