"""Extract zipped report attachments and store them as raw XML, text and JSON."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, octet_length, sha2, when

from canvass.functions.markup import JSON_FIELDS, json_of
from canvass.functions.numbers import total
from canvass.functions.text import decode_utf8
from canvass.operators.archives import has_suffix, extract_archives
from canvass.operators.grouping import union_by_name
from canvass.session import run_in_parallel
from canvass.sources.files import write_json_lines

ZIP_GLOB = "*.[zZ][iI][pP]"

_ENTRY_ID_COLUMNS = ("path", "entry_no", "entry")


def filter_zip_files(attachments: DataFrame) -> DataFrame:
    """Return attachments with a .zip extension."""
    return attachments.filter(has_suffix(".zip"))


def convert_entries(archives: DataFrame) -> DataFrame:
    """Return one row per entry with its `status`, size, digest, JSON (for XML) and `content`."""
    status = (
        when(col("status") != "ok", col("status"))
        .when(isnull("json_text"), "bad_xml")
        .otherwise("converted")
    )
    return extract_archives(archives, (JSON_FIELDS, json_of)).select(
        *_ENTRY_ID_COLUMNS,
        status.alias("status"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        "root_name",
        "json_text",
        "content",
    )


def save(entries: DataFrame, entries_dir: str, text_dir: str, json_dir: str) -> None:
    """Write the raw bytes, text and JSON of converted entries to separate directories.

    Entries are stored as rows in a few large files to avoid the small files problem.
    """
    raw_entries = entries.filter("content IS NOT NULL").select(
        *_ENTRY_ID_COLUMNS, "content"
    )
    text = entries.select(
        *_ENTRY_ID_COLUMNS, decode_utf8("content").alias("text")
    ).filter("text IS NOT NULL")
    documents = entries.filter("status = 'converted'").select(
        *_ENTRY_ID_COLUMNS, "json_text"
    )
    writes = [
        partial(raw_entries.write.parquet, entries_dir, "overwrite"),
        partial(text.write.parquet, text_dir, "overwrite"),
        partial(write_json_lines, documents, "json_text", json_dir),
    ]
    run_in_parallel(entries.sparkSession, writes)


def summarize_archives(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize extraction results per archive, including empty archives."""
    return (
        union_by_name(
            archives.select("path"), entries.select("path", "status", "size_bytes")
        )
        .groupBy("path")
        .agg(
            expr("count_if(status = 'bad_archive') = 0 AS readable"),
            count("size_bytes").cast("int").alias("entries"),
            expr("int(count_if(status = 'converted')) AS converted"),
            total("size_bytes").alias("unpacked_bytes"),
        )
    )
