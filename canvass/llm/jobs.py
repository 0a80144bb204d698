"""Corpus jobs. Each reads `<table>.parquet` files from a folder and returns a report DataFrame."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    format_string,
    isnull,
    raise_error,
    sha2,
    size,
    transform,
)

from canvass.defaults import AS_OF
from canvass.llm.bpe import encode_documents
from canvass.llm.decontamination import find_leaks
from canvass.llm.exact_dedup import find_exact_duplicates
from canvass.llm.jaccard import find_near_duplicates
from canvass.llm.licenses import find_licenses
from canvass.llm.line_dedup import drop_repeated_lines
from canvass.llm.secrets import RULES, find_secrets
from canvass.llm.settings import (
    BYTE_TOKENIZER,
    TOXICITY_THRESHOLD,
    WORD_TOKENIZER,
    held_out,
    tokenizer_path,
)
from canvass.llm.storage import store
from canvass.llm.token_files import read_token_files, write_token_files
from canvass.llm.toxicity import fit_toxicity, score_toxicity
from canvass.llm.warc import read_warc, salvage_warc, write_warc
from canvass.sources.files import get_export_path
from canvass.sources.tables import ParquetFolder


def repeated_lines(spark: SparkSession, source: str, min_length: int = 10) -> DataFrame:
    """Drop lines seen in an earlier document; report line counts and the remaining text's hash."""
    cleaned = drop_repeated_lines(_read_documents(spark, source), min_length)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def archive_pages(
    spark: SparkSession,
    source: str,
    export_dir: str | None = None,
    captured_at: datetime = AS_OF,
) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, and read back the metadata."""
    output_dir = get_export_path(spark, export_dir, "warc")
    write_warc(ParquetFolder(spark, source).read("pages"), output_dir, captured_at)
    error_message = format_string(
        "%s is damaged at byte %d: %s", "path", "start", "problem"
    )
    return (
        read_warc(spark, output_dir, payloads=False)
        .filter(isnull("problem") | isnull(raise_error(error_message)))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def salvage_archives(
    spark: SparkSession, source: str, export_dir: str | None = None
) -> DataFrame:
    """Save all valid records from a folder of WARC files and return the quarantined byte ranges."""
    records = store(
        salvage_warc(spark, source), get_export_path(spark, export_dir, "salvaged")
    )
    return records.filter("problem IS NOT NULL").select(
        "path", "start", "end", "problem"
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document by its nearest labelled neighbours, holding out a third of the labels."""
    docs = _read_documents(spark, source)
    labels = ParquetFolder(spark, source).read("labels")
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "terms",
        "evidence",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses declared in each document, with the matching sentences as evidence."""
    return find_licenses(_read_documents(spark, source))


def benchmark_leaks(
    spark: SparkSession, source: str, max_edit_rate: float = 0.2
) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    benchmark = ParquetFolder(spark, source).read("benchmark")
    return find_leaks(
        _read_documents(spark, source), benchmark, max_edit_rate=max_edit_rate
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        "leaks",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer_file = tokenizer_file or tokenizer_path(BYTE_TOKENIZER)
    return encode_documents(
        _read_documents(spark, source), tokenizer_file, verify=True
    ).drop("ids")


def exact_duplicates(
    spark: SparkSession, source: str, export_dir: str | None = None
) -> DataFrame:
    """Index documents by text and map each one to the copy retained by deduplication."""
    index_dir = get_export_path(spark, export_dir, "hash-index")
    return find_exact_duplicates(_read_documents(spark, source), folder=index_dir)


def token_export(
    spark: SparkSession,
    source: str,
    export_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as one stream of packed token ids and report each document's offset."""
    output_dir = get_export_path(spark, export_dir, "tokens")
    tokenizer_file = tokenizer_file or tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        _read_documents(spark, source), output_dir, tokenizer_file, end_id
    )
    return read_token_files(spark, output_dir, as_uint32=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count plaintext secrets per document and list the spans of plaintext and encoded secrets."""
    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["encodings"]) == 0
    )
    return (
        find_secrets(_read_documents(spark, source))
        .withColumn("plain", plaintext_findings)
        .select(
            "doc_id",
            *(_count_findings(kind).alias(f"n_{kind}") for kind in RULES),
            sha2(_format_spans("plain"), 256).alias("base_sha256"),
            _format_spans("findings").alias("spans"),
        )
    )


def near_duplicates(
    spark: SparkSession, source: str, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles."""
    return find_near_duplicates(
        _read_documents(spark, source), width=width, min_percent=min_percent
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return ParquetFolder(spark, source).read("documents")


def _count_findings(kind: str) -> Column:
    return size(F.filter("plain", lambda finding: finding["kind"] == kind)).cast(
        "bigint"
    )


def _format_spans(findings_col: str) -> Column:
    spans = transform(
        findings_col, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(array_distinct(spans), ",")
