"""DMARC jobs. The first four read a directory of raw files; the rest read tables at `source`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import AS_OF
from canvass.operators.archives import has_suffix, extract_archives
from canvass.operators.skew import ensure_min_partitions
from canvass.plans.dmarc import (
    attachments,
    compliance,
    documents,
    flat,
    reporting,
    reports,
)
from canvass.session import materialize
from canvass.sources.addresses import DEFAULT_LOGIN, Login, open_database
from canvass.sources.crm import Crm
from canvass.sources.database import DEFAULT_CONNECTIONS
from canvass.sources.files import get_export_path
from canvass.sources.folders import decode_documents, read_folder
from canvass.sources.warehouse import Warehouse


def dmarc_ingest(
    spark: SparkSession,
    report_dir: str,
    *,
    schema: str | None = None,
    table: str = "dmarc_reports",
) -> DataFrame:
    """Append a directory of reports to the flat report table, quarantining malformed files."""
    files = decode_documents(read_folder(spark, report_dir))
    return flat.load(files, Warehouse(spark, schema), table)


def dmarc_ingest_to_database(
    spark: SparkSession,
    report_dir: str,
    *,
    url: str,
    login: Login = DEFAULT_LOGIN,
    table: str = "dmarc_reports",
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Append a directory of reports to the flat report table in an external database."""
    database = open_database(spark, url, login, connections=connections)
    return flat.load(decode_documents(read_folder(spark, report_dir)), database, table)


def report_folder_scan(spark: SparkSession, report_dir: str) -> DataFrame:
    """Recursively list report files with their size, line feed count and digest."""
    return documents.compute_file_stats(read_folder(spark, report_dir))


def archive_to_json(
    spark: SparkSession, inbox_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Unzip a directory of attachments and save the entries as raw bytes, text and JSON."""
    entries = materialize(
        attachments.convert_entries(read_folder(spark, inbox_dir, attachments.ZIP_GLOB))
    )
    output_dir = get_export_path(spark, export_dir, "unpacked")
    attachments.save(
        entries, f"{output_dir}/entries", f"{output_dir}/text", f"{output_dir}/json"
    )
    return entries.drop("content")


def attachments_to_dmarc_table(
    spark: SparkSession,
    source: str,
    *,
    schema: str | None = None,
    table: str = "dmarc_attachment_reports",
) -> DataFrame:
    """Load zipped attachments as flat report rows, keeping the archive path and entry name."""
    entries = extract_archives(
        attachments.filter_zip_files(_attachments(spark, source))
    )
    return flat.load(
        entries, Warehouse(spark, schema), table, ["path", "entry"], keep_labels=True
    )


def unpack_attachments(
    spark: SparkSession, source: str, *, schema: str | None = None
) -> DataFrame:
    """Rebuild the table of text documents extracted from all ZIP and gzip attachments."""
    archives = _attachments(spark, source).filter(
        has_suffix(".zip") | has_suffix(".gz")
    )
    entries = extract_archives(archives).select(
        "path", "entry_no", "entry", "status", "body"
    )
    return Warehouse(spark, schema).save("dmarc_documents", entries)


def dmarc_rejected_files(
    spark: SparkSession, source: str, *, schema: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table and list each rejected file with its rejection reason."""
    rejects = flat.rejected_files(_files(spark, source))
    return Warehouse(spark, schema).save("dmarc_quarantine", rejects).drop("body")


def dmarc_tag_scan(spark: SparkSession, source: str) -> DataFrame:
    """Extract report fields from every file with a line scan that tolerates malformed XML."""
    return flat.scan_tags(_files(spark, source))


def dmarc_records(
    spark: SparkSession, source: str, *, schema: str | None = None
) -> DataFrame:
    """Rebuild the typed table of all report records."""
    records = reports.read_all_records(_files(spark, source))
    return Warehouse(spark, schema).save("dmarc_records", records)


def dmarc_auth_results(spark: SparkSession, source: str) -> DataFrame:
    """List every DKIM and SPF check in the reports, with its domain and result."""
    return reports.extract_auth_results(_files(spark, source))


def xml_json_roundtrip(
    spark: SparkSession, source: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export all reports as JSON Lines, and summarise each from the stored JSON."""
    output_dir = get_export_path(spark, export_dir, "reports_json")
    documents.export_json(_files(spark, source), output_dir)
    return documents.summarise_json(spark, output_dir)


def xml_element_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the XML elements in the reports to identify fields that are not ingested."""
    return documents.profile_element_paths(_files(spark, source))


def dmarc_resent_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate reports and the copy to keep."""
    return reporting.find_duplicate_reports(_files(spark, source))


def dmarc_policy_changes(spark: SparkSession, source: str) -> DataFrame:
    """Detect changes to each domain's published policy by majority vote across reports."""
    return reporting.detect_policy_changes(_files(spark, source))


def dmarc_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in report coverage for each provider and domain."""
    return reporting.find_coverage_gaps(_files(spark, source))


def dmarc_daily_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Compute pass rates and disposition counts by domain and day."""
    return compliance.compute_daily_compliance(
        reports.read_deduplicated_records(_files(spark, source))
    )


def dmarc_top_failing_sources(
    spark: SparkSession, source: str, *, top: int = 20
) -> DataFrame:
    """Rank each domain's source IPs by the number of messages that failed DMARC."""
    return compliance.get_top_failing_sources(
        reports.read_deduplicated_records(_files(spark, source)), top
    )


def dmarc_unaligned_senders(spark: SparkSession, source: str) -> DataFrame:
    """Find senders that authenticate under an unaligned domain and that enforcement would block."""
    records = reports.read_deduplicated_records(
        _files(spark, source), reports.SCHEMA_WITH_AUTH_RESULTS
    )
    return compliance.find_unaligned_senders(records)


def dmarc_enforcement_readiness(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Estimate the recent legitimate and spoofed mail a 'reject' policy would block per domain."""
    records = reports.read_deduplicated_records(
        _files(spark, source), reports.SCHEMA_WITH_AUTH_RESULTS
    )
    return compliance.assess_enforcement_readiness(
        records, as_of - timedelta(days=days), as_of
    )


def dmarc_volume_vs_mailings(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily reported volume with CRM mailings to detect unexpected traffic."""
    records = reports.read_deduplicated_records(_files(spark, source))
    return compliance.compare_volume_to_mailings(
        records, Crm.at(spark, source).mailings
    )


def _files(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(Crm.at(spark, source).report_files, "path")


def _attachments(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(Crm.at(spark, source).attachments, "path")
