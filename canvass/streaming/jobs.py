"""Streaming jobs that read each table's new Parquet files from `<table>/` in a landing directory.

Each job stores its output and checkpoint in `state_dir` and resumes from there on restart.
It processes the available data and returns, unless `every` sets a trigger interval to keep running.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import AS_OF, INACTIVE_MONTHS
from canvass.functions.times import start_of_day, shift_months
from canvass.sources.crm import Crm
from canvass.sources.folders import Inbox, decode_documents
from canvass.sources.tables import stream_table
from canvass.streaming.dmarc import ArchiveConversion, FailureAlerts, ReportIngest
from canvass.streaming.mailings import HourlyOpens, MailingRevenue, OpenToAction
from canvass.streaming.supporters import LastActivity, Replica

FILES_PER_BATCH = 10_000


def stream_dmarc_ingest(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    raw_files: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Load incoming reports into the flat table exactly once, from table rows or raw files."""
    inbox = (
        _create_inbox(spark, landing_dir, state_dir, files_per_batch)
        if raw_files
        else None
    )
    files = _stream_report_files(spark, landing_dir, inbox, files_per_batch)
    return ReportIngest(spark, state_dir).run(files, every=every, inbox=inbox)


def stream_dmarc_failure_alerts(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    threshold: int = 100,
    raw_files: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Alert when a source IP's daily unauthenticated messages for a domain reach `threshold`."""
    inbox = (
        _create_inbox(spark, landing_dir, state_dir, files_per_batch)
        if raw_files
        else None
    )
    files = _stream_report_files(spark, landing_dir, inbox, files_per_batch)
    return FailureAlerts(spark, state_dir, threshold).run(
        files, every=every, inbox=inbox
    )


def stream_archive_to_json(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    raw_files: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Unzip and convert incoming attachments exactly once, from table rows or raw files."""
    inbox = (
        _create_inbox(spark, landing_dir, state_dir, files_per_batch)
        if raw_files
        else None
    )
    if inbox:
        files = inbox.stream()
    else:
        files = stream_table(spark, landing_dir, "dmarc_archives", files_per_batch)
    return ArchiveConversion(spark, state_dir).run(files, every=every, inbox=inbox)


def stream_user_upsert(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the user replica, keeping the latest version of each user."""
    feed = stream_table(spark, landing_dir, "user_feed", files_per_batch)
    versions = feed.drop("kind", "received_at")
    replica = Replica(spark, state_dir, versions.schema, "id", ["updated_at", "seq"])
    return replica.run(versions, every=every).drop("seq")


def stream_last_activity(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    as_of: datetime = AS_OF,
    months: int = INACTIVE_MONTHS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track each user's last activity so the inactive segment can be built without a full scan."""
    streams = [
        stream_table(spark, landing_dir, table, files_per_batch)
        for table in ("core_action", "core_open", "core_order")
    ]
    cutoff = shift_months(start_of_day(as_of), -months)
    return LastActivity(spark, state_dir, cutoff).run(*streams, every=every)


def stream_hourly_opens(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally count deduplicated opens per mailing and hour."""
    opens = stream_table(spark, landing_dir, "core_open", files_per_batch)
    return HourlyOpens(spark, state_dir).run(opens, every=every)


def stream_open_to_action(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Join opens to the actions that follow within an hour, regardless of arrival order."""
    opens = stream_table(spark, landing_dir, "core_open", files_per_batch)
    actions = stream_table(spark, landing_dir, "core_action", files_per_batch)
    return OpenToAction(spark, state_dir).run(opens, actions, every=every)


def stream_mailing_revenue(
    spark: SparkSession,
    landing_dir: str,
    *,
    state_dir: str,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Add new transactions to each mailing's daily revenue. Their orders must be synced first."""
    transactions = stream_table(spark, landing_dir, "core_transaction", files_per_batch)
    crm = Crm.at(spark, source)
    return MailingRevenue(spark, state_dir).run(transactions, crm.orders, crm.actions)


def _create_inbox(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int
) -> Inbox:
    return Inbox(spark, landing_dir, f"{state_dir}/arrivals", files_per_batch)


def _stream_report_files(
    spark: SparkSession, landing_dir: str, inbox: Inbox | None, files_per_batch: int
) -> DataFrame:
    if inbox:
        return decode_documents(inbox.stream())
    return stream_table(spark, landing_dir, "dmarc_files", files_per_batch)
