"""Streaming ingestion of DMARC reports and attachments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from canvass.functions.times import day_of
from canvass.operators.grouping import last_per_key, union_by_name
from canvass.plans.dmarc import attachments, flat, reports
from canvass.session import cached, run_in_parallel
from canvass.streaming.base import StreamJob
from canvass.streaming.storage import BatchFolders, KeyedTable


class ReportIngest(StreamJob):
    """Load reports and their source paths into the flat table, and quarantine invalid files."""

    _SCHEMA = ", ".join(f"{name} string" for name in ["path", *flat.COLUMNS])
    _REJECTS = "path string, reason string, size_bytes bigint, body string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reports = BatchFolders(spark, f"{folder}/reports", self._SCHEMA)
        self._rejects = BatchFolders(spark, f"{folder}/rejects", self._REJECTS)

    def prepare(self, files: DataFrame) -> DataFrame:
        return flat.assess(files, ["path"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as assessed_files:
            self._reports.write(flat.accepted(assessed_files, ["path"]), batch_id)
            self._rejects.write(flat.rejected(assessed_files, ["path"]), batch_id)

    def result(self) -> DataFrame:
        return self._reports.read()

    def rejects(self) -> DataFrame:
        """Return the quarantined files with their rejection reasons."""
        return self._rejects.read()


class ArchiveConversion(StreamJob):
    """Extract ZIP attachments to `entries`, `text` and `json`, with a summary row per archive."""

    _SCHEMA = "path string, readable boolean, entries int, converted int, unpacked_bytes bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._outcomes = BatchFolders(spark, f"{folder}/archives", self._SCHEMA)

    def prepare(self, files: DataFrame) -> DataFrame:
        return attachments.filter_zip_files(files)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        output_dirs = (
            f"{self.folder}/{name}/batch={batch_id}"
            for name in ("entries", "text", "json")
        )
        with cached(attachments.convert_entries(batch)) as entries:
            attachments.save(entries, *output_dirs)
            self._outcomes.write(
                attachments.summarize_archives(batch, entries), batch_id
            )

    def result(self) -> DataFrame:
        return self._outcomes.read()


class FailureAlerts(StreamJob):
    """Alert on source IPs that sent at least `threshold` failing messages for a domain in a day.

    The latest version of each report is stored. When a newer version arrives, the old version's
    failures are subtracted from the totals and the new version's are added, so a revision can also
    clear an alert.
    """

    _KEYS = ["domain", "source_ip", "report_day"]
    _COPIES = f"""
        report_key struct<org_name string, report_id string, path string>,
        modified_at timestamp_ntz, path string, domain string, report_day date, {reports.RECORDS_SCHEMA}
    """
    _TOTALS = (
        "domain string, source_ip string, report_day date, failed_messages bigint, reports bigint, "
        "alert boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self._copies = KeyedTable(
            spark,
            f"{folder}/reports",
            self._COPIES,
            ["report_key"],
            reports.DEDUP_ORDER_COLUMNS,
        )
        aggregates = [
            F.sum("failed_messages").alias("failed_messages"),
            F.sum("reports").alias("reports"),
            (F.sum("failed_messages") >= threshold).alias("alert"),
        ]
        self._totals = KeyedTable(
            spark, f"{folder}/alerts", self._TOTALS, self._KEYS, totals=aggregates
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return reports.read_reports(files, reports.SCHEMA_WITH_RECORDS).select(
            reports.report_key().alias("report_key"),
            *reports.DEDUP_ORDER_COLUMNS,
            "domain",
            day_of("period_begin").alias("report_day"),
            reports.filter_failing_records().alias("record"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            last_per_key(batch, ["report_key"], reports.DEDUP_ORDER_COLUMNS)
        ) as incoming:
            existing = self._copies.look_up(incoming, before=batch_id)
            latest = last_per_key(
                union_by_name(existing, incoming),
                ["report_key"],
                reports.DEDUP_ORDER_COLUMNS,
            )
            signed_reports = union_by_name(
                latest.withColumn("sign", lit(1)), existing.withColumn("sign", lit(-1))
            )
            write_tasks = [
                partial(self._copies.merge, incoming, batch_id),
                partial(self._totals.merge, self._failures(signed_reports), batch_id),
            ]
            run_in_parallel(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return self._totals.read().filter("alert").drop("alert")

    def _failures(self, signed_reports: DataFrame) -> DataFrame:
        """Compute each report's delta to each total. A `sign` of -1 retracts the report."""
        return (
            reports.with_outcome(reports.explode_records(signed_reports))
            .dropna(subset=self._KEYS)
            .groupBy(*self._KEYS, "path", col("sign").alias("reports"))
            .agg(F.sum(col("messages") * col("sign")).alias("failed_messages"))
            .drop("path")
        )
