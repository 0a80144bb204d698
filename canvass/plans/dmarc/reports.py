"""Parse report files into typed rows: one per report, record or authentication check.

All `files` arguments have the columns `(path, modified_at, body)`. Malformed XML is skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    create_map,
    explode,
    flatten,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from canvass.functions.markup import parse_xml
from canvass.functions.text import null_if_empty, parse_unsigned_int
from canvass.functions.times import from_epoch_seconds
from canvass.operators.grouping import last_per_key
from canvass.session import limit_arrow_batch_size

POLICY_FIELDS = ("domain", "adkim", "aspf", "p", "sp")
VERDICT_FIELDS = ("disposition", "dkim", "spf")
AUTH_METHODS = ("dkim", "spf")

# Deduplication keeps the last copy of a report in this sort order.
DEDUP_ORDER_COLUMNS = ("modified_at", "path")

_ROW_SCHEMA = """
    row struct<
        source_ip string, count string,
        policy_evaluated struct<disposition string, dkim string, spf string>
    >"""
_AUTH_RESULTS_TYPE = "array<struct<domain string, result string>>"

# Partial read schemas. Parsing only the fields a job needs reduces data transfer.
HEADER_SCHEMA = """
    report_metadata struct<
        org_name string, email string, report_id string,
        date_range struct<begin string, end string>
    >,
    policy_published struct<
        domain string, adkim string, aspf string, p string, sp string, pct string
    >"""
RECORDS_SCHEMA = f"record array<struct<{_ROW_SCHEMA}>>"
SCHEMA_WITH_RECORDS = f"{HEADER_SCHEMA}, {RECORDS_SCHEMA}"
SCHEMA_WITH_AUTH_RESULTS = f"{HEADER_SCHEMA}, record array<struct<{_ROW_SCHEMA}, auth_results struct<dkim {_AUTH_RESULTS_TYPE}, spf {_AUTH_RESULTS_TYPE}>>>"


def read_reports(files: DataFrame, schema: str = HEADER_SCHEMA) -> DataFrame:
    """Return one row per report with file columns, typed header and any raw `record` array."""
    limit_arrow_batch_size(files.sparkSession)
    header_fields = {
        "org_name": null_if_empty("report_metadata.org_name"),
        "email": null_if_empty("report_metadata.email"),
        "report_id": null_if_empty("report_metadata.report_id"),
        "period_begin": _parse_timestamp("report_metadata.date_range.begin"),
        "period_end": _parse_timestamp("report_metadata.date_range.end"),
        **{
            name: _normalise_keyword(f"policy_published.{name}")
            for name in POLICY_FIELDS
        },
        "pct": parse_unsigned_int(col("policy_published.pct"), 9).cast("int"),
    }
    return (
        files.withColumn("report", parse_xml("body", schema))
        .filter("report IS NOT NULL")
        .select(*files.drop("body").columns, "report.*")
        .withColumns(header_fields)
        .drop("report_metadata", "policy_published")
    )


def report_key() -> Column:
    """Return the deduplication key: `org_name` and `report_id`, plus `path` if either is null."""
    is_missing_id = isnull("org_name") | isnull("report_id")
    return struct(
        "org_name", "report_id", when(is_missing_id, col("path")).alias("path")
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the latest copy of each report to avoid double counting."""
    keyed = reports.withColumn("report_key", report_key())
    return last_per_key(keyed, ["report_key"], DEDUP_ORDER_COLUMNS).drop("report_key")


def explode_records(reports: DataFrame) -> DataFrame:
    """Explode reports into one typed row per record, with the report columns first."""
    record_fields = {
        "record_no": col("record_no") + 1,
        "source_ip": _normalise_keyword("row.source_ip"),
        "message_count": parse_unsigned_int(col("row.count"), 9),
        **{
            name: _normalise_keyword(f"row.policy_evaluated.{name}")
            for name in VERDICT_FIELDS
        },
    }
    header_cols = reports.drop("record").columns
    return (
        reports.select(*header_cols, posexplode("record").alias("record_no", "record"))
        .select(*header_cols, "record_no", "record.*")
        .withColumns(record_fields)
        .drop("row")
    )


def read_all_records(files: DataFrame) -> DataFrame:
    """Return the records from all files, including duplicate reports."""
    records = explode_records(
        read_reports(files.select("path", "body"), SCHEMA_WITH_RECORDS)
    )
    return records.select(
        "path", "record_no", *records.drop("path", "record_no").columns
    )


def with_outcome(records: DataFrame) -> DataFrame:
    """Add `messages` (0 if the count is unparseable) and `failed` (neither DKIM nor SPF passed)."""
    failed = _is_auth_failure(struct(*AUTH_METHODS))
    return records.withColumns(
        {"messages": zeroifnull("message_count"), "failed": failed}
    )


def filter_failing_records() -> Column:
    """Filter the raw `record` array to records where neither DKIM nor SPF passed."""
    return F.filter(
        "record", lambda record: _is_auth_failure(record["row"]["policy_evaluated"])
    )


def read_deduplicated_records(
    files: DataFrame, schema: str = SCHEMA_WITH_RECORDS
) -> DataFrame:
    """Return records from each report's latest copy, with outcome columns for aggregation."""
    reports = read_reports(files, schema).select(
        *DEDUP_ORDER_COLUMNS,
        "org_name",
        "report_id",
        "period_begin",
        "domain",
        "record",
    )
    return with_outcome(explode_records(deduplicate_reports(reports)))


def extract_auth_results(files: DataFrame) -> DataFrame:
    """Return one row per DKIM or SPF check, numbered within its record and method."""
    checks_by_method = create_map(
        *(
            part
            for method in AUTH_METHODS
            for part in (lit(method), f"auth_results.{method}")
        )
    )
    return (
        explode_records(read_reports(files, SCHEMA_WITH_AUTH_RESULTS))
        .select(
            "path", "record_no", explode(checks_by_method).alias("method", "checks")
        )
        .select(
            "path", "record_no", "method", posexplode("checks").alias("index", "check")
        )
        .select(
            "path",
            "record_no",
            "method",
            (col("index") + 1).alias("check_no"),
            _normalise_keyword("check.domain").alias("auth_domain"),
            _normalise_keyword("check.result").alias("result"),
        )
    )


def unaligned_passing_domains() -> Column:
    """Return a record's distinct domains that passed DKIM or SPF, excluding the policy domain."""
    checks = flatten(
        array_compact(array(*(f"auth_results.{name}" for name in AUTH_METHODS)))
    )
    passed = F.filter(checks, lambda check: lower(check["result"]) == "pass")
    domains = array_compact(transform(passed, lambda check: lower(check["domain"])))
    return array_except(domains, array("domain", lit("")))


def _is_auth_failure(verdicts: Column) -> Column:
    dkim, spf = (lower(verdicts[method]).eqNullSafe("pass") for method in AUTH_METHODS)
    return ~(dkim | spf)


def _normalise_keyword(field: str) -> Column:
    return null_if_empty(lower(field))


def _parse_timestamp(field: str) -> Column:
    return from_epoch_seconds(parse_unsigned_int(col(field), 10))
