"""Detect duplicate reports, coverage gaps and policy changes from report headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    max_by,
    sha2,
    struct,
)

from canvass.functions.times import day_of, hour_start, seconds_between
from canvass.operators.grouping import first_per_key
from canvass.plans.dmarc.reports import (
    DEDUP_ORDER_COLUMNS,
    deduplicate_reports,
    read_reports,
)

# Percentage of mail that a policy applies to when a report omits `pct`.
DEFAULT_POLICY_PCT = 100

_SECONDS_PER_HOUR = 3600


def find_duplicate_reports(files: DataFrame) -> DataFrame:
    """Return reports that appear in multiple files, with the path that deduplication keeps."""
    return (
        read_reports(files.withColumn("digest", sha2("body", 256)))
        .filter("org_name IS NOT NULL AND report_id IS NOT NULL")
        .groupBy("org_name", "report_id")
        .agg(
            count("*").alias("files"),
            count_distinct("digest").alias("distinct_bodies"),
            F.min("modified_at").alias("first_seen"),
            max_by("path", struct(*DEDUP_ORDER_COLUMNS)).alias("kept_path"),
        )
        .filter("files > 1")
    )


def detect_policy_changes(files: DataFrame) -> DataFrame:
    """Return the days on which a domain's most reported policy first appeared or changed.

    Receivers cache DNS and can disagree around a change, so the most frequent policy is used. The
    window operates on one row per domain and day.
    """
    policy = struct("p", coalesce("pct", lit(DEFAULT_POLICY_PCT)).alias("pct"))
    policy_counts = (
        deduplicate_reports(read_reports(files))
        .dropna(subset=["domain", "p", "period_begin"])
        .groupBy(
            "domain", day_of("period_begin").alias("report_day"), policy.alias("policy")
        )
        .agg(count("*").alias("files"))
    )
    previous_policy = lag("policy").over(
        Window.partitionBy("domain").orderBy("report_day")
    )
    return (
        first_per_key(
            policy_counts, ["domain", "report_day"], [-col("files"), "policy"]
        )
        .withColumn("previous", previous_policy)
        .filter("policy IS DISTINCT FROM previous")
        .select(
            "domain",
            "report_day",
            "policy.*",
            col("previous.p").alias("previous_p"),
            col("previous.pct").alias("previous_pct"),
        )
    )


def find_coverage_gaps(files: DataFrame) -> DataFrame:
    """Return gaps of more than an hour between reports for each provider and domain.

    Only the first report to begin in a clock hour can end such a gap, so reports are pre-aggregated
    to one row per hour before sorting.
    """
    preceding_hours = (
        Window.partitionBy("org_name", "domain")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        read_reports(files)
        .filter(
            "org_name IS NOT NULL AND domain IS NOT NULL AND period_begin <= period_end"
        )
        .groupBy("org_name", "domain", hour_start("period_begin").alias("hour"))
        .agg(
            F.min("period_begin").alias("gap_end"),
            F.max("period_end").alias("covered_until"),
        )
        .withColumn("gap_start", F.max("covered_until").over(preceding_hours))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > _SECONDS_PER_HOUR)
        .drop("hour", "covered_until")
    )
