"""DMARC compliance metrics: authentication pass rates and sources of failing mail.

All `records` arguments expect the output of `reports.read_deduplicated_records`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from canvass.functions.numbers import safe_divide, total
from canvass.functions.times import day_of, in_time_range
from canvass.operators.grouping import top_n_per_key
from canvass.plans.dmarc.reports import unaligned_passing_domains


def sum_messages_where(condition: str) -> Column:
    """Sum `messages` over the records that match a SQL condition."""
    return total(when(expr(condition), col("messages")))


def compute_daily_compliance(records: DataFrame) -> DataFrame:
    """Aggregate authentication results and dispositions by domain and day."""
    return (
        records.filter("domain IS NOT NULL AND period_begin IS NOT NULL")
        .groupBy("domain", day_of("period_begin").alias("report_day"))
        .agg(
            total("messages").alias("messages"),
            sum_messages_where("dkim = 'pass'").alias("dkim_passed"),
            sum_messages_where("spf = 'pass'").alias("spf_passed"),
            sum_messages_where("NOT failed").alias("passed"),
            sum_messages_where("disposition = 'quarantine'").alias("quarantined"),
            sum_messages_where("disposition = 'reject'").alias("rejected"),
        )
        .withColumn("pass_rate", safe_divide("passed", "messages"))
    )


def get_top_failing_sources(records: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` source IPs per domain by failed message count."""
    sources = (
        records.filter("failed AND domain IS NOT NULL AND source_ip IS NOT NULL")
        .groupBy("domain", "source_ip")
        .agg(
            total("messages").alias("failed_messages"),
            count_distinct("org_name").alias("reporters"),
            F.min("period_begin").alias("first_seen"),
            F.max("period_begin").alias("last_seen"),
        )
    )
    ranked = top_n_per_key(
        sources, ["domain"], [desc("failed_messages"), "source_ip"], top_n
    )
    return ranked.select("domain", "place", *sources.drop("domain").columns)


def find_unaligned_senders(records: DataFrame) -> DataFrame:
    """Aggregate failing mail by domain and unaligned passing domain. Requires `auth_results`."""
    return (
        records.filter("failed AND domain IS NOT NULL")
        .withColumn("auth_domain", explode(unaligned_passing_domains()))
        .groupBy("domain", "auth_domain")
        .agg(
            count("*").alias("records"),
            total("messages").alias("messages"),
            count_distinct("source_ip").alias("source_ips"),
        )
    )


def assess_enforcement_readiness(
    records: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Estimate how much mail a 'reject' policy would have blocked per domain in a time range.

    Failing mail that authenticates under another domain is probably legitimate mail sent through a
    third-party service, and counts as `at_risk`. `loss_rate` is `at_risk / (at_risk + passed)`.
    """
    at_risk = col("at_risk")
    return (
        records.filter(
            isnotnull("domain") & in_time_range("period_begin", since, until)
        )
        .withColumn(
            "vouched", coalesce(size(unaligned_passing_domains()) > 0, lit(False))
        )
        .groupBy("domain")
        .agg(
            sum_messages_where("NOT failed").alias("passed"),
            sum_messages_where("failed AND vouched").alias("at_risk"),
            sum_messages_where("failed AND NOT vouched").alias("unauthenticated"),
        )
        .withColumn("loss_rate", safe_divide(at_risk, at_risk + col("passed")))
    )


def compare_volume_to_mailings(records: DataFrame, mailings: DataFrame) -> DataFrame:
    """Compare daily reported message volume with the mailings created on the same day."""
    reported = (
        records.filter("period_begin IS NOT NULL")
        .groupBy(day_of("period_begin").alias("report_day"))
        .agg(
            total("messages").alias("messages"),
            sum_messages_where("failed").alias("failed_messages"),
        )
    )
    sent = mailings.groupBy(day_of("created_at").alias("report_day")).agg(
        count("*").alias("mailings"), F.sum("expected_send_count").alias("emails_sent")
    )
    return (
        reported.join(sent, "report_day", "left")
        .fillna(0, ["mailings", "emails_sent"])
        .withColumn("reported_share", safe_divide("messages", "emails_sent"))
    )
