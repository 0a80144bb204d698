"""Mailing jobs. `source` is the location of the CRM tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import REPORT_END, REPORT_START
from canvass.plans.mailings import attribution, performance, reach, scanners, sends
from canvass.sources.crm import Crm


def emails_sent_total(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
) -> DataFrame:
    """Sum the expected send counts of mailings created in the period."""
    return sends.total_sent(Crm.at(spark, source).mailings, start, end)


def overall_open_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the pooled open rate across all mailings."""
    crm = Crm.at(spark, source)
    return sends.pooled_open_rate(crm.mailings, crm.opens)


def mailing_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report each mailing's opens, actions and directly attributed revenue."""
    return performance.summarise_by_mailing(Crm.at(spark, source))


def team_results(spark: SparkSession, source: str) -> DataFrame:
    """Compare campaign teams on sends, opens and revenue, for tests and full sends."""
    return performance.summarise_by_team(Crm.at(spark, source))


def subject_test_winners(spark: SparkSession, source: str) -> DataFrame:
    """Select the winning subject line among each day's tests."""
    crm = Crm.at(spark, source)
    return performance.evaluate_subject_tests(crm.mailings, crm.opens)


def last_open_attribution(
    spark: SparkSession, source: str, *, days: int = 7
) -> DataFrame:
    """Attribute each donation to the last mailing its donor opened in the lookback window."""
    crm = Crm.at(spark, source)
    return attribution.attribute_to_last_open(crm.orders, crm.opens, days)


def mailing_multi_touch_credit(
    spark: SparkSession, source: str, *, fade_days: float = 7.0, tolerance: float = 0.01
) -> DataFrame:
    """Attribute each donation across previously opened mailings, weighted by estimated effect."""
    crm = Crm.at(spark, source)
    credit = attribution.compute_multi_touch_credit(
        crm.orders, crm.transactions, crm.opens, fade_days, tolerance
    )
    return credit.join(
        crm.mailings.selectExpr("id AS mailing_id", "subject"), "mailing_id", "left"
    )


def machine_open_bursts(
    spark: SparkSession, source: str, *, seconds: int = 60, min_opens: int = 8
) -> DataFrame:
    """Flag accounts with rapid bursts of opens that indicate automated activity."""
    return scanners.detect_open_bursts(Crm.at(spark, source).opens, seconds, min_opens)


def human_open_rates(
    spark: SparkSession, source: str, *, seconds: int = 60, min_opens: int = 8
) -> DataFrame:
    """Compute each mailing's open rate with and without accounts flagged for automated bursts."""
    crm = Crm.at(spark, source)
    automated_accounts = scanners.detect_open_bursts(crm.opens, seconds, min_opens)
    return scanners.compute_human_open_rates(
        automated_accounts, crm.mailings, crm.opens
    )


def approx_heavy_openers(
    spark: SparkSession, source: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter accounts, such as mail scanners, by their share of all opens."""
    return scanners.find_heavy_openers(Crm.at(spark, source).opens, share)


def approx_weekly_reach(
    spark: SparkSession, source: str, *, trailing_weeks: int = 39
) -> DataFrame:
    """Estimate distinct openers per week and over a trailing window."""
    return reach.estimate_weekly_reach(Crm.at(spark, source).opens, trailing_weeks)


def approx_mailing_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate pairwise opener overlap of full sends in the same month to detect over-mailing."""
    crm = Crm.at(spark, source)
    return reach.estimate_same_month_overlap(crm.mailings, crm.opens)
