"""Model jobs on the CRM tables at `source`. The default cutoffs leave time to observe outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import INACTIVE_MONTHS, REPORT_YEAR
from canvass.operators.skew import ensure_min_partitions
from canvass.plans.dmarc.reports import (
    SCHEMA_WITH_AUTH_RESULTS,
    read_deduplicated_records,
)
from canvass.plans.models import content, engagement, giving, pages, senders
from canvass.sources.crm import Crm


def learn_inactivity_risk(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(REPORT_YEAR, 4, 15),
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Predict which active readers will stop opening emails, early enough to re-engage them."""
    return engagement.score_inactivity_risk(Crm.at(spark, source).opens, cutoff, months)


def learn_supporter_segments(
    spark: SparkSession, source: str, *, segments: int = 5
) -> DataFrame:
    """Segment all supporters by their open, action and order counts."""
    return engagement.cluster_supporters(Crm.at(spark, source), segments)


def learn_donation_propensity(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(REPORT_YEAR, 11, 1),
    months: int = 2,
) -> DataFrame:
    """Predict who will donate during an appeal, for audience selection."""
    return giving.score_donation_propensity(Crm.at(spark, source), cutoff, months)


def learn_next_gift_amount(
    spark: SparkSession, source: str, *, cutoff: datetime = datetime(REPORT_YEAR, 8, 1)
) -> DataFrame:
    """Predict the size of each donor's next gift, to set the ask amount for an appeal."""
    return giving.next_gift(Crm.at(spark, source).orders, cutoff)


def learn_subject_open_rate(
    spark: SparkSession, source: str, *, cutoff: datetime = datetime(REPORT_YEAR, 9, 1)
) -> DataFrame:
    """Predict a mailing's open rate from the words in its subject line."""
    crm = Crm.at(spark, source)
    return content.predict_subject_open_rates(crm.mailings, crm.opens, cutoff)


def learn_page_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(REPORT_YEAR, 7, 1),
    top: int = 5,
) -> DataFrame:
    """Recommend campaign pages to each supporter using collaborative filtering."""
    return pages.recommend_unseen_pages(Crm.at(spark, source).actions, cutoff, top)


def learn_suspicious_senders(spark: SparkSession, source: str) -> DataFrame:
    """Classify DMARC source IPs to separate spoofers from forwarders and misconfigured senders."""
    files = ensure_min_partitions(Crm.at(spark, source).report_files, "path")
    return senders.classify_senders(
        read_deduplicated_records(files, SCHEMA_WITH_AUTH_RESULTS)
    )
