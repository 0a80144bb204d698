"""Audience jobs. `source` is the location of the CRM tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import AS_OF, INACTIVE_MONTHS, REPORT_YEAR
from canvass.functions.times import start_of_day, shift_months
from canvass.plans.audiences import activity, segments
from canvass.sources.crm import Crm
from canvass.sources.files import get_export_path, write_csv


def inactive_subscribers(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """List subscribers inactive for `months`, measured back from the start of the `as_of` day."""
    cutoff = shift_months(start_of_day(as_of), -months)
    return segments.find_inactive_subscribers(Crm.at(spark, source), cutoff)


def inactive_subscribers_instant(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """List subscribers inactive for `months`, measured back from the exact `as_of` timestamp."""
    return segments.find_inactive_subscribers(
        Crm.at(spark, source), shift_months(as_of, -months)
    )


def recent_mailing_actors(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, months: int = 3
) -> DataFrame:
    """List subscribers who recently took an action in response to a mailing."""
    cutoff = shift_months(as_of, -months)
    return segments.find_mailing_responders(Crm.at(spark, source), cutoff)


def mailable_audience_export(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    months: int = INACTIVE_MONTHS,
    export_dir: str | None = None,
) -> DataFrame:
    """Export a CSV send list of recently active subscribers, with one row per valid email."""
    cutoff = shift_months(start_of_day(as_of), -months)
    recipients = segments.build_send_list(Crm.at(spark, source), cutoff)
    return write_csv(recipients, get_export_path(spark, export_dir, "send_list"))


def subscriber_last_activity(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    months: int = INACTIVE_MONTHS,
    warning_months: int = 2,
) -> DataFrame:
    """Report each subscriber's last action, open and order, and when they become inactive."""
    return activity.get_last_activity(
        Crm.at(spark, source), as_of, months, warning_months
    )


def inactive_subscribers_by_month(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORT_YEAR,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Backfill the size of the inactive segment at each month end of a year."""
    return segments.count_inactive_by_month(Crm.at(spark, source), year, months)


def reactivated_users(
    spark: SparkSession, source: str, *, months: int = INACTIVE_MONTHS
) -> DataFrame:
    """Find users who returned after long inactivity, and the activity that reactivated them."""
    crm = Crm.at(spark, source)
    activities = activity.union_activities(crm.actions, crm.opens, crm.orders)
    return activity.find_reactivations(activities, months)


def list_growth_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly growth per mailing list, counting only each user's first subscription."""
    return segments.compute_list_growth(Crm.at(spark, source))
