"""Jobs that process supporter records. `source` is the location of the CRM tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import AS_OF, FIRST_SIGNUP, LAST_RUN
from canvass.plans.contacts import acquisition, duplicates, history, repairs, validity
from canvass.plans.fundraising.payments import compute_donor_totals
from canvass.sources.crm import Crm
from canvass.sources.warehouse import Warehouse


def valid_user_count(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    first_signup: datetime = FIRST_SIGNUP,
) -> DataFrame:
    """Count reachable supporters with a valid email address and name."""
    return validity.count_valid_users(Crm.at(spark, source).users, first_signup, as_of)


def valid_user_count_partial(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    first_signup: datetime = FIRST_SIGNUP,
    last_run: datetime | None = LAST_RUN,
) -> DataFrame:
    """Count valid supporters updated since `last_run`, or all valid supporters if it is None."""
    return validity.count_valid_users(
        Crm.at(spark, source).users, first_signup, as_of, last_run
    )


def contact_rule_failures(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    first_signup: datetime = FIRST_SIGNUP,
) -> DataFrame:
    """List the validation failures of each rejected supporter so that staff can fix them."""
    return validity.find_invalid_users(Crm.at(spark, source).users, first_signup, as_of)


def email_domain_repairs(
    spark: SparkSession, source: str, *, times_rarer: int = 10
) -> DataFrame:
    """Suggest corrections for mistyped email domains, such as those ending in '.con'."""
    crm = Crm.at(spark, source)
    return repairs.find_mistyped_domains(crm.users, crm.opens, times_rarer)


def duplicate_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts that share an email address, and choose the one to keep."""
    return duplicates.find_duplicate_emails(Crm.at(spark, source).users)


def similar_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate sign-ups by fuzzy matching emails within the same name and city."""
    return duplicates.find_similar_emails(Crm.at(spark, source).users)


def supporter_identity_clusters(
    spark: SparkSession, source: str, *, most_holders: int = 20
) -> DataFrame:
    """Cluster accounts into identities by shared current or past email addresses."""
    crm = Crm.at(spark, source)
    return duplicates.build_identity_clusters(crm.users, crm.user_feed, most_holders)


def user_history_table(
    spark: SparkSession, source: str, *, schema: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 table of each user's email, location and subscription status."""
    feed = Crm.at(spark, source).user_feed
    return Warehouse(spark, schema).save(
        "user_history", history.build_scd2_history(feed)
    )


def subscription_changes_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count daily unsubscribes, bounces and re-subscribes."""
    return history.count_daily_status_changes(Crm.at(spark, source).user_feed)


def signup_source_value(spark: SparkSession, source: str) -> DataFrame:
    """Compare sign-up sources by donor conversion and revenue."""
    crm = Crm.at(spark, source)
    donors = compute_donor_totals(crm.orders, crm.transactions)
    return acquisition.aggregate_value_by_source(crm.users, crm.actions, donors)


def referral_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each supporter's referral chain to its root."""
    crm = Crm.at(spark, source)
    return acquisition.build_referral_trees(crm.users, crm.actions)
