"""Fundraising jobs. `source` is the location of the CRM tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from canvass.defaults import (
    AS_OF,
    RECURRING_ACCOUNT,
    REPORT_END,
    REPORT_START,
    REPORT_YEAR,
)
from canvass.functions.times import in_year
from canvass.plans.fundraising import (
    donors,
    payments,
    places,
    recurring,
    summary,
    trends,
)
from canvass.plans.mailings.sends import total_sent
from canvass.sources.addresses import DEFAULT_LOGIN, Login, open_database
from canvass.sources.crm import Crm
from canvass.sources.database import DEFAULT_CONNECTIONS
from canvass.sources.warehouse import Warehouse


def donor_summary_table(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    as_of: datetime = AS_OF,
    recurring_account: str = RECURRING_ACCOUNT,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the weekly summary that attributes a payment to every mailing its donor acted on."""
    crm = Crm.at(spark, source)
    summary_df = summary.donor_summary(crm, start, end, as_of, recurring_account)
    return Warehouse(spark, schema).save("donor_summary", summary_df)


def donor_summary_to_database(
    spark: SparkSession,
    source: str,
    *,
    url: str,
    login: Login = DEFAULT_LOGIN,
    table: str = "donor_summary",
    connections: int = DEFAULT_CONNECTIONS,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    as_of: datetime = AS_OF,
    recurring_account: str = RECURRING_ACCOUNT,
) -> DataFrame:
    """Rebuild the weekly donor summary directly in an external database."""
    database = open_database(spark, url, login, connections=connections)
    crm = Crm.at(spark, source)
    database.replace(
        table, summary.donor_summary(crm, start, end, as_of, recurring_account)
    )
    return database.read(table)


def dollars_per_email(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Divide each donor summary row's revenue by the total emails sent in the period."""
    crm = Crm.at(spark, source)
    attributed_payments = summary.credited_payments(crm, start, end, as_of)
    return summary.per_email(attributed_payments, total_sent(crm.mailings, start, end))


def payment_ledger(
    spark: SparkSession,
    source: str,
    *,
    recurring_account: str = RECURRING_ACCOUNT,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the ledger: one row per payment, with its donor, mailing and recurring flag."""
    crm = Crm.at(spark, source)
    ledger = payments.build_payment_ledger(
        crm.orders,
        crm.transactions,
        crm.actions,
        crm.recurring_profiles,
        recurring_account,
    )
    return Warehouse(spark, schema).save("payment_ledger", ledger)


def order_payment_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find completed one-off orders that are unpaid, charged twice or refunded."""
    crm = Crm.at(spark, source)
    return payments.find_payment_mismatches(
        crm.orders, crm.transactions, crm.recurring_profiles
    )


def payment_failures_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly declined charges and refunds for one-off and recurring orders."""
    crm = Crm.at(spark, source)
    return payments.summarise_monthly_failures(crm.transactions, crm.recurring_profiles)


def weekly_fundraising(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
) -> DataFrame:
    """Aggregate payments by order week, with week-on-week donor growth."""
    crm = Crm.at(spark, source)
    return trends.weekly_totals(crm.orders, crm.transactions, start, end)


def first_time_donors_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Split each month's donors and revenue into first-time and returning."""
    crm = Crm.at(spark, source)
    return trends.new_and_returning(crm.orders, crm.transactions)


def donor_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of first-time donors."""
    crm = Crm.at(spark, source)
    return trends.cohort_retention(crm.orders, crm.transactions)


def approx_gift_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly median and upper quantiles of gift size, which are robust to outliers."""
    crm = Crm.at(spark, source)
    return trends.gift_quantiles(crm.orders, crm.transactions)


def recurring_revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly recurring revenue, starts and churn by payment account."""
    crm = Crm.at(spark, source)
    return recurring.compute_monthly_revenue(
        crm.orders, crm.transactions, crm.recurring_profiles
    )


def recurring_missed_payments(
    spark: SparkSession, source: str, *, as_of: datetime = AS_OF, days: int = 45
) -> DataFrame:
    """List recurring profiles that are marked active but have no recent payments."""
    crm = Crm.at(spark, source)
    cutoff = as_of - timedelta(days=days)
    return recurring.find_unpaid_profiles(
        crm.orders, crm.transactions, crm.recurring_profiles, cutoff
    )


def donor_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every donor from 1 to 5 on recency, frequency and monetary value."""
    crm = Crm.at(spark, source)
    return donors.compute_rfm_scores(crm.orders, crm.transactions)


def lapsed_donors(
    spark: SparkSession, source: str, *, last_gave_in: int = REPORT_YEAR - 1
) -> DataFrame:
    """List donors whose last payment was in the given year, with their last email open time."""
    crm = Crm.at(spark, source)
    return donors.find_lapsed_donors(
        crm.orders, crm.transactions, crm.opens, last_gave_in
    )


def donations_by_place(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue and donor counts by city, by state and overall."""
    crm = Crm.at(spark, source)
    return places.rollup_by_location(
        payments.compute_donor_totals(crm.orders, crm.transactions), crm.users
    )


def top_donors_by_state(
    spark: SparkSession, source: str, *, year: int = REPORT_YEAR, top: int = 10
) -> DataFrame:
    """List each state's top donors by revenue for the given year."""
    crm = Crm.at(spark, source)
    totals = payments.compute_donor_totals(
        crm.orders, crm.transactions.filter(in_year("created_at", year))
    )
    return places.get_top_donors_by_state(totals, crm.users, top)


def donor_map_cells(
    spark: SparkSession, source: str, *, cells_per_degree: int = 2
) -> DataFrame:
    """Bin supporters, donors and revenue into grid cells for a map."""
    crm = Crm.at(spark, source)
    totals = payments.compute_donor_totals(crm.orders, crm.transactions)
    return places.aggregate_by_grid_cell(totals, crm.users, cells_per_degree)
