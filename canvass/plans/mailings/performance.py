"""Performance metrics by mailing, team and subject line test.

Each large table is pre-aggregated to one row per mailing before joining on `mailing_id`, so a
mailing with a large share of all opens does not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, zeroifnull

from canvass.functions.numbers import MONEY_SUM_TYPE, sum_money, safe_divide, total
from canvass.functions.text import normalize_text
from canvass.functions.times import day_of
from canvass.plans.audiences.activity import filter_user_actions
from canvass.plans.fundraising.payments import aggregate_order_payments, with_mailing_id
from canvass.plans.mailings.sends import (
    FULL_SEND,
    deployment_type,
    opens_and_openers,
    opens_per_mailing,
)
from canvass.sources.crm import Crm


def summarise_by_mailing(crm: Crm) -> DataFrame:
    """Return each mailing's opens, actions and directly attributed revenue."""
    return (
        _compute_mailing_metrics(crm, opens_and_openers(crm.opens, ["mailing_id"]))
        .withColumn("open_rate", safe_divide("opens", "emails_sent"))
        .withColumn("dollars_per_email", safe_divide("revenue", "emails_sent"))
        .drop("emails_sent")
    )


def summarise_by_team(crm: Crm) -> DataFrame:
    """Aggregate metrics by team and deployment type. A mailing counts once per team that ran it."""
    teams = crm.campaigners.select(
        col("campaigner_id").alias("mailing_id"), normalize_text("team").alias("team")
    ).distinct()
    return (
        teams.join(
            _compute_mailing_metrics(crm, opens_per_mailing(crm.opens)), "mailing_id"
        )
        .groupBy("team", "mail_deployment_type")
        .agg(
            count("*").alias("mailings"),
            total("emails_sent").alias("emails_sent"),
            total("opens").alias("opens"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("open_rate", safe_divide("opens", "emails_sent"))
    )


def evaluate_subject_tests(mailings: DataFrame, opens: DataFrame) -> DataFrame:
    """Return tests from days with multiple tests, flagging each day's highest unique open rate."""
    test_mailings = mailings.filter(
        col("expected_send_count").between(1, FULL_SEND - 1) & isnotnull("created_at")
    ).withColumns({"mailing_id": col("id"), "test_day": day_of("created_at")})
    day_window = Window.partitionBy("test_day")
    rank = row_number().over(day_window.orderBy(desc("opener_rate"), "mailing_id"))
    return (
        test_mailings.join(opens_per_mailing(opens), "mailing_id", "left")
        .fillna({"openers": 0})
        .withColumn("opener_rate", safe_divide("openers", "expected_send_count"))
        .withColumns({"winner": rank == 1, "tests": count("*").over(day_window)})
        .filter("tests > 1")
        .select("mailing_id", "test_day", "subject", "openers", "opener_rate", "winner")
    )


def _compute_mailing_metrics(crm: Crm, open_counts: DataFrame) -> DataFrame:
    action_counts = (
        filter_user_actions(crm.actions)
        .groupBy("mailing_id")
        .agg(count("*").alias("actions"))
    )
    attributed_orders = with_mailing_id(crm.orders, crm.actions).filter(
        "mailing_id IS NOT NULL"
    )
    payment_totals = (
        aggregate_order_payments(attributed_orders, crm.transactions)
        .groupBy("mailing_id")
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    )
    return (
        crm.mailings.select(
            col("id").alias("mailing_id"),
            deployment_type().alias("mail_deployment_type"),
            col("expected_send_count").alias("emails_sent"),
        )
        .join(open_counts, "mailing_id", "left")
        .join(action_counts, "mailing_id", "left")
        .join(payment_totals, "mailing_id", "left")
        .fillna(0, ["opens", "openers", "actions", "payments"])
        .withColumn("revenue", zeroifnull("revenue").cast(MONEY_SUM_TYPE))
    )
