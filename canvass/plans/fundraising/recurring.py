"""Recurring donation revenue and missed payment detection."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, isnull, lag, lead

from canvass.functions.numbers import sum_money
from canvass.functions.times import timestamp_ntz_lit, month_start
from canvass.operators.grouping import last_per_key
from canvass.operators.skew import detect_skewed_keys, salted_join
from canvass.plans.fundraising.payments import (
    filter_settled_charges,
    filter_dated_transactions,
    aggregate_order_payments,
)


def compute_monthly_revenue(
    orders: DataFrame, transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate recurring revenue by month and account, counting started and non-renewed orders.

    Each order is assigned to the account of its latest profile.
    """
    latest_profiles = last_per_key(
        profiles.select("order_id", "id", "account"), ["order_id"], ["id"]
    )
    order_window = Window.partitionBy("order_id").orderBy("month_start")
    paid_previous_month = (
        lag("month_start").over(order_window).eqNullSafe(add_months("month_start", -1))
    )
    paid_next_month = (
        lead("month_start").over(order_window).eqNullSafe(add_months("month_start", 1))
    )
    return (
        aggregate_order_payments(
            orders,
            filter_dated_transactions(transactions),
            by=[month_start("paid_at").alias("month_start")],
        )
        .join(latest_profiles, "order_id")
        .withColumns({"starts": ~paid_previous_month, "stops": ~paid_next_month})
        .groupBy("month_start", "account")
        .agg(
            sum_money("revenue").alias("revenue"),
            count("*").alias("paying_orders"),
            count_if("starts").alias("started"),
            count_if("stops").alias("not_renewed"),
        )
    )


def find_unpaid_profiles(
    orders: DataFrame, transactions: DataFrame, profiles: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return active profiles created before `cutoff` whose order has no payment at or after it."""
    last_charges = (
        filter_settled_charges(transactions)
        .groupBy("order_id")
        .agg(F.max("paid_at").alias("latest"))
    )
    orders_with_last_payment = (
        orders.withColumnRenamed("id", "order_id")
        .join(last_charges, "order_id", "left")
        .selectExpr(
            "order_id",
            "user_id",
            "IF(status = 'completed', latest, NULL) AS last_paid_at",
        )
    )
    due_profiles = profiles.filter(
        (col("status") == "active") & (col("created_at") < timestamp_ntz_lit(cutoff))
    )
    return (
        salted_join(
            due_profiles,
            orders_with_last_payment,
            ["order_id"],
            detect_skewed_keys(due_profiles, ["order_id"]),
            "left",
        )
        .filter(
            isnull("last_paid_at") | (col("last_paid_at") < timestamp_ntz_lit(cutoff))
        )
        .selectExpr(
            "id AS profile_id",
            "order_id",
            "user_id",
            "account",
            "amount",
            "last_paid_at",
        )
    )
