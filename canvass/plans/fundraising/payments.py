"""The canonical payment definition shared by all revenue metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from canvass.functions.numbers import MONEY_SUM_TYPE, sum_money, safe_divide
from canvass.functions.times import month_start
from canvass.operators.skew import detect_skewed_keys, salted_join

_SETTLED_PREDICATE = "status = 'completed' AND success = 1"
_CHARGE_PREDICATE = "type IN ('sale', 'credit') AND amount > 0"
_REFUND_PREDICATE = "type = 'refund'"


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a completed status."""
    return orders.filter("status = 'completed'")


def filter_settled_charges(transactions: DataFrame) -> DataFrame:
    """Return settled sales and credits with a positive amount, regardless of order status."""
    return transactions.filter(
        f"{_SETTLED_PREDICATE} AND {_CHARGE_PREDICATE}"
    ).selectExpr("id AS transaction_id", "order_id", "created_at AS paid_at", "amount")


def filter_dated_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null `created_at`."""
    return transactions.filter("created_at IS NOT NULL")


def get_successful_payments(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per payment (a settled charge on a completed order), with order columns."""
    charges = filter_settled_charges(transactions)
    return salted_join(
        charges,
        _prepare_completed_orders(orders),
        ["order_id"],
        detect_skewed_keys(charges, ["order_id"]),
    )


def aggregate_order_payments(
    orders: DataFrame, transactions: DataFrame, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate payments per paid order, optionally also grouping on the charge columns in `by`.

    Charges are pre-aggregated so that orders with many charges do not skew the join.
    """
    totals = (
        filter_settled_charges(transactions)
        .groupBy("order_id", *by)
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("revenue"),
            F.max("amount").alias("highest"),
            F.min("amount").alias("lowest"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    return totals.join(_prepare_completed_orders(orders), "order_id")


def with_mailing_id(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the `mailing_id` of each order's originating action, or null if there is none."""
    mailing_actions = actions.filter("mailing_id IS NOT NULL").selectExpr(
        "id AS action_id", "mailing_id"
    )
    return orders.join(mailing_actions, "action_id", "left")


def compute_donor_totals(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per donor with `last_paid_at`, the `payments` count and total `revenue`."""
    return (
        aggregate_order_payments(orders.filter("user_id IS NOT NULL"), transactions)
        .groupBy("user_id")
        .agg(
            F.max("last_paid_at").alias("last_paid_at"),
            F.sum("payments").alias("payments"),
            sum_money("revenue").alias("revenue"),
        )
    )


def is_active_on_account(account: str) -> Column:
    """Return a predicate matching active recurring profiles on the given payment account."""
    return (col("status") == "active") & (col("account") == account)


def build_payment_ledger(
    orders: DataFrame,
    transactions: DataFrame,
    actions: DataFrame,
    profiles: DataFrame,
    recurring_account: str,
) -> DataFrame:
    """Return exactly one row per payment, with its donor, source mailing and recurring flag."""
    recurring_orders = (
        profiles.filter(is_active_on_account(recurring_account))
        .selectExpr("order_id AS id")
        .distinct()
        .withColumn("recurring", lit(True))
    )
    flagged_orders = orders.join(recurring_orders, "id", "left").fillna(
        {"recurring": False}
    )
    return get_successful_payments(
        with_mailing_id(flagged_orders, actions), transactions
    ).select(
        "transaction_id",
        "order_id",
        "user_id",
        "paid_at",
        "amount",
        "mailing_id",
        "recurring",
    )


def find_payment_mismatches(
    orders: DataFrame, transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return completed one-off orders whose total is null or differs from the net amount paid."""
    settled_totals = (
        transactions.filter(_SETTLED_PREDICATE)
        .groupBy("order_id")
        .agg(
            F.sum(when(expr(_CHARGE_PREDICATE), col("amount"))).alias("paid"),
            F.sum(when(expr(_REFUND_PREDICATE), F.abs("amount"))).alias("refunded"),
        )
    )
    return (
        filter_completed_orders(orders)
        .selectExpr("id AS order_id", "total")
        .join(profiles.select("order_id").distinct(), "order_id", "left_anti")
        .join(settled_totals, "order_id", "left")
        .withColumns(
            {
                name: zeroifnull(name).cast(MONEY_SUM_TYPE)
                for name in ("paid", "refunded")
            }
        )
        .withColumn("difference", expr("paid - refunded - total").cast(MONEY_SUM_TYPE))
        .filter("difference IS DISTINCT FROM 0")
    )


def summarise_monthly_failures(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate charge attempts, declines and refunds by month and recurring flag.

    A charge marked completed but not successful collected no money, so it counts as declined.
    """
    failure_predicate = (
        "status = 'failed' OR status = 'completed' AND success IS DISTINCT FROM 1"
    )
    is_declined = expr(f"{_CHARGE_PREDICATE} AND ({failure_predicate})")
    monthly_order_totals = (
        filter_dated_transactions(transactions)
        .groupBy("order_id", month_start("created_at").alias("month_start"))
        .agg(
            count_if(expr(_CHARGE_PREDICATE)).alias("attempts"),
            count_if(is_declined).alias("declined"),
            F.sum(when(is_declined, col("amount"))).alias("declined_amount"),
            F.sum(
                when(
                    expr(f"{_SETTLED_PREDICATE} AND {_REFUND_PREDICATE}"),
                    F.abs("amount"),
                )
            ).alias("refunded"),
        )
    )
    recurring_orders = profiles.selectExpr("order_id", "true AS has_profile").distinct()
    return (
        monthly_order_totals.join(recurring_orders, "order_id", "left")
        .groupBy("month_start", isnotnull("has_profile").alias("recurring"))
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", "declined")),
            *(sum_money(name).alias(name) for name in ("declined_amount", "refunded")),
        )
        .withColumn("decline_rate", safe_divide("declined", "attempts"))
    )


def _prepare_completed_orders(orders: DataFrame) -> DataFrame:
    return (
        filter_completed_orders(orders)
        .withColumnRenamed("id", "order_id")
        .drop("status")
    )
