"""Subscriber segmentation by activity recency."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lower,
    struct,
)

from canvass.functions.text import normalize_text
from canvass.functions.times import (
    between,
    timestamp_ntz_lit,
    month_start,
    shift_months,
)
from canvass.operators.grouping import (
    first_per_key,
    filter_keys_by_membership,
    union_by_name,
)
from canvass.plans.audiences.activity import union_activities, filter_user_actions
from canvass.plans.contacts.validity import has_valid_email
from canvass.sources.crm import Crm


def find_inactive_subscribers(crm: Crm, cutoff: datetime) -> DataFrame:
    """Find subscribers with an action on record but no user action, open or order since `cutoff`.

    A recent open or order with a null `user_id` could belong to anyone. Inactivity cannot be
    confirmed in that case, so the result is empty rather than potentially incorrect.
    """
    recent_events = union_by_name(
        *(df.select("user_id", "created_at") for df in (crm.opens, crm.orders))
    )
    recent_events = recent_events.filter(col("created_at") >= timestamp_ntz_lit(cutoff))
    recent_actions = filter_user_actions(crm.actions).filter(
        col("updated_at") >= timestamp_ntz_lit(cutoff)
    )
    inactive_users = filter_keys_by_membership(
        "user_id",
        all_of=[_select_user_ids(crm), crm.subscriptions, crm.actions],
        none_of=[recent_events, recent_actions],
    )
    return inactive_users.filter(~recent_events.filter("user_id IS NULL").exists())


def find_mailing_responders(crm: Crm, cutoff: datetime) -> DataFrame:
    """Find subscribers with a user action attributed to a mailing, strictly after `cutoff`."""
    responses = filter_user_actions(crm.actions, ignore_case=True).filter(
        isnotnull("mailing_id") & (col("updated_at") > timestamp_ntz_lit(cutoff))
    )
    return filter_keys_by_membership(
        "user_id", all_of=[_select_user_ids(crm), crm.subscriptions, responses]
    )


def build_send_list(crm: Crm, cutoff: datetime) -> DataFrame:
    """Return one row per valid email for subscribed users active at or after `cutoff`."""
    activities = union_activities(crm.actions, crm.opens, crm.orders)
    recent_activities = activities.filter(col("active_at") >= timestamp_ntz_lit(cutoff))
    engaged_users = filter_keys_by_membership(
        "user_id", all_of=[crm.subscriptions, recent_activities]
    )
    recipients = (
        crm.users.filter(
            (lower("subscription_status") == "subscribed") & has_valid_email()
        )
        .withColumnRenamed("id", "user_id")
        .join(engaged_users, "user_id", "left_semi")
        .select(
            normalize_text("email").alias("email"), "user_id", "first_name", "last_name"
        )
    )
    return first_per_key(recipients, ["email"], ["user_id"]).fillna("")


def count_inactive_by_month(crm: Crm, year: int, months: int) -> DataFrame:
    """Count total and inactive subscribers as of the start of each month's last day.

    All twelve snapshots are computed in one pass over the tables, using a flag per user and date.
    """
    month_ends = [shift_months(datetime(year, 1, 31), month) for month in range(12)]
    lookback_periods = {
        f"active_{day:%m}": (shift_months(day, -months), day) for day in month_ends
    }
    subscribers = (
        union_by_name(
            crm.users.selectExpr("id AS user_id", "true AS has_account"),
            crm.subscriptions.selectExpr("user_id", "created_at AS joined_at"),
            crm.actions.selectExpr("user_id", "created_at AS acted_at"),
            union_activities(crm.actions, crm.opens, crm.orders).filter(
                between(
                    "active_at", shift_months(month_ends[0], -months), month_ends[-1]
                )
            ),
        )
        .groupBy("user_id")
        .agg(
            F.max("has_account").alias("has_account"),
            F.min("joined_at").alias("joined_at"),
            F.min("acted_at").alias("acted_at"),
            *(
                F.max(between("active_at", *bounds)).alias(flag)
                for flag, bounds in lookback_periods.items()
            ),
        )
        .filter("has_account AND joined_at IS NOT NULL AND acted_at IS NOT NULL")
        .withColumn("since", greatest("joined_at", "acted_at"))
    )
    monthly_aggs = []
    for flag, (cutoff, day) in lookback_periods.items():
        is_eligible = col("since") <= timestamp_ntz_lit(day)
        monthly_aggs.append(
            struct(
                timestamp_ntz_lit(day).cast("date").alias("as_of_day"),
                timestamp_ntz_lit(cutoff).cast("date").alias("cutoff"),
                count_if(is_eligible).alias("subscribers"),
                count_if(is_eligible & expr(f"{flag} IS NOT TRUE")).alias("inactive"),
            )
        )
    return subscribers.agg(array(*monthly_aggs).alias("months")).select(
        inline("months")
    )


def compute_list_growth(crm: Crm) -> DataFrame:
    """Count first-time and cumulative members per list and month, for existing accounts only."""
    running_total = F.sum("new_members").over(
        Window.partitionBy("list_id").orderBy("month_start")
    )
    return (
        crm.subscriptions.dropna(subset=["list_id", "created_at"])
        .groupBy("user_id", "list_id")
        .agg(month_start(F.min("created_at")).alias("month_start"))
        .join(_select_user_ids(crm), "user_id", "left_semi")
        .groupBy("list_id", "month_start")
        .agg(count("*").alias("new_members"))
        .withColumn("members", running_total)
    )


def _select_user_ids(crm: Crm) -> DataFrame:
    return crm.users.selectExpr("id AS user_id")
