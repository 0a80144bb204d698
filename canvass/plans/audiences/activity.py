"""Supporter activity definitions and recency metrics."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, least, lower, when

from canvass.functions.times import (
    timestamp_ntz_lit,
    month_start,
    plus_months,
    shift_months,
)
from canvass.operators.grouping import union_by_name
from canvass.sources.crm import Crm

# Listed in attribution priority order, which breaks ties between simultaneous activities.
ACTIVITY_KINDS = ("action", "open", "order")


def filter_user_actions(actions: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return completed, user-initiated actions, excluding imports and null sources."""
    col_fn = lower if ignore_case else col
    return actions.filter(
        (col_fn("status") == "complete") & (col_fn("source") != "import")
    )


def union_activities(
    actions: DataFrame, opens: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union user actions, opens and orders as `(user_id, kind, active_at)`. Supports streaming."""
    return union_by_name(
        filter_user_actions(actions).selectExpr(
            "user_id", "'action' AS kind", "updated_at AS active_at"
        ),
        opens.selectExpr("user_id", "'open' AS kind", "created_at AS active_at"),
        orders.selectExpr("user_id", "'order' AS kind", "created_at AS active_at"),
    ).filter("user_id IS NOT NULL AND active_at IS NOT NULL")


def aggregate_time_by_kind(
    agg_fn: Callable[[Column], Column], prefix: str
) -> dict[str, Column]:
    """Build an `active_at` aggregate per activity kind, keyed by its alias `<prefix>_<kind>_at`."""
    aliases = {kind: f"{prefix}_{kind}_at" for kind in ACTIVITY_KINDS}
    return {
        name: agg_fn(when(col("kind") == kind, col("active_at"))).alias(name)
        for kind, name in aliases.items()
    }


def activity_kind_at(timestamp: Column, prefix: str) -> Column:
    """Return the first activity kind whose `aggregate_time_by_kind` column equals `timestamp`."""
    return coalesce(
        *(
            when(col(f"{prefix}_{kind}_at") == timestamp, kind)
            for kind in ACTIVITY_KINDS
        )
    )


def get_last_activity(
    crm: Crm, as_of: datetime, months: int, warning_months: int
) -> DataFrame:
    """Return each subscriber's latest activity time per kind, lapse time and segment."""
    latest_by_kind = aggregate_time_by_kind(F.max, "last")
    lapses_at = col("lapses_at")
    segment = (
        when(lapses_at.isNull(), "never_active")
        .when(lapses_at < timestamp_ntz_lit(as_of), "inactive")
        .when(
            lapses_at < timestamp_ntz_lit(shift_months(as_of, warning_months)),
            "at_risk",
        )
        .otherwise("active")
    )
    return (
        union_by_name(
            crm.users.selectExpr("id AS user_id", "true AS has_account"),
            crm.subscriptions.selectExpr("user_id", "true AS on_list"),
            union_activities(crm.actions, crm.opens, crm.orders),
        )
        .groupBy("user_id")
        .agg(
            (F.max("has_account") & F.max("on_list")).alias("subscriber"),
            *latest_by_kind.values(),
        )
        .filter("subscriber")
        .select(
            "user_id",
            *latest_by_kind,
            plus_months(greatest(*latest_by_kind), months).alias("lapses_at"),
        )
        .withColumn("segment", segment)
    )


def find_reactivations(activities: DataFrame, months: int) -> DataFrame:
    """Find activities that occurred more than `months` after the user's previous activity.

    A gap that long cannot fall within one calendar month, so only each month's first and last
    activity matter. Pre-aggregating limits the window to one row per user and month, even for
    highly active users.
    """
    if months < 1:
        raise ValueError("The silence must last at least one month")
    earliest_by_kind = aggregate_time_by_kind(F.min, "first")
    returned_at = least(*earliest_by_kind)
    last_active_at = lag("latest").over(Window.partitionBy("user_id").orderBy("month"))
    return (
        activities.groupBy("user_id", month_start("active_at").alias("month"))
        .agg(F.max("active_at").alias("latest"), *earliest_by_kind.values())
        .select(
            "user_id",
            returned_at.alias("returned_at"),
            last_active_at.alias("last_active_at"),
            activity_kind_at(returned_at, "first").alias("returned_by"),
        )
        .filter(col("returned_at") > plus_months("last_active_at", months))
    )
