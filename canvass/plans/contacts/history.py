"""Build supporter change history from the change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from canvass.functions.text import normalize_text
from canvass.functions.times import day_of
from canvass.operators.grouping import last_per_key
from canvass.operators.ordering import Ordering
from canvass.session import materialize

TRACKED_COLUMNS = ("email", "city", "state", "subscription_status")


def build_scd2_history(
    feed: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a user's tracked columns."""
    ordering = Ordering.fit(feed, ["id"], ["updated_at"])
    changes = _changes(feed, tracked_cols, ordering).drop("before")
    if ordering.slice is not None:
        # Materialize because each operation on a sliced ordering reads its input twice.
        changes = materialize(changes)
    versioned = ordering.with_total_before(changes, lit(1), "earlier_versions")
    return ordering.with_next(versioned, "updated_at", "valid_to").select(
        "id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def count_daily_status_changes(feed: DataFrame) -> DataFrame:
    """Count subscription status transitions by day, previous status and new status."""
    ordering = Ordering.fit(feed, ["id"], ["updated_at"])
    status = coalesce(normalize_text("subscription_status"), lit("unknown"))
    return (
        _changes(feed.withColumn("status", status), ["status"], ordering)
        .filter("before IS NOT NULL")
        .groupBy(
            day_of("updated_at").alias("change_day"),
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(count("*").alias("changes"), count_distinct("id").alias("users"))
    )


def _changes(
    feed: DataFrame, tracked_cols: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Return each user's initial state and later changes, with the previous state in `before`.

    Events with the same `id` and `updated_at` are deduplicated by keeping the highest `seq`.
    """
    events = feed.filter("updated_at IS NOT NULL").select(
        "id", "updated_at", "seq", *tracked_cols
    )
    states = last_per_key(events, ["id", "updated_at"], ["seq"]).drop("seq")
    state = struct(*tracked_cols)
    return ordering.with_previous(states, state, "before").filter(
        ~state.eqNullSafe(col("before"))
    )
