"""Detect accounts with machine-generated opens, which inflate open rates and mask inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    max_by,
    struct,
)

from canvass.functions.numbers import safe_divide
from canvass.functions.times import MICROS_PER_SECOND, epoch_micros
from canvass.operators.skew import lookup_join

# Each user's opens are partitioned into time buckets that span this many burst windows.
_WINDOWS_PER_TIME_BUCKET = 10


def detect_open_bursts(
    opens: DataFrame, window_seconds: int, min_opens: int
) -> DataFrame:
    """Return users with at least `min_opens` opens within `window_seconds`, and their peak burst.

    Opens are partitioned by user and time bucket (the `stretch` column). An open near the start of
    a bucket also counts in the previous one. A cheap count per bucket first filters out most users.
    For the rest, a sweep in descending time order adds each open at its timestamp and subtracts it
    `window_seconds` earlier, so a running sum gives every sliding-window count in one pass.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    bucket_micros = window_micros * _WINDOWS_PER_TIME_BUCKET

    def with_time_buckets(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("enters", epoch_micros("created_at"))
            .withColumn("leaves", col("enters") - window_micros)
            .withColumn("home", expr(f"enters - pmod(enters, {bucket_micros})"))
            .withColumn("reached", expr(f"leaves - pmod(leaves, {bucket_micros})"))
        )

    valid_opens = opens.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    candidates = (
        with_time_buckets(valid_opens)
        .selectExpr("user_id", "stack(2, home, nullif(reached, home)) AS stretch")
        .filter("stretch IS NOT NULL")
        .groupBy("user_id", "stretch")
        .count()
        .filter(col("count") >= min_opens)
    )
    opens_per_timestamp = with_time_buckets(
        lookup_join(valid_opens, candidates.select("user_id").distinct(), ["user_id"])
        .groupBy("user_id", "created_at")
        .agg(count_distinct("id").alias("opens"))
    )
    sweep_events = opens_per_timestamp.selectExpr(
        "user_id",
        """stack(3,
            home, enters, opens, created_at,
            nullif(reached, home), enters, opens, NULL,
            reached, leaves, -opens, NULL
        ) AS (stretch, position, step, opened_at)""",
    ).filter("stretch IS NOT NULL")
    sweep_window = Window.partitionBy("user_id", "stretch").orderBy(desc("position"))
    return (
        sweep_events.withColumn("burst", F.sum("step").over(sweep_window))
        .filter("opened_at IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.sum("step").alias("opens"),
            F.max("burst").alias("peak_opens"),
            max_by("opened_at", struct("burst", -col("position"))).alias("peak_start"),
        )
        .filter(col("peak_opens") >= min_opens)
    )


def compute_human_open_rates(
    machine_users: DataFrame, mailings: DataFrame, opens: DataFrame
) -> DataFrame:
    """Compute each mailing's open counts and its open rate with and without `machine_users`."""
    machine_flags = machine_users.selectExpr("user_id", "true AS machine")
    open_counts = (
        lookup_join(opens, machine_flags, ["user_id"], "left")
        .select("mailing_id", "id", "machine")
        .distinct()
        .groupBy("mailing_id")
        .agg(count("*").alias("opens"), count("machine").alias("machine_opens"))
    )
    return (
        mailings.withColumnRenamed("id", "mailing_id")
        .join(open_counts, "mailing_id", "left")
        .fillna(0, ["opens", "machine_opens"])
        .select(
            *open_counts.columns,
            safe_divide("opens", "expected_send_count").alias("open_rate"),
            safe_divide(expr("opens - machine_opens"), "expected_send_count").alias(
                "human_open_rate"
            ),
        )
    )


def find_heavy_openers(opens: DataFrame, min_share: float) -> DataFrame:
    """Return users who account for at least `min_share` of all open rows, with their row counts.

    A frequent-items sketch finds a superset of these users in one scan. A second scan counts only
    those candidates, so the long tail of ordinary users is never shuffled.
    """
    if not 2e-4 <= min_share <= 1:
        raise ValueError("share must lie from 0.0002 to 1")
    user_ids = opens.select("user_id").filter("user_id IS NOT NULL")
    # One sketch per core keeps the final merge small, regardless of the number of input files.
    num_cores = opens.sparkSession.sparkContext.defaultParallelism
    sketch = user_ids.coalesce(num_cores).freqItems(["user_id"], min_share / 2)
    # The sketch holds at most 2 / min_share users, which bounds the broadcast size.
    candidates = broadcast(sketch.select(explode(sketch.columns[0]).alias("user_id")))
    # Non-candidates are grouped under a null user_id, so they still count toward the total.
    total_rows = F.sum("estimated_rows").over(Window.partitionBy())
    return (
        user_ids.toDF("reader")
        .join(candidates, col("reader") == col("user_id"), "left")
        .groupBy("user_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("share", col("estimated_rows") / total_rows)
        .filter(isnotnull("user_id") & (col("share") >= min_share))
        .drop("share")
    )
