"""Approximate counts of distinct email openers, using mergeable HyperLogLog sketches.

Opens are aggregated into fixed-size sketches in a single scan. Rolling windows and pairwise
overlaps are then computed from the sketches, without shuffling the raw opens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
)

from canvass.functions.times import month_start, week_start
from canvass.plans.mailings.sends import FULL_SEND
from canvass.session import get_shuffle_partitions

# HyperLogLog sketches with 2**15 registers take 32 KB, and have a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_weekly_reach(opens: DataFrame, trailing_weeks: int) -> DataFrame:
    """Estimate distinct openers per week and over the `trailing_weeks` ending with that week."""
    weekly_sketches = (
        opens.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(week_start("created_at").alias("week"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
    )
    current_week_openers = when(col("age") == 0, hll_sketch_estimate("readers"))
    return (
        weekly_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_weeks - 1)))
        )
        .groupBy(date_add("week", col("age") * 7).alias("week_start"))
        .agg(
            F.max(current_week_openers).alias("weekly_openers"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("trailing_openers"),
        )
        .filter("weekly_openers IS NOT NULL")
    )


def estimate_same_month_overlap(mailings: DataFrame, opens: DataFrame) -> DataFrame:
    """Estimate the union and intersection of openers for each pair of full sends in a month.

    The self-join is intentional: the report has one row per pair, so its size depends on the
    number of mailings per month, not on the number of opens.
    """
    full_sends = mailings.filter(col("expected_send_count") >= FULL_SEND).select(
        col("id").alias("mailing_id"), month_start("created_at").alias("month")
    )
    sketches = (
        opens.filter("user_id IS NOT NULL")
        .groupBy("mailing_id")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
    )
    pairs = full_sends.join(full_sends.toDF("other_id", "month"), "month")
    union_size = col("either_openers")
    overlap = (
        hll_sketch_estimate("readers")
        + hll_sketch_estimate("other_readers")
        - union_size
    )
    # Repartition the ID pairs first so that no single task merges all sketches of a busy month.
    return (
        pairs.filter("mailing_id < other_id")
        .repartition(get_shuffle_partitions(opens.sparkSession), "mailing_id")
        .join(sketches, "mailing_id")
        .join(sketches.toDF("other_id", "other_readers"), "other_id")
        .withColumn("merged", hll_union("readers", "other_readers"))
        .withColumn("either_openers", hll_sketch_estimate("merged"))
        .withColumn("both_openers", least(greatest(overlap, lit(0)), union_size))
        .select("mailing_id", "other_id", "either_openers", "both_openers")
    )
