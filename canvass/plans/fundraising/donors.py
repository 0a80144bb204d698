"""Donor-level scores and segments for targeting fundraising appeals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

from canvass.functions.times import epoch_micros, in_year, timestamp_ntz_lit
from canvass.operators.ordering import Ordering
from canvass.plans.fundraising.payments import (
    filter_dated_transactions,
    compute_donor_totals,
)
from canvass.session import materialize

SCORE_LEVELS = 5


def compute_rfm_scores(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score each donor from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is based on the fraction of donors with a strictly smaller value. Scores are
    monotonic, so each level is defined by its minimum value. These exact thresholds come from a
    cumulative count over distinct values, which avoids both a global sort of donors and a skewed
    join on common values.
    """
    donors = materialize(
        compute_donor_totals(orders, filter_dated_transactions(transactions))
    )
    measures = {
        "recency_score": epoch_micros("last_paid_at"),
        "frequency_score": col("payments"),
        "monetary_score": (col("revenue") * 100).cast("bigint"),
    }
    values = donors.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    value_counts = values.groupBy("measure", "value").agg(count("*").alias("donors"))
    ordering = Ordering.fit(values, ["measure"], ["value"])
    donor_count = donors.agg(count("*")).scalar()
    level = call_function("div", col("smaller") * SCORE_LEVELS, donor_count) + 1
    # Safe to collect: at most one row per measure and level.
    thresholds = (
        ordering.with_total_before(value_counts, "donors", "smaller")
        .withColumn("level", level)
        .groupBy("measure", "level")
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_column(measure: str) -> Column:
        score = lit(1)
        for row in sorted(row for row in thresholds if row.measure == measure):
            score = when(measures[measure] >= row.lowest, row.level).otherwise(score)
        return score

    return donors.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )


def find_lapsed_donors(
    orders: DataFrame, transactions: DataFrame, opens: DataFrame, year: int
) -> DataFrame:
    """Return donors who last paid in `year`, with that year's revenue and their last open time."""
    recent_transactions = transactions.filter(
        col("created_at") >= timestamp_ntz_lit(datetime(year, 1, 1))
    )
    last_opens = opens.groupBy("user_id").agg(F.max("created_at").alias("last_open_at"))
    return (
        compute_donor_totals(orders, recent_transactions)
        .filter(in_year("last_paid_at", year))
        .join(last_opens, "user_id", "left")
        .selectExpr(
            "user_id", f"revenue AS revenue_{year}", "last_paid_at", "last_open_at"
        )
    )
