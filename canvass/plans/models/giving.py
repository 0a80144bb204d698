"""Donation propensity and next gift amount models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    ln,
    log1p,
    struct,
    when,
    zeroifnull,
)

from canvass.functions.numbers import total
from canvass.functions.times import (
    days_between,
    in_time_range,
    timestamp_ntz_lit,
    shift_months,
)
from canvass.operators.grouping import union_by_name
from canvass.plans.fundraising.payments import filter_completed_orders
from canvass.plans.models.training import fit_linear_regression, fit_logistic_regression
from canvass.session import materialize
from canvass.sources.crm import Crm

# Exponentially decayed event counts: feature name -> (age column, decay time constant in days).
_DECAYED_COUNT_FEATURES = {
    "recent_opens": ("open_age", 30),
    "season_opens": ("open_age", 120),
    "lasting_opens": ("open_age", 1000),
    "season_orders": ("order_age", 120),
    "lasting_orders": ("order_age", 1000),
}

_GIFT_FEATURES = ("usual", "doubt", "doubted_usual")


def score_donation_propensity(crm: Crm, cutoff: datetime, months: int) -> DataFrame:
    """Score each user's probability of donating in the `months` after the cutoff.

    The model is trained on the period of the same length that ends at the cutoff.
    """
    train_df = _build_prospect_features(
        crm, shift_months(cutoff, -months), until=cutoff
    )
    score = fit_logistic_regression(train_df, list(_DECAYED_COUNT_FEATURES), "donated")
    scoring_df = _build_prospect_features(
        crm, cutoff, until=shift_months(cutoff, months)
    )
    return scoring_df.select("user_id", "prior_orders", "donated", score.alias("score"))


def next_gift(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each donor's last gift before the cutoff and their actual and predicted next gift.

    The prediction is the donor's geometric mean gift, shrunk toward the population mean for donors
    with few gifts. The correction is fitted by predicting each donor's last gift from earlier ones.
    """
    before_cutoff = col("created_at") < timestamp_ntz_lit(cutoff)
    gift = struct("created_at", "id", "total")
    donors = materialize(
        filter_completed_orders(orders)
        .filter("total > 0 AND user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max(when(before_cutoff, gift))["total"].alias("last_gift"),
            F.min(when(~before_cutoff, gift))["total"].alias("next_gift"),
            count_if(before_cutoff).alias("gifts"),
            F.sum(when(before_cutoff, ln("total"))).alias("log_sum"),
        )
        .filter("gifts > 0")
    )
    log_sum = col("log_sum")
    gift_count = col("gifts")
    log_last = ln("last_gift")
    train_df = _with_gift_features(
        donors.filter(gift_count > 1), log_sum - log_last, gift_count - 1
    )
    residuals = train_df.withColumn("miss", log_last - col("usual"))
    prediction = exp(
        col("usual") + fit_linear_regression(residuals, _GIFT_FEATURES, "miss")
    )
    return _with_gift_features(donors, log_sum, gift_count).select(
        "user_id", "last_gift", "next_gift", prediction.alias("predicted_gift")
    )


def _build_prospect_features(crm: Crm, cutoff: datetime, until: datetime) -> DataFrame:
    """Build user features as of `cutoff`, labelled by whether the user then donated by `until`."""
    before_cutoff = col("created_at") < timestamp_ntz_lit(cutoff)
    age_days = days_between("created_at", timestamp_ntz_lit(cutoff))
    orders = filter_completed_orders(crm.orders)
    features = [
        log1p(total(exp(-col(age_col) / decay_days))).alias(name)
        for name, (age_col, decay_days) in _DECAYED_COUNT_FEATURES.items()
    ]
    return (
        union_by_name(
            crm.users.filter(before_cutoff).selectExpr(
                "id AS user_id", "true AS has_account"
            ),
            crm.opens.filter(before_cutoff).select(
                "user_id", age_days.alias("open_age")
            ),
            orders.filter(before_cutoff).select("user_id", age_days.alias("order_age")),
            orders.filter(in_time_range("created_at", cutoff, until)).selectExpr(
                "user_id", "1 AS gave"
            ),
        )
        .groupBy("user_id")
        .agg(
            F.max("has_account").alias("has_account"),
            count("order_age").alias("prior_orders"),
            zeroifnull(F.max("gave")).alias("donated"),
            *features,
        )
        .filter("has_account")
    )


def _with_gift_features(
    donors: DataFrame, log_sum: Column, gift_count: Column
) -> DataFrame:
    mean_log = log_sum / gift_count
    inverse_count = 1 / gift_count
    return donors.withColumns(
        dict(zip(_GIFT_FEATURES, (mean_log, inverse_count, mean_log * inverse_count)))
    )
