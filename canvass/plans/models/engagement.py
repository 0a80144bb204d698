"""Inactivity risk scoring and supporter segmentation."""

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    expr,
    get,
    isnotnull,
    lit,
    log1p,
    when,
)

from canvass.functions.times import (
    days_between,
    in_time_range,
    timestamp_ntz_lit,
    shift_months,
)
from canvass.operators.grouping import union_by_name
from canvass.plans.fundraising.payments import filter_completed_orders
from canvass.plans.models.training import fit_logistic_regression, with_feature_vector
from canvass.session import materialize
from canvass.sources.crm import Crm

# A reader is active if they have an open within this many days before the cutoff.
READER_LOOKBACK_DAYS = 180

_RISK_FEATURES = {
    "log_opens": "ln(prior_opens)",
    "silent_share": f"silent_days / {READER_LOOKBACK_DAYS}",
    # Expected number of opens since the last one, at the reader's historical rate.
    "log_opens_missed": f"ln(1 + prior_opens * silent_days / {READER_LOOKBACK_DAYS})",
}

_COUNT_COLUMNS = ("opens", "actions", "orders")


def score_inactivity_risk(opens: DataFrame, cutoff: datetime, months: int) -> DataFrame:
    """Score each active reader's probability of having no opens in the `months` after the cutoff.

    The model is trained on readers active `months` earlier, whose labels are known by the cutoff.
    """
    train_df = _build_reader_features(
        opens, shift_months(cutoff, -months), until=cutoff
    )
    risk = fit_logistic_regression(train_df, list(_RISK_FEATURES), "went_quiet")
    scoring_df = _build_reader_features(
        opens, cutoff, until=shift_months(cutoff, months)
    )
    return scoring_df.select("user_id", "prior_opens", "went_quiet", risk.alias("risk"))


def cluster_supporters(crm: Crm, num_segments: int) -> DataFrame:
    """Return each user's open, action and order counts, with a k-means segment on the log counts.

    Many users share the same three counts, so the model is fitted on distinct points weighted by
    user count. Segments are numbered from least to most engaged.
    """
    users = materialize(
        union_by_name(
            crm.users.selectExpr("id AS user_id", "true AS has_account"),
            crm.opens.selectExpr("user_id", "id AS opens").distinct(),
            crm.actions.filter("status = 'complete'").selectExpr(
                "user_id", "id AS actions"
            ),
            filter_completed_orders(crm.orders).selectExpr("user_id", "id AS orders"),
        )
        .groupBy("user_id")
        .agg(
            F.max("has_account").alias("known"),
            *(count(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .filter("known")
        .drop("known")
    )
    weighted_points = users.groupBy(*_COUNT_COLUMNS).agg(count("*").alias("users"))
    # Sort so that the seed picks the same initial centroids on every run.
    points = materialize(weighted_points.sortWithinPartitions(*_COUNT_COLUMNS))
    if points.isEmpty():
        return users.withColumn("segment", lit(0))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, weightCol="users", solver="row", maxIter=100, tol=1e-3, seed=1
    )
    model = kmeans.fit(_with_log_features(points))
    engagement_keys = [
        (centroid.sum(), index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(engagement_keys).index(key) for key in engagement_keys])
    segment = get(cluster_ranks, "prediction").alias("segment")
    return model.transform(_with_log_features(users)).select(*users.columns, segment)


def _build_reader_features(
    opens: DataFrame, cutoff: datetime, until: datetime
) -> DataFrame:
    """Build features for readers active at `cutoff`, labelled by inactivity up to `until`."""
    before_cutoff = col("created_at") < timestamp_ntz_lit(cutoff)
    last_open = F.max(when(before_cutoff, col("created_at")))
    return (
        opens.filter(isnotnull("user_id"))
        .filter(
            in_time_range(
                "created_at", cutoff - timedelta(days=READER_LOOKBACK_DAYS), until
            )
        )
        .groupBy("user_id")
        .agg(
            count_distinct(when(before_cutoff, col("id"))).alias("prior_opens"),
            days_between(last_open, timestamp_ntz_lit(cutoff)).alias("silent_days"),
            every(before_cutoff).cast("int").alias("went_quiet"),
        )
        .filter("prior_opens > 0")
        .withColumns({name: expr(formula) for name, formula in _RISK_FEATURES.items()})
    )


def _with_log_features(counts: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": log1p(name) for name in _COUNT_COLUMNS}
    return with_feature_vector(counts.withColumns(log_features), list(log_features))
