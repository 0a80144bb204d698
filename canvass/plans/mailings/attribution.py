"""Last-touch and multi-touch attribution of donations to previously opened mailings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    floor,
    lit,
    make_dt_interval,
    struct,
    unix_date,
    when,
)

from canvass.functions.numbers import total
from canvass.functions.times import day_of, epoch_micros, seconds_between
from canvass.operators.as_of import as_of_join
from canvass.operators.grouping import union_by_name
from canvass.operators.ordering import Ordering
from canvass.operators.skew import lookup_join
from canvass.plans.fundraising.payments import (
    filter_completed_orders,
    aggregate_order_payments,
)
from canvass.session import materialize

# Smoothing prior: each mailing's effect includes this many pseudo-opens at the global mean rate.
PRIOR_OPENS = 50

# Length of an era (time bucket), in decay time constants. Exponential weights across two eras fit
# in a double, and an open one full era older than another has a relative weight below
# double-precision epsilon.
_ERA_LENGTH = 200
_MICROS_PER_DAY = 86_400 * 10**6

_TOUCHPOINT_COLUMNS = ["created_at", "mailing_id", "user_id"]


def attribute_to_last_open(
    orders: DataFrame, opens: DataFrame, lookback_days: int
) -> DataFrame:
    """Match each completed order to its user's latest mailing open in the lookback window."""
    orders = filter_completed_orders(orders).selectExpr(
        "id AS order_id", "total", "user_id", "created_at"
    )
    candidates = _find_candidate_opens(orders, opens, lookback_days)
    is_within_lookback = col("open.created_at") >= col("created_at") - make_dt_interval(
        lit(lookback_days)
    )
    return (
        as_of_join(orders, candidates, "user_id", "created_at", "open")
        .withColumn("open", when(is_within_lookback, col("open")))
        .select(
            "order_id",
            "total",
            col("open.id").alias("open_id"),
            "open.mailing_id",
            seconds_between("open.created_at", "created_at").alias("seconds_before"),
        )
    )


def compute_multi_touch_credit(
    orders: DataFrame,
    transactions: DataFrame,
    opens: DataFrame,
    fade_days: float,
    tolerance: float,
) -> DataFrame:
    """Attribute each paid order across its donor's preceding opens and aggregate by mailing.

    Every open, including repeats, is modelled as generating gifts at a rate that decays
    exponentially with time constant `fade_days` and integrates to its mailing's effect,
    `gifts_per_open`. Each gift is allocated in proportion to those rates. Expectation-maximisation
    alternates between allocating gifts and re-estimating effects until the relative change in
    credit falls below `tolerance`.

    Credited revenue sums to total revenue. Gifts with no preceding open get a null `mailing_id`.
    """
    if fade_days <= 0 or not 0 < tolerance <= 1:
        raise ValueError("fade_days must be positive, and tolerance within 0 to 1")
    opens = opens.select("id", *_TOUCHPOINT_COLUMNS).dropna(subset=_TOUCHPOINT_COLUMNS)
    touchpoints = _build_touchpoints(
        aggregate_order_payments(orders, transactions), opens
    )
    bucketed_touchpoints = _bucket_by_era(
        touchpoints.filter("mailing_id IS NOT NULL"), fade_days
    )
    timeline = materialize(_merge_touchpoints_between_gifts(bucketed_touchpoints))
    ordering = _fit_time_ordering(timeline)
    effects = materialize(_count_openers_and_opens(opens)).withColumns(
        {"credited_donations": lit(0.0), "gifts_per_open": lit(1.0)}
    )
    relative_change = 1.0
    while relative_change >= tolerance:
        effects, relative_change = _update_effects(
            effects, _allocate_credit(timeline, ordering, effects)
        )
    unattributed_gifts = touchpoints.filter("mailing_id IS NULL").select(
        col("gifts").cast("double").alias("credited_donations"),
        col("revenue").alias("credited_revenue"),
    )
    return union_by_name(effects, unattributed_gifts)


def _find_candidate_opens(
    orders: DataFrame, opens: DataFrame, lookback_days: int
) -> DataFrame:
    """Prefilter opens to those dated near an order by the same user, returning each as a struct.

    Dates are bucketed into periods of `lookback_days`, so a candidate must fall in the order's
    period or the previous one.
    """
    period = floor(unix_date(day_of("created_at")) / max(lookback_days, 1))
    order_periods = orders.select("user_id", period.alias("ordered_in")).distinct()
    lookback_periods = array(col("ordered_in") - 1, "ordered_in")
    # Spark estimates size from the compressed orders and would otherwise broadcast millions of keys.
    join_keys = order_periods.select(
        "user_id", explode(lookback_periods).alias("period")
    ).hint("shuffle_hash")
    return (
        opens.filter("mailing_id IS NOT NULL")
        .withColumn("period", period)
        .join(join_keys, ["user_id", "period"], "left_semi")
        .select(
            "user_id",
            "created_at",
            struct("created_at", "id", "mailing_id").alias("open"),
        )
    )


def _count_openers_and_opens(opens: DataFrame) -> DataFrame:
    """Count distinct openers and opens per mailing, separately so that no task holds both sets."""
    opener_counts = opens.groupBy("mailing_id").agg(
        count_distinct("user_id").alias("openers")
    )
    open_counts = opens.distinct().groupBy("mailing_id").agg(count("*").alias("opens"))
    return opener_counts.join(open_counts, "mailing_id")


def _build_touchpoints(gifts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return opens up to each donor's last gift, with totals for gifts made before the next open.

    Gifts with no preceding open are aggregated into one additional row with null keys.
    """
    gifts = materialize(gifts.select("user_id", "created_at", "revenue"))
    donors = gifts.groupBy("user_id").agg(F.max("created_at").alias("last_gift_at"))
    donor_opens = materialize(
        lookup_join(opens, donors, ["user_id"])
        .filter("created_at <= last_gift_at")
        .select("id", *_TOUCHPOINT_COLUMNS)
        .distinct()
        .drop("id")
    )
    open_events = donor_opens.withColumn("open", struct(*_TOUCHPOINT_COLUMNS))
    gifts_with_last_open = as_of_join(
        gifts, open_events, "user_id", "created_at", "open"
    )
    return materialize(
        union_by_name(
            donor_opens.withColumn("opens", lit(1)),
            gifts_with_last_open.select("open.*", "revenue"),
        )
        .groupBy(*_TOUCHPOINT_COLUMNS)
        .agg(
            F.sum("opens").alias("opens"),
            count("revenue").alias("gifts"),
            total("revenue").cast("double").alias("revenue"),
        )
    )


def _bucket_by_era(touchpoints: DataFrame, fade_days: float) -> DataFrame:
    """Assign each touchpoint to its own era and the next, adding a `freshness` time-decay weight.

    The copy in the next era has zero gifts and revenue. Weights are relative to the start of the
    era, so they do not depend on later opens.
    """
    scaled_time = epoch_micros("created_at") / (fade_days * _MICROS_PER_DAY)
    source_era = floor(scaled_time / _ERA_LENGTH)

    def zero_outside_source_era(metric: str) -> Column:
        return when(col("era") == source_era, col(metric)).otherwise(0)

    return touchpoints.withColumn(
        "era", explode(array(source_era, source_era + 1))
    ).withColumns(
        {
            "freshness": col("opens") * exp(scaled_time - _ERA_LENGTH * col("era")),
            "gifts": zero_outside_source_era("gifts"),
            "revenue": zero_outside_source_era("revenue"),
        }
    )


def _fit_time_ordering(timeline: DataFrame) -> Ordering:
    return Ordering.fit(timeline, ["user_id", "era"], ["created_at", "mailing_id"])


def _merge_touchpoints_between_gifts(touchpoints: DataFrame) -> DataFrame:
    """Merge a donor's opens of a mailing between consecutive gifts, keeping the latest timestamp.

    These opens have the same effect and receive credit for the same gifts, so only their total
    `freshness` matters. Touchpoints with no subsequent gift in their era receive no credit there
    and are dropped.
    """
    converting_open_time = when(col("gifts") > 0, col("created_at"))
    return (
        _fit_time_ordering(touchpoints)
        .with_next(touchpoints, converting_open_time, "next_gift")
        .withColumn("next_gift", coalesce(converting_open_time, "next_gift"))
        .filter("next_gift IS NOT NULL")
        .groupBy("user_id", "era", "next_gift", "mailing_id")
        .agg(
            F.max("created_at").alias("created_at"),
            *(F.sum(name).alias(name) for name in ("freshness", "gifts", "revenue")),
        )
        .drop("next_gift")
    )


def _allocate_credit(
    timeline: DataFrame, ordering: Ordering, effects: DataFrame
) -> DataFrame:
    """Compute each touchpoint's credit from its donor's subsequent gifts (E-step).

    All opens decay at the same rate, so their relative weights change only when a new open occurs.
    Forward and backward cumulative sums can therefore replace a pairwise join of gifts and opens.
    """
    df = lookup_join(
        timeline, effects.select("mailing_id", "gifts_per_open"), ["mailing_id"]
    )
    df = df.withColumn("pull", col("gifts_per_open") * col("freshness"))
    weight = col("pull")
    df = ordering.with_total_before(df, weight, "earlier_pull")
    credit_columns = []
    for metric in ("gifts", "revenue"):
        credit_per_weight = col(metric) / (weight + col("earlier_pull"))
        df = ordering.with_total_after(df, credit_per_weight, f"later_{metric}")
        credit_columns.append(
            (weight * (credit_per_weight + col(f"later_{metric}"))).alias(metric)
        )
    return df.select("mailing_id", *credit_columns)


def _update_effects(effects: DataFrame, credits: DataFrame) -> tuple[DataFrame, float]:
    """Re-estimate mailing effects (M-step) and return them with the relative change in credit."""
    previous_totals = effects.selectExpr(
        "mailing_id", "openers", "opens", "credited_donations AS earlier"
    )
    updated_totals = materialize(
        union_by_name(previous_totals, credits)
        .groupBy("mailing_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("openers", "opens", "earlier")),
            total("gifts").alias("credited_donations"),
            total("revenue").alias("credited_revenue"),
        )
    )
    gifts = col("credited_donations")
    opens = col("opens")
    sum_exprs = map(total, (gifts, opens, F.abs(gifts - col("earlier"))))
    total_gifts, total_opens, absolute_change = updated_totals.agg(*sum_exprs).first()
    smoothed_effect = (gifts + PRIOR_OPENS * total_gifts / max(total_opens, 1)) / (
        opens + PRIOR_OPENS
    )
    return updated_totals.drop("earlier").withColumn(
        "gifts_per_open", smoothed_effect
    ), absolute_change / (total_gifts or 1)
