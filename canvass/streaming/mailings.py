"""Streaming metrics for mailings: opens, open-to-action attribution and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct

from canvass.functions.numbers import sum_money
from canvass.functions.times import day_of, hour_start, seconds_between
from canvass.operators.grouping import union_by_name
from canvass.operators.skew import pair_join, with_keys_of
from canvass.plans.fundraising.payments import (
    filter_completed_orders,
    filter_dated_transactions,
    aggregate_order_payments,
    with_mailing_id,
)
from canvass.plans.mailings.sends import opens_and_openers
from canvass.session import cached, materialize
from canvass.sources.tables import SCHEMAS
from canvass.streaming.base import StreamJob
from canvass.streaming.storage import BatchFolders, EventHistory, KeyedTable


class HourlyOpens(StreamJob):
    """Count distinct opens and openers per mailing and hour.

    Duplicate opens share a timestamp, so recomputing only the mailings and hours affected by a
    batch gives exact counts, no matter how late a duplicate arrives.
    """

    _SCHEMA = (
        "mailing_id bigint, hour_start timestamp_ntz, opens bigint, openers bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._opens = EventHistory(spark, f"{folder}/opens", SCHEMAS["core_open"])
        keys = ["mailing_id", "hour_start"]
        self._table = KeyedTable(spark, f"{folder}/hours", self._SCHEMA, keys)

    def prepare(self, opens: DataFrame) -> DataFrame:
        return opens.filter("created_at IS NOT NULL")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidates, in_overlap = self._opens.take_in(batch, batch_id)
        keys = ["mailing_id", "hour_start"]
        is_new = col("batch") == batch_id
        opens_with_hour = candidates.withColumn("hour_start", hour_start("created_at"))
        new_opens = opens_with_hour.filter(is_new)
        existing_opens = opens_with_hour.filter(~is_new)
        # All new opens are included, so only the existing ones need filtering by key.
        with cached(
            new_opens.filter(in_overlap).select(keys).distinct()
        ) as affected_keys:
            opens = union_by_name(
                new_opens, with_keys_of(existing_opens, affected_keys, keys)
            )
            self._table.merge(opens_and_openers(opens, keys), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class OpenToAction(StreamJob):
    """Join opens to completed actions for the same user and mailing within the following hour.

    A pair is appended by the first batch in which both events are available, regardless of arrival
    order. Only the batch's users and mailings are looked up, and two previously seen events are
    never joined again.
    """

    _COLUMNS = ("id", "user_id", "mailing_id", "created_at")
    _EVENTS = f"kind string, {SCHEMAS['core_open']}"
    _SCHEMA = (
        "open_id bigint, action_id bigint, user_id bigint, mailing_id bigint, "
        "seconds_between bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = EventHistory(spark, f"{folder}/events", self._EVENTS)
        self._pairs = BatchFolders(spark, f"{folder}/pairs", self._SCHEMA)

    def prepare(self, opens: DataFrame, actions: DataFrame) -> DataFrame:
        return union_by_name(
            opens.selectExpr("'open' AS kind", *self._COLUMNS),
            actions.filter("status = 'complete'").selectExpr(
                "'action' AS kind", *self._COLUMNS
            ),
        ).dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidates, in_overlap = self._events.take_in(batch, batch_id, margin=1)
        # A new pair needs either a new action or a new open near an earlier batch's action.
        may_match = (col("batch") == batch_id) & (
            (col("kind") == "action") | in_overlap
        )
        candidates = with_keys_of(
            candidates, candidates.filter(may_match), ["user_id", "mailing_id"]
        )
        is_new = (F.min("batch") == batch_id).alias("is_new")
        with cached(candidates.groupBy("kind", *self._COLUMNS).agg(is_new)) as events:
            self._pairs.write(_join_new_events_within_hour(events), batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()


class MailingRevenue(StreamJob):
    """Aggregate payments per mailing and day using a stream-static join.

    Each batch of transactions is aggregated per order, joined to the static orders and actions,
    and then added to the stored totals.
    """

    _SCHEMA = (
        "mailing_id bigint, paid_day date, payments bigint, revenue decimal(22,2), "
        "highest_donation decimal(12,2)"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        aggregates = [
            F.sum("payments").alias("payments"),
            sum_money("revenue").alias("revenue"),
            F.max("highest_donation").alias("highest_donation"),
        ]
        keys = ["mailing_id", "paid_day"]
        self._table = KeyedTable(
            spark, f"{folder}/days", self._SCHEMA, keys, totals=aggregates
        )
        self._orders: DataFrame | None = None

    def prepare(
        self, transactions: DataFrame, orders: DataFrame, actions: DataFrame
    ) -> DataFrame:
        # Materialize once at startup to avoid rejoining orders and actions in every batch.
        attributed_orders = with_mailing_id(filter_completed_orders(orders), actions)
        self._orders = materialize(
            attributed_orders.select("id", "status", "mailing_id")
        )
        return filter_dated_transactions(transactions)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        payments = aggregate_order_payments(
            self._orders, batch, by=[day_of("paid_at").alias("paid_day")]
        )
        self._table.merge(
            payments.withColumnRenamed("highest", "highest_donation"), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _join_new_events_within_hour(events: DataFrame) -> DataFrame:
    """Return the open-action pairs in which at least one event has `is_new` set.

    The hour bucket is part of the join key, so a highly active user's opens are compared only with
    actions in the same or next hour. The open's `is_new` flag is also part of the key, so a
    previously seen action matches only new opens.
    """
    join_keys = ["user_id", "mailing_id", "hour", "is_new"]
    one_hour = expr("INTERVAL 1 HOUR")
    event = struct("id", "created_at")
    events_with_hour = events.withColumn("hour", hour_start("created_at"))
    opens = events_with_hour.filter("kind = 'open'").select(
        *join_keys, event.alias("open")
    )
    actions = (
        events_with_hour.filter("kind = 'action'")
        .withColumn("hour", explode(array("hour", col("hour") - one_hour)))
        .withColumn(
            "is_new", expr("explode(IF(is_new, array(true, false), array(true)))")
        )
        .select(*join_keys, event.alias("action"))
    )
    opened_at = col("open.created_at")
    acted_at = col("action.created_at")
    return (
        pair_join(opens, actions, join_keys)
        .filter(acted_at.between(opened_at, opened_at + one_hour))
        .select(
            col("open.id").alias("open_id"),
            col("action.id").alias("action_id"),
            "user_id",
            "mailing_id",
            seconds_between(opened_at, acted_at).alias("seconds_between"),
        )
    )
