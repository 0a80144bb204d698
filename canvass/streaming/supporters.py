"""Streaming jobs that maintain tables with one row per supporter."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import StructType

from canvass.functions.times import timestamp_ntz_lit
from canvass.plans.audiences.activity import (
    union_activities,
    activity_kind_at,
    aggregate_time_by_kind,
)
from canvass.plans.replication.reserved import (
    RESERVED_WORDS,
    rename_reserved,
    safe_name,
)
from canvass.sources.stores import quoted
from canvass.streaming.base import StreamJob
from canvass.streaming.storage import KeyedTable


class Replica(StreamJob):
    """Maintain the latest version of each row from a change feed with an arbitrary `schema`.

    The `version` columns determine the latest row, so late, duplicate and out-of-order rows are
    handled correctly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        version_columns: Sequence[str],
        reserved_words: Collection[str] = RESERVED_WORDS,
    ):
        super().__init__(spark, folder)
        self._reserved_words = reserved_words
        safe_names = {name: safe_name(name, reserved_words) for name in schema.names}
        schema_ddl = ", ".join(
            f"{quoted(safe_names[f.name])} {f.dataType.simpleString()}" for f in schema
        )
        self._table = KeyedTable(
            spark,
            f"{folder}/replica",
            schema_ddl,
            [safe_names[key]],
            [safe_names[name] for name in version_columns],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return rename_reserved(feed, self._reserved_words)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class LastActivity(StreamJob):
    """Track each user's first and last activity, and flag inactive users.

    A user is inactive if their last activity precedes `inactive_before`. The flag is computed at
    read time because it can change with the date even when no new rows arrive.
    """

    output_mode = "update"
    _SCHEMA = (
        "user_id bigint, first_active_at timestamp_ntz, last_active_at timestamp_ntz, "
        "last_kind string"
    )

    def __init__(self, spark: SparkSession, folder: str, inactive_before: datetime):
        super().__init__(spark, folder)
        self._inactive_before = inactive_before
        self._table = KeyedTable(spark, f"{folder}/users", self._SCHEMA, ["user_id"])

    def prepare(
        self, actions: DataFrame, opens: DataFrame, orders: DataFrame
    ) -> DataFrame:
        latest_by_kind = aggregate_time_by_kind(F.max, "last")
        return (
            union_activities(actions, opens, orders)
            .groupBy("user_id")
            .agg(F.min("active_at").alias("first_active_at"), *latest_by_kind.values())
            .withColumn("last_active_at", greatest(*latest_by_kind))
            .withColumn("last_kind", activity_kind_at(col("last_active_at"), "last"))
            .drop(*latest_by_kind)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch, batch_id)

    def result(self) -> DataFrame:
        is_inactive = col("last_active_at") < timestamp_ntz_lit(self._inactive_before)
        return self._table.read().withColumn("inactive", is_inactive)
