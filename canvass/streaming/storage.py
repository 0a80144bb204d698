"""Idempotent Parquet sinks for micro-batches.

Each batch writes only to directories named after its id. Spark replays an incomplete batch with the
same id and rows, so a replay overwrites only its own partial output.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, unix_date

from canvass.functions.times import EPOCH, day_of, month_start
from canvass.operators.grouping import last_per_key, union_by_name
from canvass.operators.skew import with_keys_of
from canvass.sources import filesystem
from canvass.sources.stores import create_small_dataframe

# A keyed table above this size is compacted only after MAX_PENDING_CHANGES batches accumulate.
SMALL_TABLE_BYTES = 256 << 20
MAX_PENDING_CHANGES = 20


class BatchFolders:
    """A Parquet table with one partition directory per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, batch bigint"
        self._own = filesystem.ManagedFolders(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting its partition."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._path(batch_id), "overwrite")
        self._own.add(self._path(batch_id))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the ids of committed batches in ascending order."""
        markers = filesystem.glob_paths(self._spark, f"{self._path('*')}/_SUCCESS")
        ids = (int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers)
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        if not batch_ids:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*map(self._path, batch_ids))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids()).drop("batch")

    def size_bytes(self, batch_ids: Sequence[int]) -> int:
        """Return the total on-disk size of the given batches."""
        return sum(
            filesystem.size_bytes(self._spark, self._path(batch_id))
            for batch_id in batch_ids
        )

    def discard_own(self, before: int) -> None:
        """Delete the batches written by this process whose ids are less than `before`."""
        for batch_id in self.batch_ids(before):
            self._own.discard(self._path(batch_id))

    def _path(self, batch_id: int | str) -> str:
        return f"{self._folder}/batch={batch_id}"


class KeyedTable:
    """A table with one row per key, maintained by upserting each batch.

    For duplicate keys, the row with the highest `version` columns is kept, and ties go to the later
    batch. If `totals` is given, the rows are combined using those aggregates instead.

    Small tables are rewritten on every batch. For large tables, batches are stored as changes and
    merged on read until enough accumulate for compaction, which avoids rewriting the whole table
    for a small batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        totals: Sequence[Column] = (),
    ):
        self._full = BatchFolders(spark, f"{folder}/full", schema)
        self._changes = BatchFolders(spark, f"{folder}/changes", schema)
        self._keys = list(keys)
        self._version = version
        self._totals = totals

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which may contain duplicate keys."""
        updates = df.withColumn("batch", lit(batch_id))
        snapshot_ids, change_ids = self._parts(before=batch_id)
        if (
            self._full.size_bytes(snapshot_ids) > SMALL_TABLE_BYTES
            and len(change_ids) < MAX_PENDING_CHANGES
        ):
            self._changes.write(self._one_per_key(updates), batch_id)
            return
        self._full.write(
            self._one_per_key(
                union_by_name(self._stored(snapshot_ids, change_ids), updates)
            ),
            batch_id,
        )
        # Retain the previous snapshot and its changes for batch replay and in-flight reads.
        for snapshot_id in snapshot_ids:
            self._full.discard_own(before=snapshot_id)
            self._changes.discard_own(before=snapshot_id)

    def read(self) -> DataFrame:
        """Return the current row for each key, aggregating only the keys with pending changes."""
        snapshot_ids, change_ids = self._parts()
        snapshot = self._full.read_batches(snapshot_ids)
        if not change_ids:
            return snapshot.drop("batch")
        changes = self._changes.read_batches(change_ids)
        unchanged_rows = with_keys_of(snapshot, changes, self._keys, "left_anti").drop(
            "batch"
        )
        affected_rows = union_by_name(
            with_keys_of(snapshot, changes, self._keys), changes
        )
        return unchanged_rows.unionByName(self._one_per_key(affected_rows))

    def look_up(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Return the rows for `lookup_keys` as they were before batch `before`, even on replay.

        `lookup_keys` should be a cached or materialized DataFrame.
        """
        stored_rows = self._stored(*self._parts(before))
        return self._one_per_key(with_keys_of(stored_rows, lookup_keys, self._keys))

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot's batch id, if any, and the ids of later change batches."""
        snapshot_ids = self._full.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _stored(
        self, snapshot_ids: Sequence[int], change_ids: Sequence[int]
    ) -> DataFrame:
        snapshot = self._full.read_batches(snapshot_ids)
        return (
            union_by_name(snapshot, self._changes.read_batches(change_ids))
            if change_ids
            else snapshot
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self._totals:
            return df.groupBy(self._keys).agg(*self._totals)
        return last_per_key(df, self._keys, [*self._version, "batch"]).drop("batch")


class EventHistory:
    """The full event history, partitioned by the month of `created_at` and sorted by day.

    Reads list only the relevant month partitions and use data skipping to find the requested days
    within the files, so the cost of a batch does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, day date, month date, batch bigint"

    def take_in(
        self, events: DataFrame, batch_id: int, margin: int = 0
    ) -> tuple[DataFrame, Column]:
        """Write a batch, then return all events within `margin` days and an overlap predicate.

        The predicate matches the days in this batch that may have events from earlier batches
        within the margin. It is derived from the existing month partitions, without scanning data.
        A replayed batch also sees its own partitions, which only widens the overlap.
        """
        existing_partitions = self._month_folders()
        days = self.add(events, batch_id)
        overlap_days = [
            day
            for day in days
            if _filter_month_folders(_expand_days([day], margin), existing_partitions)
        ]
        return self.on_days(days, margin), _day_predicate(overlap_days)

    def add(self, events: DataFrame, batch_id: int) -> list[date]:
        """Write a batch and return its distinct event dates. `created_at` must not be null."""
        observation = Observation()
        (
            events.withColumn("day", day_of("created_at"))
            .observe(observation, collect_set(unix_date("day")).alias("days"))
            .withColumns({"month": month_start("day"), "batch": lit(batch_id)})
            .sortWithinPartitions("month", "batch", "day")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._folder, "overwrite", partitionBy=["month", "batch"])
        )
        return [
            EPOCH.date() + timedelta(days=epoch_day)
            for epoch_day in observation.get["days"]
        ]

    def on_days(self, days: Iterable[date], margin: int = 0) -> DataFrame:
        """Read the events within `margin` days of the given dates, including the `batch` column."""
        days = _expand_days(days, margin)
        partition_dirs = _filter_month_folders(days, self._month_folders())
        if not partition_dirs:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*partition_dirs).filter(_day_predicate(days))

    def _month_folders(self) -> list[str]:
        return filesystem.glob_paths(self._spark, f"{self._folder}/month=*")


def _expand_days(days: Iterable[date], margin: int) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin, margin + 1)
    }
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


def _filter_month_folders(
    days: Iterable[date], month_folders: Iterable[str]
) -> list[str]:
    partition_names = tuple({f"month={day.replace(day=1)}" for day in days})
    return [folder for folder in month_folders if folder.endswith(partition_names)]


def _day_predicate(days: Iterable[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"day IN ({date_literals})") if date_literals else lit(False)
