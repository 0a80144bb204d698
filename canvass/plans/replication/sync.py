"""Full refresh, append and incremental table syncs, with pre-sync validation.

Only counts and maximum values are collected to plan a sync; row data stays on the executors.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from canvass.operators.grouping import union_by_name
from canvass.operators.skew import with_keys_of
from canvass.plans.replication.config import SyncSpec
from canvass.plans.replication.reserved import (
    RESERVED_WORDS,
    rename_reserved,
    safe_name,
)
from canvass.session import run_in_parallel, materialize
from canvass.sources.stores import (
    TableStats,
    TableLayout,
    Source,
    Store,
    compute_bucket_count,
    quoted,
    filter_at_or_after,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "entry_no int, source string, destination string, sync_type string, status string, "
    "outcome string, source_rows bigint, rows_before bigint, rows_applied bigint, "
    "rows_after bigint, difference bigint, rows_removed bigint"
)

# Session config: approximate number of rows per key range when partitioning an upsert target.
ROWS_PER_RANGE_SETTING = "spark.canvass.sync.rowsPerRange"
_DEFAULT_ROWS_PER_RANGE = 10_000_000
_MAX_RANGES = 10_000


class SyncOutcome(StrEnum):
    """The write a sync performed, or the reason it made no changes."""

    FULL_COPY = "full_copy"
    APPENDED = "appended"
    UPSERTED = "upserted"
    SOURCE_MISSING = "source_missing"
    SOURCE_EMPTY = "source_empty"
    REPEATED_KEY = "repeated_key"
    DESTINATION_AHEAD = "destination_ahead"
    IN_SYNC = "in_sync"

    @property
    def status(self) -> str:
        """The summary status: 'synced', 'skipped' or 'refused'."""
        statuses = {
            SyncOutcome.SOURCE_MISSING: "skipped",
            SyncOutcome.REPEATED_KEY: "refused",
        }
        return statuses.get(self, "synced")


@dataclass(frozen=True)
class SyncResult:
    """The outcome of a sync, with source and destination row counts if the source exists."""

    spec: SyncSpec
    outcome: SyncOutcome
    source_rows: int | None = None
    rows_before: int | None = None
    rows_applied: int | None = None
    rows_after: int | None = None
    rows_removed: int = 0

    @property
    def difference(self) -> int | None:
        """Source minus destination row count. Deletes without a tombstone show up here."""
        return None if self.source_rows is None else self.source_rows - self.rows_after


class DuplicateKeyError(ValueError):
    """Raised before any data is written when the source contains duplicate keys."""

    def __init__(self, result: SyncResult):
        super().__init__(f"Values of {result.spec.key} repeat in {result.spec.source}")
        self.result = result


class Replicator:
    """Syncs tables one way between two stores. Swap the stores to reverse the direction."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        destination: Store,
        reserved_words: Collection[str] = RESERVED_WORDS,
    ):
        self.spark = spark
        self.source = source
        self.destination = destination
        self.reserved_words = reserved_words

    def sync(self, spec: SyncSpec) -> SyncResult:
        """Sync one table, then compare row counts. This operation is idempotent."""
        if not self.source.exists(spec.source):
            logger.warning("Skipping %s: no such source table", spec.source)
            return SyncResult(spec, SyncOutcome.SOURCE_MISSING)

        watermark_col = spec.sortkey if spec.type == "incremental" else None
        source_stats = self.source.extent(spec.source, watermark_col)
        dest_stats = None
        if self.destination.exists(spec.destination):
            dest_stats = self.destination.extent(
                spec.destination, self._renamed(watermark_col)
            )
        rows_before = dest_stats.rows if dest_stats else 0

        outcome = self._reason_to_stop(spec, source_stats, dest_stats)
        if spec.deletes and outcome is not SyncOutcome.REPEATED_KEY:
            rows_applied, rows_removed = self._merge_with_deletes(
                spec, source_stats, dest_stats, outcome is None
            )
            rows_after = self.destination.extent(spec.destination).rows
            outcome = SyncOutcome.UPSERTED if rows_removed or not outcome else outcome
            result = SyncResult(
                spec,
                outcome,
                source_stats.rows,
                rows_before,
                rows_applied,
                rows_after,
                rows_removed,
            )
        elif outcome:
            result = SyncResult(
                spec, outcome, source_stats.rows, rows_before, 0, rows_before
            )
        else:
            outcome, rows_applied, rows_after = self._write(
                spec, source_stats, dest_stats
            )
            result = SyncResult(
                spec, outcome, source_stats.rows, rows_before, rows_applied, rows_after
            )

        if outcome is SyncOutcome.REPEATED_KEY:
            raise DuplicateKeyError(result)
        level = logging.WARNING if result.difference else logging.INFO
        message = "%s: %s; source rows minus destination rows: %d"
        logger.log(level, message, spec.destination, outcome, result.difference)
        return result

    def sync_all(
        self, specs: Sequence[SyncSpec], keep_going: bool = False, max_workers: int = 4
    ) -> list[SyncResult]:
        """Run all syncs, in parallel across destinations, and return the results in input order.

        Specs with the same destination run sequentially. With `keep_going`, a duplicate key error
        is reported in that sync's result instead of failing the run.
        """
        results = {}

        def sync_sequentially(indices: Sequence[int]) -> None:
            for index in indices:
                try:
                    results[index] = self.sync(specs[index])
                except DuplicateKeyError as error:
                    if not keep_going:
                        raise
                    logger.error("%s", error)
                    results[index] = error.result

        queues = defaultdict(list)
        for index, spec in enumerate(specs):
            queues[spec.destination.lower()].append(index)
        run_in_parallel(
            self.spark,
            [partial(sync_sequentially, queue) for queue in queues.values()],
            max_workers,
        )
        return [results[index] for index in range(len(specs))]

    def _reason_to_stop(
        self, spec: SyncSpec, source: TableStats, dest_stats: TableStats | None
    ) -> SyncOutcome | None:
        if spec.type == "full_refresh":
            return None
        if dest_stats and source.rows == 0:
            return SyncOutcome.SOURCE_EMPTY
        if spec.distinct_check and self.source.has_repeated_keys(spec.source, spec.key):
            return SyncOutcome.REPEATED_KEY
        if dest_stats is None or dest_stats.largest is None or source.largest is None:
            return None
        if dest_stats.largest == source.largest:
            return SyncOutcome.IN_SYNC
        return (
            SyncOutcome.DESTINATION_AHEAD
            if dest_stats.largest > source.largest
            else None
        )

    def _write(
        self, spec: SyncSpec, source: TableStats, dest_stats: TableStats | None
    ) -> tuple[SyncOutcome, int, int]:
        """Write to the destination and return `(outcome, rows_applied, rows_after)`."""
        store = self.destination
        table = spec.destination
        key = self._renamed(spec.key)
        source_df = rename_reserved(self.source.read(spec.source), self.reserved_words)
        layout = self._layout(spec, source)

        if dest_stats is None or spec.type == "full_refresh":
            overwrite = (
                store.refill
                if dest_stats and spec.if_exists == "truncate"
                else store.replace
            )
            overwrite(table, source_df, layout)
            rows_after = store.extent(table).rows
            return SyncOutcome.FULL_COPY, rows_after, rows_after

        if spec.type == "append":
            store.append_new(table, source_df, key, layout)
            rows_after = store.extent(table).rows
            return SyncOutcome.APPENDED, rows_after - dest_stats.rows, rows_after

        # The high-water mark is inclusive because more rows may have changed at that timestamp.
        # Materialize the changes so concurrent source writes cannot make the merge inconsistent.
        changes_df = materialize(
            filter_at_or_after(source_df, layout.sortkey, dest_stats.largest)
        )
        rows_applied = changes_df.count()
        if rows_applied:
            store.upsert(table, changes_df, key, layout)
        return SyncOutcome.UPSERTED, rows_applied, store.extent(table).rows

    def _merge_with_deletes(
        self,
        spec: SyncSpec,
        source: TableStats,
        dest_stats: TableStats | None,
        is_behind: bool,
    ) -> tuple[int, int]:
        """Apply upserts and tombstones in one write and return `(rows_applied, rows_removed)`.

        A key is deleted if its tombstone is no older than the version that would otherwise remain.
        """
        store = self.destination
        table = spec.destination
        key = self._renamed(spec.key)
        source_df = rename_reserved(self.source.read(spec.source), self.reserved_words)
        layout = self._layout(spec, source)
        pending_df = filter_at_or_after(
            source_df, layout.sortkey, dest_stats and dest_stats.largest
        )
        changes_df = materialize(pending_df if is_behind else source_df.limit(0))
        tombstones = self.source.read(spec.deletes)
        tombstones = tombstones.select(
            quoted(spec.deleted_key), quoted(spec.deleted_at)
        )
        tombstones = materialize(
            tombstones.toDF("key", "deleted_at").filter("key IS NOT NULL")
        )

        def get_tombstoned_versions(df: DataFrame, is_new: bool) -> DataFrame:
            version = expr(
                f"struct({is_new} AS is_new, {quoted(layout.sortkey)} AS at)"
            )
            return with_keys_of(
                df.select(quoted(key), version).toDF("key", "v"), tombstones, ["key"]
            )

        existing_df = store.read(table) if dest_stats else changes_df.limit(0)
        deletes_df = materialize(
            union_by_name(
                tombstones,
                get_tombstoned_versions(changes_df, True),
                get_tombstoned_versions(existing_df, False),
            )
            .groupBy("key")
            .agg(
                expr("max(v) AS kept"),
                expr("max(deleted_at) AS deleted_at"),
                expr("count_if(NOT v.is_new) AS stored_rows"),
            )
            .filter("kept IS NOT NULL AND (kept.at IS NULL OR kept.at <= deleted_at)")
        )
        deleted_keys = deletes_df.select("key").toDF(key)
        upserts_df = changes_df.join(deleted_keys, key, "left_anti").select(
            *map(quoted, changes_df.columns)
        )
        rows_applied = upserts_df.count()
        rows_removed = deletes_df.agg(F.sum("stored_rows")).first()[0] or 0
        if dest_stats is None:
            store.replace(table, upserts_df, layout)
        elif rows_applied or rows_removed:
            store.upsert(table, upserts_df, key, layout, removed=deleted_keys)
        return rows_applied, rows_removed

    def _layout(self, spec: SyncSpec, source: TableStats) -> TableLayout:
        distkey = self._renamed(spec.distkey)
        sortkey = self._renamed(spec.sortkey)
        num_ranges = 1
        rows_per_range = int(
            self.spark.conf.get(ROWS_PER_RANGE_SETTING, str(_DEFAULT_ROWS_PER_RANGE))
        )
        if spec.type == "incremental" and source.rows >= 2 * rows_per_range:
            distkey = distkey or self._renamed(spec.key)
            num_ranges = min(source.rows // rows_per_range, _MAX_RANGES)
        return TableLayout(
            distkey,
            sortkey,
            compute_bucket_count(source.rows // num_ranges),
            ranges=num_ranges,
        )

    def _renamed(self, column: str | None) -> str | None:
        return column and safe_name(column, self.reserved_words)


def build_sync_report(spark: SparkSession, results: Sequence[SyncResult]) -> DataFrame:
    """Return the sync results as a DataFrame with one row per config entry."""
    rows = [
        (
            entry_no,
            result.spec.source,
            result.spec.destination,
            result.spec.type,
            result.outcome.status,
            result.outcome.value,
            result.source_rows,
            result.rows_before,
            result.rows_applied,
            result.rows_after,
            result.difference,
            result.rows_removed,
        )
        for entry_no, result in enumerate(results, start=1)
    ]
    return create_small_dataframe(spark, rows, REPORT_SCHEMA)
