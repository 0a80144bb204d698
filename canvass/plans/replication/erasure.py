"""Propagate account deletions to all replicated tables that contain personal data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from canvass.operators.skew import lookup_join
from canvass.session import run_in_parallel, materialize
from canvass.sources.stores import quoted, create_small_dataframe
from canvass.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, rows_removed bigint, references_cleared bigint, "
    "folders_to_expire array<string>"
)


@dataclass(frozen=True)
class PersonalDataTable:
    """A table to purge, with its row owner column and any other foreign keys to users."""

    table: str
    owner: str = "user_id"
    references: Sequence[str] = ()


CRM_PERSONAL_DATA_TABLES = (
    PersonalDataTable("user_feed", owner="id"),
    PersonalDataTable("core_subscription"),
    PersonalDataTable("core_open"),
    PersonalDataTable("core_action", references=["referring_user_id"]),
)


def find_deleted_accounts(tombstones: DataFrame, users: DataFrame) -> DataFrame:
    """Return each deleted `user_id`, unless an update after its latest tombstone restored it."""
    latest = tombstones.filter("user_id IS NOT NULL").groupBy("user_id")
    latest = latest.agg(F.max("deleted_at").alias("deleted_at"))
    is_restored = expr(
        "id = user_id AND coalesce(updated_at > deleted_at, updated_at IS NOT NULL)"
    )
    return latest.join(
        users.select("id", "updated_at"), is_restored, "left_anti"
    ).select("user_id")


def purge_accounts(
    warehouse: Warehouse, accounts: DataFrame, tables: Sequence[PersonalDataTable]
) -> DataFrame:
    """Delete the accounts' rows, null out references to them, and return a per-table report.

    Each table is rewritten atomically, and only if it is affected, so an interrupted purge is safe
    to rerun. Older table versions still contain the rows: versions written by this warehouse
    instance are deleted, and those from other runs are reported in `folders_to_expire`.
    """
    accounts = materialize(accounts)
    actions = [partial(_purge_table, warehouse, accounts, table) for table in tables]
    return create_small_dataframe(
        warehouse.spark, run_in_parallel(warehouse.spark, actions), REPORT_SCHEMA
    )


def _purge_table(
    warehouse: Warehouse, accounts: DataFrame, copy: PersonalDataTable
) -> tuple:
    existing_df = flagged_df = warehouse.read(copy.table)
    deleted_flags = {}
    for index, column in enumerate([copy.owner, *copy.references]):
        deleted_ids = accounts.toDF(column).withColumn(f"_deleted{index}", lit(True))
        flagged_df = lookup_join(flagged_df, deleted_ids, [column], "left")
        deleted_flags[column] = isnotnull(f"_deleted{index}")
    owner_deleted = deleted_flags.pop(copy.owner)
    counts = [
        count_if(owner_deleted),
        *(count_if(~owner_deleted & flag) for flag in deleted_flags.values()),
    ]
    rows_removed, *cleared_counts = flagged_df.agg(*counts).first()
    if rows_removed or any(cleared_counts):
        cleared_columns = {
            name: when(~flag, col(quoted(name))) for name, flag in deleted_flags.items()
        }
        purged_df = flagged_df.filter(~owner_deleted).withColumns(cleared_columns)
        warehouse.refill(
            copy.table, purged_df.select(*map(quoted, existing_df.columns))
        )
    folders_to_expire = warehouse.discard_own_versions(copy.table)
    if folders_to_expire:
        logger.warning(
            "Expire these folders, which may hold deleted accounts: %s",
            folders_to_expire,
        )
    return copy.table, rows_removed, sum(cleared_counts), folders_to_expire
