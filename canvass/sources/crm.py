"""Map the logical table names used by jobs to the organisation's CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.sources.addresses import open_source
from canvass.sources.stores import Source


def _table(name: str, description: str) -> property:
    return property(lambda crm: crm.source.read(name), doc=description)


class Crm:
    """Accessors for the CRM tables, backed by a Parquet directory, warehouse or database.

    All columns except `id` are nullable, and any foreign key may reference a deleted row.
    """

    def __init__(self, source: Source):
        self.source = source

    @classmethod
    def at(cls, spark: SparkSession, address: str) -> Crm:
        """Open the CRM tables at `address`; see `canvass.sources.addresses`."""
        return cls(open_source(spark, address))

    users = _table("core_user", "One row per account.")
    subscriptions = _table("core_subscription", "One row per list membership.")
    mailings = _table("core_mailing", "One row per e-mail sent to a list.")
    campaigners = _table(
        "campaigner_list", "Who ran a mailing; `campaigner_id` is the mailing's."
    )
    opens = _table(
        "core_open", "Openings of mailings; rows that share an id are copies."
    )
    actions = _table("core_action", "One row per form sent or imported.")
    orders = _table("core_order", "One row per donation pledged.")
    transactions = _table(
        "core_transaction", "One row per attempt to move money for an order."
    )
    recurring_profiles = _table(
        "core_orderrecurring", "One row per monthly giving profile."
    )
    user_feed = _table(
        "user_feed", "Versions of user rows; rows that share a `seq` are copies."
    )
    report_files = _table(
        "dmarc_files", "One row per DMARC report file, with its whole text."
    )
    attachments = _table(
        "dmarc_archives", "One row per e-mail attachment, with its bytes."
    )

    @property
    def user_snapshot(self) -> DataFrame:
        """The initial full snapshot in the user feed, including duplicates."""
        return self.user_feed.filter("kind = 'snapshot'").drop(
            "seq", "kind", "received_at"
        )
