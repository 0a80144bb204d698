"""Data-quality jobs and the constraints they check. `source` is the location of the CRM tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from canvass.operators.grouping import union_by_name
from canvass.plans.quality import constraints
from canvass.plans.quality.constraints import Constraints, ForeignKey
from canvass.plans.quality.loading import validate_and_load
from canvass.sources.addresses import open_source
from canvass.sources.crm import Crm
from canvass.sources.warehouse import Warehouse

# Maximum width of a standard text column, in bytes.
TEXT_WIDTH = 200

CRM_CONSTRAINTS = {
    "core_user": Constraints(
        primary_key="id",
        max_width=dict.fromkeys(["email", "last_name", "tag"], TEXT_WIDTH),
    ),
    "core_open": Constraints(primary_key="id", not_null=["user_id"]),
    "core_action": Constraints(not_null=["user_id"]),
    "core_order": Constraints(not_null=["user_id"]),
    "core_transaction": Constraints(not_null=["order_id"]),
    "core_mailing": Constraints(max_width={"subject": TEXT_WIDTH}),
    "campaigner_list": Constraints(primary_key="campaigner_id"),
}

CRM_FOREIGN_KEYS = (
    ForeignKey("core_subscription", "user_id", "core_user"),
    ForeignKey("core_open", "user_id", "core_user"),
    ForeignKey("core_open", "mailing_id", "core_mailing"),
    ForeignKey("core_action", "user_id", "core_user"),
    ForeignKey("core_action", "mailing_id", "core_mailing"),
    ForeignKey("core_order", "user_id", "core_user"),
    ForeignKey("core_order", "action_id", "core_action"),
    ForeignKey("core_transaction", "order_id", "core_order"),
    ForeignKey("core_orderrecurring", "order_id", "core_order"),
)

ROSTER_CONSTRAINTS = Constraints(
    "id", not_null=["list_id"], max_width={"last_name": TEXT_WIDTH}
)


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys that would fail a sync or violate a primary key."""
    crm = Crm.at(spark, source)
    keyed_tables = {
        table: (crm.source.read(table), rules.primary_key)
        for table, rules in CRM_CONSTRAINTS.items()
        if rules.primary_key
    }
    keyed_tables["user_feed"] = crm.user_feed.filter("kind = 'snapshot'"), "id"
    return _union_with_table_name(
        {
            table: constraints.find_duplicate_keys(*keyed_tables[table])
            for table in keyed_tables
        }
    )


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that violate each primary-key, not-null and width constraint."""
    tables = open_source(spark, source)
    return _union_with_table_name(
        {
            table: constraints.count_violations(tables.read(table), rules)
            for table, rules in CRM_CONSTRAINTS.items()
        }
    )


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count orphan rows for every foreign key that the reports join on."""
    return constraints.count_orphan_references(
        open_source(spark, source), CRM_FOREIGN_KEYS
    )


def create_table_and_load(
    spark: SparkSession, source: str, *, schema: str | None = None
) -> DataFrame:
    """Load the list roster with surrogate keys, quarantining rows that violate its constraints."""
    crm = Crm.at(spark, source)
    last_names = crm.users.selectExpr("id AS user_id", "last_name")
    members = crm.subscriptions.join(last_names, "user_id", "left").selectExpr(
        "id AS subscription_id", "list_id", "last_name"
    )
    return validate_and_load(
        Warehouse(spark, schema), "list_roster", members, ROSTER_CONSTRAINTS
    )


def _union_with_table_name(results: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(table).alias("table_name"), "*") for table, df in results.items()
    )
    return union_by_name(*tagged_dfs)
