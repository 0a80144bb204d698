"""Supporter acquisition sources and referral attribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from canvass.functions.numbers import sum_money, safe_divide
from canvass.functions.text import normalize_text
from canvass.operators.graphs import find_roots
from canvass.operators.grouping import first_per_key
from canvass.operators.skew import with_group_size
from canvass.session import materialize


def aggregate_value_by_source(
    users: DataFrame, actions: DataFrame, donors: DataFrame
) -> DataFrame:
    """Aggregate supporters, donors and revenue by the source of each user's first action."""
    return (
        users.selectExpr("id AS user_id")
        .join(_get_first_actions(actions, "source"), "user_id", "left")
        .join(donors, "user_id", "left")
        .groupBy(normalize_text("source").alias("signup_source"))
        .agg(
            count("*").alias("supporters"),
            count("revenue").alias("donors"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_supporter", safe_divide("revenue", "supporters"))
    )


def build_referral_trees(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each user's recruiter and depth, with the root and size of their referral tree.

    The recruiter is the referring user on the user's first action. The root is null for users
    whose referral chain leads to a cycle.
    """
    accounts = users.selectExpr("id AS node")
    referrals = materialize(
        _get_first_actions(actions, "referring_user_id")
        .toDF("node", "parent")
        .filter("node <> parent")
        .join(accounts, "node")
        .join(accounts.toDF("parent"), "parent", "left_semi")
    )
    tree_nodes = materialize(
        accounts.join(referrals, "node", "left")
        .join(find_roots(referrals), "node", "left")
        .selectExpr(
            "node AS user_id",
            "parent AS recruiter_id",
            "IF(parent IS NULL, node, root) AS root_id",
            "int(IF(parent IS NULL, 0, depth)) AS depth",
        )
    )
    return with_group_size(tree_nodes, "root_id", "tree_size").select(
        *tree_nodes.columns, "tree_size"
    )


def _get_first_actions(actions: DataFrame, column: str) -> DataFrame:
    """Return `user_id` and `column` from each user's earliest action, regardless of status."""
    valid_actions = actions.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    projected = valid_actions.select("user_id", "created_at", "id", column)
    return first_per_key(projected, ["user_id"], ["created_at", "id"]).select(
        "user_id", column
    )
