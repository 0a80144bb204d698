"""Detect duplicate accounts and resolve supporter identities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, least, min_by, struct

from canvass.functions.text import normalize_text
from canvass.operators.graphs import connected_components
from canvass.operators.grouping import union_by_name, top_n_per_key
from canvass.operators.similarity import find_fuzzy_pairs
from canvass.operators.skew import (
    detect_skewed_keys,
    pair_join,
    salted_join,
    with_group_size,
)
from canvass.session import materialize

_NAME_AND_CITY = ["first_name", "last_name", "city"]


def find_duplicate_emails(users: DataFrame) -> DataFrame:
    """Return users who share an email address, with the oldest account as `keeper_id`."""
    user_emails = _with_email_key(users).select("user_id", "email_key", "created_at")
    creation_order = struct(isnull("created_at"), "created_at", "user_id")
    duplicate_emails = (
        user_emails.groupBy("email_key")
        .agg(
            count("*").alias("accounts"),
            min_by("user_id", creation_order).alias("keeper_id"),
        )
        .filter("accounts > 1")
    )
    skewed_keys = detect_skewed_keys(user_emails, ["email_key"])
    matched = salted_join(
        user_emails.drop("created_at"), duplicate_emails, ["email_key"], skewed_keys
    )
    return matched.select("user_id", "email_key", "accounts", "keeper_id")


def find_similar_emails(users: DataFrame) -> DataFrame:
    """Return user pairs with the same name and city and an email edit distance of 1 or 2."""
    normalized = users.select(
        "id", *(normalize_text(name).alias(name) for name in [*_NAME_AND_CITY, "email"])
    ).dropna()
    left = normalized.toDF("one_id", *_NAME_AND_CITY, "text")
    right = normalized.toDF("another_id", *_NAME_AND_CITY, "other_text")
    fuzzy_pairs = materialize(find_fuzzy_pairs(normalized, _NAME_AND_CITY, "email"))
    pairs_with_left_id = pair_join(fuzzy_pairs, left, [*_NAME_AND_CITY, "text"])
    return pair_join(pairs_with_left_id, right, [*_NAME_AND_CITY, "other_text"]).select(
        least("one_id", "another_id").alias("user_id"),
        greatest("one_id", "another_id").alias("other_id"),
        "edits",
    )


def build_identity_clusters(
    users: DataFrame, feed: DataFrame, max_accounts: int
) -> DataFrame:
    """Assign each account to a cluster of accounts connected by current or past email addresses.

    An address shared by more than `max_accounts` accounts is a placeholder and creates no edges.
    """
    versions = union_by_name(users.select("id", "email"), feed.select("id", "email"))
    user_emails = _with_email_key(versions).select("email_key", "user_id").distinct()
    window = Window.partitionBy("email_key")
    # Keeping one account over the limit is enough to detect a placeholder address.
    edges = (
        top_n_per_key(user_emails, ["email_key"], ["user_id"], max_accounts + 1)
        .withColumns(
            {"holders": count("*").over(window), "a": F.min("user_id").over(window)}
        )
        .filter(col("holders") <= max_accounts)
        .selectExpr("a", "user_id AS b")
    )
    members = materialize(
        versions.selectExpr("id AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS user_id", "coalesce(component, node) AS cluster_id")
    )
    return with_group_size(members, "cluster_id", "accounts").select(
        *members.columns, "accounts"
    )


def _with_email_key(users: DataFrame) -> DataFrame:
    """Keep rows whose email contains '@', adding `user_id` and the normalized `email_key`."""
    with_email = users.filter(col("email").contains("@"))
    return with_email.withColumns(
        {"user_id": col("id"), "email_key": normalize_text("email")}
    )
