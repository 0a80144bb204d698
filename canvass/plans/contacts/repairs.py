"""Infer corrections for mistyped email domains from other supporters' addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit, substring_index

from canvass.functions.text import normalize_text
from canvass.operators.grouping import first_per_key, union_by_name
from canvass.operators.similarity import find_fuzzy_pairs
from canvass.operators.skew import lookup_join
from canvass.plans.contacts.validity import MISTYPED_EMAIL_ENDING
from canvass.session import materialize

# Minimum domain length per allowed edit, since short domains are often similar by chance.
_CHARACTERS_PER_EDIT = 4


def find_mistyped_domains(
    users: DataFrame, opens: DataFrame, min_freq_ratio: int
) -> DataFrame:
    """Return users whose domain is a likely typo of one at least `min_freq_ratio` times as common.

    Domains with email opens are treated as valid unless they have the known mistyped ending.
    Suggestions exclude suspected typos and are ranked by lowest edit distance, then most users.
    """
    domain = normalize_text(substring_index("email", "@", -1))
    user_emails = users.filter(col("email").contains("@")).select(
        col("id").alias("user_id"), "email", domain.alias("domain")
    )
    openers = opens.select("user_id").distinct().withColumn("reads", lit(True))
    domains = materialize(
        user_emails.join(openers, "user_id", "left")
        .groupBy("domain")
        .agg(count("*").alias("users"), count("reads").alias("readers"))
    )
    pairs = find_fuzzy_pairs(domains.withColumn("all", lit(0)), ["all"], "domain").drop(
        "all"
    )
    candidates = materialize(
        union_by_name(
            pairs.toDF("domain", "meant", "edits"),
            pairs.toDF("meant", "domain", "edits"),
        )
        .filter(col("edits") * _CHARACTERS_PER_EDIT <= length("domain"))
        .join(domains, "domain")
        .filter((col("readers") == 0) | col("domain").endswith(MISTYPED_EMAIL_ENDING))
        .join(domains.selectExpr("domain AS meant", "users AS meant_users"), "meant")
        .filter(col("meant_users") >= col("users") * min_freq_ratio)
    )
    eligible = candidates.filter(~col("meant").endswith(MISTYPED_EMAIL_ENDING)).join(
        candidates.selectExpr("domain AS meant"), "meant", "left_anti"
    )
    best_matches = first_per_key(
        eligible, ["domain"], ["edits", -col("meant_users"), "meant"]
    )
    return lookup_join(user_emails, best_matches, ["domain"]).selectExpr(
        "user_id", "email", "meant AS suggested_domain", "edits"
    )
