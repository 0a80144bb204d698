"""Validation rules that detect unreachable supporters and junk sign-ups.

Each rule is defined once, as a non-null boolean flag that is true on violation. Counts, repair
lists and the send list all use the same flags.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    lower,
    octet_length,
)

from canvass.functions.times import between

# Statuses of users who cannot be emailed, and indicators of mistyped or bot-generated records.
UNREACHABLE_STATUSES = ("never", "bounced")
EMAIL_START_PATTERN = "^[a-zA-Z]"
MISTYPED_EMAIL_ENDING = ".con"
FORBIDDEN_EMAIL_CHARACTERS = "[&=+<>,-]"
LONG_NAME_BYTES = 10


def email_violations() -> dict[str, Column]:
    """Return the violation flags for `email`."""
    return {
        "bad_email_start": ~_null_to_false(col("email").rlike(EMAIL_START_PATTERN)),
        "bad_email_ending": _null_to_false(
            lower("email").endswith(MISTYPED_EMAIL_ENDING)
        ),
        "bad_email_character": _null_to_false(
            col("email").rlike(FORBIDDEN_EMAIL_CHARACTERS)
        ),
    }


def name_violations() -> dict[str, Column]:
    """Return the name violation flags. Form bots submit identical or long first and last names."""
    first_len = octet_length("first_name")
    last_len = octet_length("last_name")
    is_valid_length = ((first_len < LONG_NAME_BYTES) & (last_len > 0)) | (
        (last_len < LONG_NAME_BYTES) & (first_len > 0)
    )
    is_missing = first_len.isNull() | last_len.isNull()
    return {
        "missing_name": is_missing,
        "same_names": _null_to_false(lower("first_name") == lower("last_name")),
        "bad_name_length": ~is_missing & ~is_valid_length,
    }


def user_violations(first_signup: datetime, as_of: datetime) -> dict[str, Column]:
    """Return all violation flags for a user row, keyed by rule name."""
    return {
        "bad_status": ~_null_to_false(
            ~lower("subscription_status").isin(*UNREACHABLE_STATUSES)
        ),
        "bad_created": ~_null_to_false(between("created_at", first_signup, as_of)),
        **email_violations(),
        **name_violations(),
    }


def has_valid_email() -> Column:
    """Return a predicate that is true when `email` passes all validation rules."""
    return ~greatest(*email_violations().values())


def count_valid_users(
    users: DataFrame,
    first_signup: datetime,
    as_of: datetime,
    last_run: datetime | None = None,
) -> DataFrame:
    """Return a single-row `user_count` of valid users, updated since `last_run` if given."""
    if last_run is not None:
        users = users.filter(between("updated_at", last_run, as_of))
    # The rules imply these filters, but predicate pushdown only works on this simple form.
    users = users.filter(between("created_at", first_signup, as_of))
    for column in ("subscription_status", "email", "first_name", "last_name"):
        users = users.filter(isnotnull(column))
    has_violation = greatest(*user_violations(first_signup, as_of).values())
    return users.filter(~has_violation).agg(count("*").alias("user_count"))


def find_invalid_users(
    users: DataFrame, first_signup: datetime, as_of: datetime
) -> DataFrame:
    """Return users who fail validation, with one flag column per rule."""
    flags = user_violations(first_signup, as_of)
    flagged = users.withColumns(flags).select(col("id").alias("user_id"), *flags)
    return flagged.filter(greatest(*flags))


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
