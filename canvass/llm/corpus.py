"""Document identity keys and helpers for selecting and filtering corpus rows."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from canvass.sources.stores import quoted

IDENTITY_TYPE = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def identity_key() -> Column:
    """Build a non-null join key that sorts by `doc_id`, with null IDs last.

    The text hash distinguishes rows with the same ID but different text, preventing join fan-out.
    The key's type matches stored identities, because a cast in a join would add a second shuffle.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash"),
    ).cast(IDENTITY_TYPE)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select the `identity` key and the sanitized `text`."""
    return docs.select(identity_key().alias("identity"), sanitize_text().alias("text"))


def unique_column_name(docs: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in `docs`."""
    existing_names = {name.lower() for name in docs.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def filter_by_identity(docs: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `identity` in `identities_df`.

    Rows with the same ID and text are deduplicated by keeping the one whose non-text columns sort
    first when cast to a string.
    """
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "rank")
    tiebreak_cols = [quoted(name) for name in docs.columns if name.lower() != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        docs.withColumn(key_col, identity_key())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(identities_df.select(col("identity").alias(key_col)).distinct(), key_col)
        .drop(key_col, rank_col)
    )
