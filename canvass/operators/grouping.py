"""Per-key selection operators that reduce each group map-side, before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces a chain of outer joins on the same key. It needs
    a single shuffle, and hot keys are partially aggregated map-side.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_keys_by_membership(
    key: str, all_of: Sequence[DataFrame], none_of: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return the distinct non-null keys present in every `all_of` and no `none_of` DataFrame.

    Replaces multiple semi and anti joins with one aggregation: each input sets one bit of a mask.
    """
    flagged_dfs = [
        df.select(key, lit(1 << bit).alias("found_in"))
        for bit, df in enumerate([*all_of, *none_of])
    ]
    return (
        union_by_name(*flagged_dfs)
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(bit_or("found_in").alias("found_in"))
        .filter(col("found_in") == (1 << len(all_of)) - 1)
        .select(key)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key, sorted by `order` ascending with nulls first."""
    return _one_per_key(max_by, df, keys, order)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order` ascending with nulls first."""
    return _one_per_key(min_by, df, keys, order)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based rank in a new `place` column.

    For `n` up to 1000, Spark applies the limit map-side first, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _one_per_key(agg_fn, df, keys, order) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_picked")
    )
    return aggregated.select(
        [name if name in keys else f"_picked.{name}" for name in df.columns]
    )
