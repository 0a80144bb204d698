"""Skewed key detection and skew-resistant joins.

Adaptive query execution (AQE) handles a skewed join when both sides are plain shuffles. It does not
when one side is an aggregate on the join key, or when the skew is in the join output; use
`salted_join` and `pair_join` for those cases.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from canvass.session import materialize, get_shuffle_partitions

# Session config: keys with at most this many rows are never treated as skewed.
SKEW_MIN_ROWS_CONF = "spark.canvass.skew.minRows"
DEFAULT_SKEW_MIN_ROWS = 5_000

# This many narrow rows produce a broadcast hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> Column | None:
    """Return a predicate for keys larger than the average shuffle partition, or None if none are.

    Triggers a count over the key columns. The key list is bounded, as there must be fewer such keys
    than shuffle partitions. `fan_out` is the number of output rows each input row may produce.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = (
        int(spark.conf.get(SKEW_MIN_ROWS_CONF, str(DEFAULT_SKEW_MIN_ROWS))) / fan_out
    )
    key_counts = rows.groupBy(xxhash64(*keys)).agg(count("*").alias("size"))
    top_keys = (
        key_counts.filter(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(num_partitions)
    )
    avg_partition_rows = rows.count() / num_partitions if top_keys else 0
    skewed_hashes = [
        key_hash for key_hash, size in top_keys if size > avg_partition_rows
    ]
    return xxhash64(*keys).isin(skewed_hashes) if skewed_hashes else None


def detect_join_output_skew(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Like `detect_skewed_keys`, but for join output, where a key small on both sides can be hot."""
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_hash = xxhash64(*keys).alias("key_hash")
    tagged_keys = left.select(key_hash, lit(1.0)).union(
        right.select(key_hash, lit(0.0))
    )
    pair_count = expr("sum(is_left) * sum(1 - is_left) AS size")
    key_counts = (
        tagged_keys.toDF("key_hash", "is_left").groupBy("key_hash").agg(pair_count)
    )
    min_rows = int(spark.conf.get(SKEW_MIN_ROWS_CONF, str(DEFAULT_SKEW_MIN_ROWS)))
    top_keys = (
        key_counts.filter(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(num_partitions)
    )
    avg_partition_rows = (
        key_counts.agg(F.sum("size")).first()[0] / num_partitions if top_keys else 0
    )
    skewed_hashes = [
        key_hash for key_hash, size in top_keys if size > avg_partition_rows
    ]
    return xxhash64(*keys).isin(skewed_hashes) if skewed_hashes else None


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, spreading the output of skewed keys across all partitions.

    Skewed keys are salted on a square grid. Left rows are replicated along one grid row and right
    rows along one grid column, so each pair matches in exactly one cell, whichever side is larger.
    """
    is_skewed = detect_join_output_skew(left, right, keys)
    if is_skewed is None or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left.join(right, list(keys))
    num_partitions = get_shuffle_partitions(left.sparkSession)
    grid_size = when(is_skewed, 2 * math.isqrt(num_partitions) + 1).otherwise(1)

    def add_grid_salts(
        rows: DataFrame, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            hashed_col, pmod(F.hash(*rows.columns, spark_partition_id()), grid_size)
        )
        return salted.withColumn(exploded_col, explode(sequence(lit(0), grid_size - 1)))

    join_keys = [*keys, "_line", "_column"]
    salted_left = add_grid_salts(left, "_line", "_column").repartition(
        num_partitions, *join_keys
    )
    return salted_left.join(add_grid_salts(right, "_column", "_line"), join_keys).drop(
        "_line", "_column"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_skewed: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join, salting keys that match `is_skewed` across all partitions.

    Only the `lookup` rows for those keys are replicated. The salt hashes the row and its partition
    ID, which also spreads duplicate rows and stays deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    # Equal keys of different types hash differently, and would get different salts.
    if is_skewed is None or rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return rows.join(lookup, list(keys), how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = when(is_skewed, 4 * num_partitions).otherwise(1)
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    join_keys = [*keys, "_salt"]
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated, join_keys, how)
        .drop("_salt")
    )


def is_broadcastable(stored: DataFrame) -> bool:
    """Check whether a narrow, materialized DataFrame can be broadcast, stopping early if large."""
    return stored.offset(MAX_BROADCAST_ROWS).isEmpty()


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a narrow, derived lookup that is usually small.

    Spark only knows the size of a derived input after shuffling both sides. The lookup is therefore
    materialized and counted first: it is broadcast if small, and otherwise the join is salted.
    """
    lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, detect_skewed_keys(rows, keys), how)


def with_keys_of(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` with a null-safe semi or anti ('left_anti') join to a materialized DataFrame."""
    lookup_keys = stored.select(struct(*keys).alias("_wanted"))
    lookup_keys = (
        broadcast(lookup_keys) if is_broadcastable(lookup_keys) else lookup_keys
    )
    return rows.join(lookup_keys, struct(*keys) == col("_wanted"), how)


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count of each key as `output_col`, which is null for null keys."""
    key_counts = rows.groupBy(key).agg(count("*").alias(output_col))
    return salted_join(rows, key_counts, [key], detect_skewed_keys(rows, [key]), "left")


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the input has fewer partitions than the cluster has cores.

    Text compresses so well that a few file splits can take hours to parse. Large inputs already
    have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
