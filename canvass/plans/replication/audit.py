"""Schema-agnostic reconciliation checks between a source table and its replica."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from canvass.functions.numbers import total
from canvass.functions.times import day_of
from canvass.operators.grouping import union_by_name
from canvass.operators.skew import detect_skewed_keys, salted_join
from canvass.sources.stores import quoted, create_small_dataframe


def compare_monthly_counts(
    source: DataFrame, replica: DataFrame, created_at_col: str
) -> DataFrame:
    """Compare source and replica row counts by creation month, always including a 'total' row."""
    month = coalesce(date_format(day_of(created_at_col), "yyyy-MM"), lit("unknown"))
    monthly_counts = (
        union_by_name(
            source.select(month.alias("period"), lit(True).alias("in_source")),
            replica.select(month.alias("period"), lit(True).alias("in_replica")),
        )
        .groupBy("period")
        .agg(
            count("in_source").alias("in_source"),
            count("in_replica").alias("in_replica"),
        )
        .withColumn("period", explode(array("period", lit("total"))))
    )
    return (
        union_by_name(
            monthly_counts,
            create_small_dataframe(source.sparkSession, [("total",)], "period string"),
        )
        .groupBy("period")
        .agg(
            total("in_source").alias("source_rows"),
            total("in_replica").alias("destination_rows"),
        )
        .withColumn("difference", col("source_rows") - col("destination_rows"))
    )


def find_persistent_drift(
    source: DataFrame, replica: DataFrame, key: str, updated_at_col: str
) -> DataFrame:
    """Return the out-of-sync keys that the next incremental sync will not repair.

    `problem` is 'deleted' (replica only), 'missed' (source only), 'stale' (see `changed_columns`)
    or 'repeated' (duplicate key). Source keys must be unique; the replica may have duplicates.
    """
    value_columns = source.drop(key).columns
    values = struct(*map(quoted, value_columns))
    replica_rows = replica.select(key, values.alias("copy"))
    source_rows = source.select(key, values.alias("original"))
    diff_flags = {f"differs_{index}": name for index, name in enumerate(value_columns)}
    diff_df = salted_join(
        replica_rows,
        source_rows,
        [key],
        detect_skewed_keys(replica_rows, [key]),
        "left",
    ).selectExpr(
        key,
        "true AS is_copy",
        *(
            f"copy.{quoted(name)} IS DISTINCT FROM original.{quoted(name)} AS {flag}"
            for flag, name in diff_flags.items()
        ),
    )
    is_pending = col(updated_at_col) >= replica.agg(F.max(updated_at_col)).scalar()
    changed_columns = concat_ws(
        ",", *(when(F.max(flag), name) for flag, name in diff_flags.items())
    )
    problem_sql = """
        CASE WHEN in_source IS NULL THEN 'deleted' WHEN destination_rows = 0 THEN 'missed'
             WHEN changed <> '' THEN 'stale' WHEN destination_rows > 1 THEN 'repeated' END
    """
    return (
        union_by_name(
            diff_df,
            source.select(key, lit(True).alias("in_source"), is_pending.alias("due")),
        )
        .groupBy(key)
        .agg(
            F.max("in_source").alias("in_source"),
            F.max("due").alias("due"),
            count("is_copy").alias("destination_rows"),
            changed_columns.alias("changed"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL AND due IS NOT TRUE")
        .withColumn("changed_columns", expr("IF(problem = 'stale', changed, NULL)"))
        .select(key, "problem", "destination_rows", "changed_columns")
    )


def detect_width_changes(
    declared_widths: Mapping[str, int], incoming_df: DataFrame
) -> DataFrame:
    """Return the required width and oversized value count for each column with a declared width."""
    column_stats = []
    for name, width in declared_widths.items():
        byte_length = octet_length(quoted(name))
        column_stats.append(
            struct(
                lit(name),
                lit(width),
                greatest(lit(width), F.max(byte_length)),
                count_if(byte_length > width),
            )
        )
    row_schema = (
        "column_name string, old_width int, new_width int, values_too_long bigint"
    )
    stats_df = incoming_df.agg(
        array(*column_stats).cast(f"array<struct<{row_schema}>>").alias("columns")
    )
    return stats_df.select(inline("columns"))
