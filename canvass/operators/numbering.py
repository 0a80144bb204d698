"""Global row numbering and pagination without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from canvass.session import materialize

# Pages that end within this many rows use a top-k scan instead of a full sort.
SHALLOW_PAGE_ROWS = 100_000


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers from `start`, following `order` if given.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    The source partition ID breaks ties, so identical sort keys do not skew one partition.
    """
    partitioned = df
    if order:
        partitioned = (
            df.withColumn("_range", spark_partition_id())
            .repartitionByRange(*order, "_range")
            .sortWithinPartitions(*order)
        )
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    # One row per partition, which bounds both the unpartitioned window and the broadcast.
    offsets = (
        indexed.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .select("_range", (preceding_count + start - col("first")).alias("_shift"))
    )
    row_number = col("_serial") + col("_shift")
    return indexed.join(broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )


def page(
    df: DataFrame, order: Sequence[str | Column], offset: int, limit: int | None = None
) -> DataFrame:
    """Skip `offset` rows by `order` and return the next `limit` (all if None), with `row_no`.

    Pagination is deterministic as long as rows that tie on `order` are identical.
    """
    if offset < 0 or (limit is not None and limit < 0):
        raise ValueError("offset and limit must not be negative")
    if limit is not None and offset + limit <= SHALLOW_PAGE_ROWS:
        row_no = (
            F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_no")
        )
        numbered = df.orderBy(*order).limit(offset + limit).select(row_no, *df.columns)
    else:
        numbered = with_row_number(df, order, "row_no")
        if limit is not None:
            numbered = numbered.filter(col("row_no") <= offset + limit)
    return numbered.filter(col("row_no") > offset)
