"""Interfaces and shared helpers for replication sources and targets."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

_ROWS_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 8
_MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: bucketed by `distkey` and sorted by `sortkey`.

    Keys are hashed into `buckets`. A skewed key is split across several tasks and files unless
    `one_file_per_key` is set. When `ranges` exceeds 1, the table is first partitioned by key range,
    so a change rewrites only its partition. Equality compares only `distkey` and `sortkey`.
    """

    distkey: str | None = None
    sortkey: str | None = None
    buckets: int = field(default=_MIN_BUCKETS, compare=False)
    one_file_per_key: bool = field(default=False, compare=False)
    ranges: int = field(default=1, compare=False)


def compute_bucket_count(row_count: int) -> int:
    """Return a power-of-two bucket count, so that similarly sized tables join without a shuffle."""
    num_buckets = 1 << (row_count // _ROWS_PER_BUCKET).bit_length()
    return min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)


@dataclass(frozen=True)
class TableStats:
    """A table's row count and the maximum value of one column."""

    rows: int
    largest: Any = None


class Source(ABC):
    """A readable collection of tables. Database sources override the checks to push them down."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of the table."""

    def extent(self, table: str, column: str | None = None) -> TableStats:
        """Compute the row count and the maximum of `column` in a single pass."""
        max_exprs = [F.max(quoted(column))] if column else []
        return TableStats(*self.read(table).agg(count("*"), *max_exprs).first())

    def has_repeated_keys(self, table: str, key: str) -> bool:
        """Return whether `key` has duplicate values, including duplicate nulls."""
        key_counts_df = (
            self.read(table).groupBy(quoted(key)).agg(count("*").alias("_rows"))
        )
        return not key_counts_df.where("_rows > 1").isEmpty()


class Store(Source):
    """A readable and writable collection of tables.

    An interrupted write either leaves the table unchanged or is completed by the next run. Columns
    are matched by name, and text columns are widened to fit. Assumes a single writer per table.
    """

    @abstractmethod
    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Drop the table if it exists and recreate it from `df`."""

    @abstractmethod
    def refill(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Overwrite the table's rows, preserving its definition and dependent views."""

    @abstractmethod
    def append_new(
        self, table: str, df: DataFrame, key: str, layout: TableLayout = TableLayout()
    ) -> None:
        """Append rows whose key exceeds the table's maximum key, or all rows if it has none."""

    @abstractmethod
    def append(
        self, table: str, df: DataFrame, widths: Mapping[str, int] | None = None
    ) -> None:
        """Append rows to a table, creating it with the given text widths if it does not exist."""

    @abstractmethod
    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: str,
        layout: TableLayout = TableLayout(),
        removed: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose key is in `df` or `removed`, and insert the rows of `df`."""


class DataFrameSource(Source):
    """Exposes DataFrames as tables, so query results can be replicated or reported on."""

    def __init__(self, dataframes: Mapping[str, DataFrame]):
        self._frames = dataframes

    def exists(self, table: str) -> bool:
        return table in self._frames

    def read(self, table: str) -> DataFrame:
        return self._frames[table]


def quoted(name: str) -> str:
    """Quote and escape a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def filter_at_or_after(df: DataFrame, column: str, cutoff: Any) -> DataFrame:
    """Return rows where `column` >= `cutoff`, or all rows if `cutoff` is None."""
    if cutoff is None:
        return df
    return df.where(col(quoted(column)) >= _typed_literal(df, column, cutoff))


def filter_greater_than(df: DataFrame, column: str, lower_bound: Any) -> DataFrame:
    """Return rows where `column` > `lower_bound`, or all rows if `lower_bound` is None."""
    if lower_bound is None:
        return df
    return df.where(col(quoted(column)) > _typed_literal(df, column, lower_bound))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


def compute_text_widths(df: DataFrame, columns: Iterable[str]) -> dict[str, int]:
    """Return each column's maximum length in UTF-8 bytes, with a minimum of 1."""
    width_exprs = {name: F.max(octet_length(quoted(name))) for name in columns}
    max_widths = df.agg(*width_exprs.values()).first() if width_exprs else ()
    return {name: width or 1 for name, width in zip(width_exprs, max_widths)}


def align_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Align `df` with a table's columns by name, raising on missing or extra columns."""
    unmatched = {name.lower() for name in df.columns} ^ {
        name.lower() for name in columns
    }
    if unmatched:
        raise ValueError(
            f"Columns {sorted(unmatched)} are not in both {table} and its new rows"
        )
    return df.select([quoted(name) for name in columns]).toDF(*columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status or settings rows without using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _typed_literal(df: DataFrame, column: str, value: Any) -> Column:
    """Cast a literal to the column's type to allow predicate pushdown."""
    data_type = df.select(quoted(column)).schema[0].dataType
    if isinstance(value, datetime) and data_type.typeName() == "timestamp_ntz":
        value = value.isoformat()
    return lit(value).cast(data_type)
