"""Define table constraints and count the rows that violate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from canvass.functions.numbers import total
from canvass.operators.grouping import union_by_name
from canvass.sources.stores import Source, create_small_dataframe


@dataclass(frozen=True)
class Constraints:
    """Constraints for a single table. Widths are in UTF-8 bytes."""

    primary_key: str | None = None
    not_null: Sequence[str] = ()
    max_width: Mapping[str, int] = field(default_factory=dict)

    def row_rules(self) -> dict[tuple[str, str], Column]:
        """Return a violation predicate for each row-level rule, keyed by (column, rule name)."""
        rules = {(name, "not_null"): isnull(name) for name in self.not_null}
        for name, width in self.max_width.items():
            rules[name, "max_width"] = octet_length(name) > width
        return rules


class ForeignKey(NamedTuple):
    """A column that references the `id` column of the target table."""

    table: str
    column: str
    target: str


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total and distinct row counts."""
    return (
        df.filter(isnotnull(key))
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per constraint with its violation count, using a single table scan."""
    key = constraints.primary_key
    row_rules = constraints.row_rules()
    count_exprs = [
        count_if(predicate).alias(f"_rule{i}")
        for i, predicate in enumerate(row_rules.values())
    ]
    counts_by_key = df.groupBy([key] if key else []).agg(
        F.count("*").alias("_rows"), *count_exprs
    )

    violation_counts = {rule: total(f"_rule{i}") for i, rule in enumerate(row_rules)}
    if key:
        is_invalid_key = isnull(key) | (col("_rows") > 1)
        violation_counts[key, "primary_key"] = total(when(is_invalid_key, col("_rows")))
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            total("_rows").alias("row_count"),
            count.alias("violations"),
        )
        for (column, rule), count in violation_counts.items()
    ]
    return counts_by_key.agg(array(*results).alias("results")).select(inline("results"))


def count_orphan_references(
    source: Source, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan values per foreign key.

    Each foreign key is first aggregated to its distinct values, then all are checked in one join.
    """
    targets = sorted({fk.target for fk in foreign_keys})
    references = [
        source.read(fk.table).selectExpr(
            f"{index} AS link",
            f"{targets.index(fk.target)} AS target",
            f"{fk.column} AS id",
        )
        for index, fk in enumerate(foreign_keys)
    ]
    target_ids = [
        source.read(target).selectExpr(f"{index} AS target", "id", "true AS found")
        for index, target in enumerate(targets)
    ]
    value_counts = (
        union_by_name(*references)
        .groupBy("link", "target", "id")
        .agg(F.count("*").alias("uses"))
    )
    joined_df = value_counts.join(
        union_by_name(*target_ids).dropDuplicates(["target", "id"]),
        ["target", "id"],
        "left",
    )
    is_orphan = isnotnull("id") & isnull("found")
    counts = joined_df.groupBy("link").agg(
        F.sum("uses").alias("row_count"),
        F.sum(when(isnull("id"), col("uses"))).alias("null_rows"),
        F.sum(when(is_orphan, col("uses"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )
    fk_names = create_small_dataframe(
        counts.sparkSession,
        [(index, fk.table, fk.column) for index, fk in enumerate(foreign_keys)],
        "link int, table_name string, column_name string",
    )
    return fk_names.join(counts, "link", "left").drop("link").fillna(0)
