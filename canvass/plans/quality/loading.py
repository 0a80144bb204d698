"""Loaders that enforce constraints and generate surrogate keys, since Parquet tables do neither."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, when

from canvass.operators.numbering import with_row_number
from canvass.plans.quality.constraints import Constraints
from canvass.session import materialize
from canvass.sources.warehouse import Warehouse


def append_with_identity(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    identity_col: str,
    order: Sequence[str | Column] = (),
    widths: Mapping[str, int] | None = None,
) -> None:
    """Append rows with consecutive IDs assigned by `order`, continuing from the table's max ID."""
    max_id = (
        warehouse.extent(table, identity_col).largest
        if warehouse.exists(table)
        else None
    )
    warehouse.append(
        table, with_row_number(df, order, identity_col, start=(max_id or 0) + 1), widths
    )


def validate_and_load(
    warehouse: Warehouse, table: str, df: DataFrame, constraints: Constraints
) -> DataFrame:
    """Append valid rows, generating the primary key if one is defined, and return the table.

    Invalid rows are written unchanged to `<table>_quarantine`, with their violations in `reason`.
    Both tables are created if they do not exist.
    """
    violations = [
        when(predicate, " ".join(rule))
        for rule, predicate in constraints.row_rules().items()
    ]
    checked_df = materialize(df.withColumn("reason", concat_ws(", ", *violations)))
    warehouse.append(f"{table}_quarantine", checked_df.filter("reason <> ''"))
    valid_df = checked_df.filter("reason = ''").drop("reason")
    if constraints.primary_key:
        identity_col = constraints.primary_key
        append_with_identity(
            warehouse, table, valid_df, identity_col, widths=constraints.max_width
        )
    else:
        warehouse.append(table, valid_df, constraints.max_width)
    return warehouse.read(table)
