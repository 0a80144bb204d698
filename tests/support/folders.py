"""Helpers for writing small test datasets and temporarily overriding Spark session config."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from canvass.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_STRING_PARSERS = {"timestamp_ntz": datetime.fromisoformat, "decimal(12,2)": Decimal}


def build_arrow_table(table_name, rows):
    """Build an Arrow table from row dicts.

    Missing columns are null. Timestamps and decimals may be given as strings.
    """
    columns = {}
    for name, data_type in (
        column.split() for column in SCHEMAS[table_name].split(", ")
    ):
        parse = _STRING_PARSERS.get(data_type, str)
        values = (row.get(name) for row in rows)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[name] = pa.array(parsed, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet; tables without given rows are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            build_arrow_table(table, tables.pop(table, [])), f"{folder}/{table}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_rows(folder, table_name):
    """Read a Parquet table as a list of row dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_files(folder, files):
    """Write `{relative path: text or bytes}` under a folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


@contextmanager
def settings(spark, values):
    """Override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
