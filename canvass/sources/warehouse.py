"""File-based tables in the Spark catalog: Parquet unless they already exist in another format.

Tables are never overwritten in place. Data is written to a new directory before the catalog
location of the table, or of each changed partition, is updated. A failed load therefore changes
nothing, and running queries keep their files. `unused_folders` lists unreferenced directories.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, pmod, struct, to_json, when
from pyspark.sql.types import IntegralType

from canvass.session import new_checkpoint_path
from canvass.sources import filesystem
from canvass.sources.stores import (
    TableLayout,
    Store,
    align_columns,
    quoted,
    filter_greater_than,
    compute_text_widths,
)

# Table property holding the starting high-water mark of an in-progress append.
_APPEND_WATERMARK_PROPERTY = "canvass.appendingAbove"

# Table property holding the new data directory while partition locations are being updated.
_REPOINT_TARGET_PROPERTY = "canvass.repointingTo"

# Partition column for key-range partitioning, and the table property holding its SQL expression.
_RANGE_COLUMN = "_key_range"
_KEY_RANGE_PROPERTY = "canvass.keyRange"

_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark reads a VARCHAR column as a string, and keeps its declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class TableDefinition:
    """A table's catalog definition: `(name, type)` columns, VARCHAR widths and storage settings.

    Partitioning uses either existing columns or an extra one computed by the `key_range` expression.
    """

    columns: tuple[tuple[str, str], ...]
    widths: Mapping[str, int]
    layout: TableLayout = TableLayout()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: tuple[str, ...] = ()
    key_range: str | None = None

    @property
    def is_hand_made(self) -> bool:
        """Whether the table has a user-defined format or partitioning, which syncs preserve."""
        return self.file_format != "parquet" or bool(
            self.partitions and not self.key_range
        )

    def columns_sql(self) -> dict[str, str]:
        """Return each column's DDL, keyed by column name."""
        types = dict(self.columns) | {
            name: f"varchar({n})" for name, n in self.widths.items()
        }
        types |= {_RANGE_COLUMN: "bigint"} if self.key_range else {}
        return {
            name: f"{quoted(name)} {data_type}" for name, data_type in types.items()
        }

    def as_sql(self) -> str:
        """Build the CREATE TABLE clauses between the table name and LOCATION."""
        sql = f"({', '.join(self.columns_sql().values())}) USING {self.file_format}"
        if self.options:
            options = (
                f"{_to_string_literal(name)} = {_to_string_literal(value)}"
                for name, value in self.options.items()
            )
            sql += f" OPTIONS ({', '.join(options)})"
        if self.partitions:
            sql += f" PARTITIONED BY ({', '.join(map(quoted, self.partitions))})"
        if self.key_range:
            sql += f" TBLPROPERTIES ({_to_string_literal(_KEY_RANGE_PROPERTY)} = {_to_string_literal(self.key_range)})"
        if self.layout.distkey:
            sql += f" CLUSTERED BY ({quoted(self.layout.distkey)})"
            if self.layout.sortkey:
                sql += f" SORTED BY ({quoted(self.layout.sortkey)})"
            sql += f" INTO {self.layout.buckets} BUCKETS"
        return sql

    def laid_out(self, layout: TableLayout, df: DataFrame) -> TableDefinition:
        """Return a copy with the given layout and key-range partitions that split `df` evenly.

        Integer keys use contiguous ranges to keep recent ids together; other keys are hashed.
        """
        if layout.ranges == 1 or not layout.distkey:
            return replace(self, layout=layout, partitions=(), key_range=None)
        key = quoted(layout.distkey)
        range_expr = f"pmod(xxhash64({key}), {layout.ranges})"
        if isinstance(df.select(key).schema[0].dataType, IntegralType):
            min_key, max_key = df.agg(F.min(key), F.max(key)).first()
            if min_key is not None:
                range_expr = (
                    f"{key} DIV {min((max_key - min_key) // layout.ranges + 1, 2**62)}"
                )
        return replace(
            self, layout=layout, partitions=(_RANGE_COLUMN,), key_range=range_expr
        )

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add the key-range partition column, if the table has one."""
        return (
            df.withColumn(_RANGE_COLUMN, expr(self.key_range)) if self.key_range else df
        )

    def widened_for(self, df: DataFrame) -> TableDefinition:
        """Return a copy with VARCHAR columns widened to fit `df`."""
        required = compute_text_widths(df, self.widths)
        return replace(
            self,
            widths={name: max(self.widths[name], required[name]) for name in required},
        )

    def retyped_for(self, existing_df: DataFrame, df: DataFrame) -> TableDefinition:
        """Return a copy with text and numeric types widened to fit both existing and new rows."""
        return replace(
            self.widened_for(df), columns=tuple(existing_df.union(df).dtypes)
        )

    def arrange(
        self, df: DataFrame, fallback: TableLayout = TableLayout()
    ) -> DataFrame:
        """Repartition and sort `df` for the table's layout, or for `fallback` if it has none.

        Rows are co-located by partition and bucket, so that no task writes a file to every
        partition and bucket.
        """
        df = self.with_range(df)
        partition_cols = [col(quoted(name)) for name in self.partitions]
        layout = fallback if self.layout == TableLayout() else self.layout
        if layout.distkey:
            key = col(quoted(layout.distkey))
            if layout.one_file_per_key:
                # Null keys need no co-location, so hash the whole row to spread them evenly.
                row_string = struct(*map(quoted, df.columns)).cast("string")
                shuffle_hash = when(key.isNull(), F.hash(row_string)).otherwise(
                    F.hash(key)
                )
                df = df.repartitionById(
                    layout.buckets, pmod(shuffle_hash, layout.buckets)
                )
            else:
                bucketed_df = df.withColumn(
                    "_bucket", pmod(F.hash(key), layout.buckets)
                )
                df = bucketed_df.hint("rebalance", *partition_cols, "_bucket").drop(
                    "_bucket"
                )
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if layout.sortkey:
            df = df.sortWithinPartitions(*partition_cols, quoted(layout.sortkey))
        return df


class Warehouse(Store):
    """A store backed by a catalog schema, created if missing. Use `schema.table` for other schemas.

    If no schema is given, a new one is created in the session's shared directory. Tables are
    bucketed by their distribution key, so later joins on that key do not shuffle them.
    """

    def __init__(self, spark: SparkSession, schema: str | None = None):
        self.spark = spark
        self._own = filesystem.ManagedFolders(spark)
        self.schema = schema or f"canvass_{uuid.uuid4().hex}"
        location = (
            ""
            if schema
            else f" LOCATION {_to_string_literal(new_checkpoint_path(spark, 'schema'))}"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)}{location}")

    def full_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return ".".join(map(quoted, self._schema_and_name(table)))

    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self.full_name(table)):
            if self.spark.catalog.tableExists(
                self.full_name(_staging_table_name(table))
            ):
                self._repoint_partitions(table)
            return True
        swap_interrupted = self.spark.catalog.tableExists(
            self.full_name(_backup_table_name(table))
        )
        if swap_interrupted:
            self._rename(_backup_table_name(table), table)
        return swap_interrupted

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table)).drop(_RANGE_COLUMN)

    def definition(self, table: str) -> TableDefinition:
        """Read an existing table's definition from the catalog."""
        existing_df = self.read(table)
        details = self._details(table)
        file_format = details.get("provider", "").lower()
        if (
            file_format not in _FILE_FORMATS
            or len(details.get("bucket_columns", [])) > 1
        ):
            raise ValueError(
                f"{table} can only be replaced: it is not a file table with at most one bucket key"
            )
        widths = {
            field.name: int(match[1])
            for field in existing_df.schema
            if (
                match := re.fullmatch(
                    r"varchar\((\d+)\)", field.metadata.get(_DECLARED_TYPE_KEY, "")
                )
            )
        }
        keys = (
            details.get("bucket_columns", [])[:1] + details.get("sort_columns", [])[:1]
        )
        layout = (
            TableLayout(*keys, buckets=details["num_buckets"])
            if keys
            else TableLayout()
        )
        return TableDefinition(
            tuple(existing_df.dtypes),
            widths,
            layout,
            file_format,
            details.get("storage_properties", {}),
            tuple(details.get("partition_columns", ())),
            details.get("table_properties", {}).get(_KEY_RANGE_PROPERTY),
        )

    def unused_folders(self, table: str) -> list[str]:
        """List directories from superseded or failed loads. Expire them only while no load runs."""
        details = self._details(table)
        base_path = self._home_folder(table)
        active_paths = [details["location"] + "/"]
        if details.get("partition_columns"):
            active_paths += self.read(table).inputFiles()
        folders = filesystem.glob_paths(self.spark, f"{base_path}{{,.versions/*}}")
        names = {folder: f"/{folder.rpartition('/')[2]}/" for folder in folders}
        return [
            folder
            for folder in folders
            if not any(names[folder] in path for path in active_paths)
        ]

    def discard_own_versions(self, table: str) -> list[str]:
        """Delete unused directories written by this instance and return the remaining ones."""
        for folder in self.unused_folders(table):
            self._own.discard(
                f"{self._home_folder(table)}.versions/{folder.rpartition('/')[2]}"
            )
        return self.unused_folders(table)

    def save(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Replace a table with `df` and read it back."""
        self.replace(table, df, layout)
        return self.read(table)

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        widths: Mapping[str, int] | None = None,
    ) -> None:
        """Create or replace the table from `df`, declaring the columns in `widths` as VARCHAR."""
        new_def = TableDefinition(tuple(df.dtypes), widths or {}).laid_out(layout, df)
        self._load(table, new_def.arrange(df), new_def)
        self._swap_in(table)

    def append(
        self, table: str, df: DataFrame, widths: Mapping[str, int] | None = None
    ) -> None:
        if self.exists(table):
            self._insert(
                table, self.definition(table).arrange(self._lined_up(table, df))
            )
        else:
            self.replace(table, df, widths=widths)

    def refill(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        old_def = self.definition(table)
        df = self._lined_up(table, df)
        new_def = old_def.widened_for(df)
        self._publish(
            table,
            self._load(table, new_def.arrange(df, layout), new_def),
            old_def,
            new_def,
        )

    def append_new(
        self, table: str, df: DataFrame, key: str, layout: TableLayout = TableLayout()
    ) -> None:
        """Append rows above the table's maximum key as new files.

        Files become visible one at a time, so an interrupted append can leave gaps below the
        maximum key. The starting high-water mark is therefore saved as a table property first. If
        it is still set, the next run resumes from it and appends only the missing rows.
        """
        self.spark.catalog.refreshTable(self.full_name(table))
        old_def = self.definition(table)
        existing_df = self.read(table)
        df = self._lined_up(table, df)
        saved_watermark = (
            self._details(table)
            .get("table_properties", {})
            .get(_APPEND_WATERMARK_PROPERTY)
        )
        if saved_watermark is None:
            watermark = existing_df.agg(F.max(quoted(key)).cast("string")).first()[0]
            df = filter_greater_than(df, key, watermark)
        else:
            watermark = json.loads(saved_watermark)
            df = filter_greater_than(df, key, watermark).exceptAll(
                filter_greater_than(existing_df, key, watermark)
            )

        new_def = old_def.retyped_for(existing_df, df)
        if new_def.columns != old_def.columns:
            # Widening a numeric type requires rewriting the data files.
            self._load(table, new_def.arrange(existing_df.union(df), layout), new_def)
            self._swap_in(table)
            return
        self._widen(table, old_def, new_def)
        property_key = _to_string_literal(_APPEND_WATERMARK_PROPERTY)
        self._alter(
            table,
            f"SET TBLPROPERTIES ({property_key} = {_to_string_literal(json.dumps(watermark))})",
        )
        self._insert(table, old_def.arrange(df, layout))
        self._alter(table, f"UNSET TBLPROPERTIES ({property_key})")

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: str,
        layout: TableLayout = TableLayout(),
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows by writing to a new directory, widening numeric and text types as needed.

        For partitioned tables, only affected partitions are rewritten. A table is partitioned by
        key range once `layout` specifies multiple ranges, so only small tables are fully rewritten.
        Those bucketed by the key are merged bucket by bucket, without a shuffle.
        """
        old_def = self.definition(table)
        existing_df = self.read(table)
        df = self._lined_up(table, df)
        new_def = old_def.retyped_for(existing_df, df)
        needs_partitioning = layout.ranges > 1 and not old_def.partitions
        if (
            layout.distkey
            and not old_def.is_hand_made
            and (layout != old_def.layout or needs_partitioning)
        ):
            new_def = new_def.laid_out(layout, existing_df.union(df))
        delete_keys_df = df.select(quoted(key))
        if removed is not None:
            delete_keys_df = delete_keys_df.union(removed)

        same_storage = replace(new_def, widths=old_def.widths) == old_def
        if same_storage and old_def.partitions:
            self._widen(table, old_def, new_def)
            self._rewrite_partitions(table, new_def, df, delete_keys_df)
            return
        if same_storage and old_def.layout.distkey == key:
            unchanged_df = existing_df.join(
                delete_keys_df.hint("merge"), key, "left_anti"
            )
            merged_df = new_def.arrange(df).unionByName(unchanged_df)
        else:
            merged_df = new_def.arrange(
                df.unionByName(existing_df.join(delete_keys_df, key, "left_anti")),
                layout,
            )
        self._publish(table, self._load(table, merged_df, new_def), old_def, new_def)

    def _rewrite_partitions(
        self,
        table: str,
        definition: TableDefinition,
        df: DataFrame,
        delete_keys_df: DataFrame,
    ) -> None:
        """Rewrite only partitions that receive rows from `df` or hold a key in `delete_keys_df`."""
        [key], existing_df = delete_keys_df.columns, self.spark.table(
            self.full_name(table)
        )
        if definition.key_range and definition.layout.distkey == key:
            deletes_df = definition.with_range(delete_keys_df)
        else:
            deletes_df = existing_df.join(delete_keys_df, key, "left_semi")
        values = [
            expr(f"nullif(string({quoted(name)}), '')")
            for name in definition.partitions
        ]
        partition_key = to_json(array(*values))
        # Safe to collect: one row per partition, as in the catalog itself.
        partitions_df = (
            deletes_df.select(partition_key)
            .union(definition.with_range(df).select(partition_key))
            .distinct()
        )
        affected_partitions = [key_json for (key_json,) in partitions_df.collect()]
        if not affected_partitions:
            return
        unchanged_df = existing_df.filter(partition_key.isin(affected_partitions)).join(
            delete_keys_df, key, "left_anti"
        )
        merged_df = definition.arrange(df.unionByName(unchanged_df.drop(_RANGE_COLUMN)))
        folder = self._load(table, merged_df, definition)
        # A partition whose rows were all deleted gets an empty directory.
        specs = (
            _partition_sql(zip(definition.partitions, json.loads(key_json)))
            for key_json in affected_partitions
        )
        self._alter(_staging_table_name(table), f"ADD IF NOT EXISTS {' '.join(specs)}")
        self._alter(
            table,
            f"SET TBLPROPERTIES ({_to_string_literal(_REPOINT_TARGET_PROPERTY)} = {_to_string_literal(folder)})",
        )
        self._repoint_partitions(table)

    def _repoint_partitions(self, table: str) -> None:
        """Point partitions at fully loaded staging data. If interrupted, `exists` resumes this."""
        folder = (
            self._details(table)
            .get("table_properties", {})
            .get(_REPOINT_TARGET_PROPERTY)
        )
        if folder is None:
            return
        staging_table = self.full_name(_staging_table_name(table))
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {staging_table}").collect():
            spec = _partition_sql(
                map(unquote, part.split("=")) for part in path.split("/")
            )
            location = _to_string_literal(f"{folder}/{path}")
            self._alter(table, f"ADD IF NOT EXISTS {spec} LOCATION {location}")
            self._alter(table, f"{spec} SET LOCATION {location}")
        self._alter(
            table,
            f"UNSET TBLPROPERTIES ({_to_string_literal(_REPOINT_TARGET_PROPERTY)})",
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _widen(
        self, table: str, old_def: TableDefinition, new_def: TableDefinition
    ) -> None:
        """Widen VARCHAR columns as a metadata-only change, which Spark SQL does not support."""
        if new_def.widths != old_def.widths:
            state = self.spark._jsparkSession.sessionState()
            columns = [
                sql
                for name, sql in new_def.columns_sql().items()
                if name not in new_def.partitions
            ]
            state.catalog().alterTableDataSchema(
                state.sqlParser().parseTableIdentifier(self.full_name(table)),
                state.sqlParser().parseTableSchema(", ".join(columns)),
            )
            self.spark.catalog.refreshTable(self.full_name(table))

    def _schema_and_name(self, table: str) -> tuple[str, str]:
        schema, _, name = table.rpartition(".")
        return schema or self.schema, name

    def _home_folder(self, table: str) -> str:
        schema, name = self._schema_and_name(table)
        schema_location = unquote(
            self.spark.catalog.getDatabase(quoted(schema)).locationUri
        )
        return f"{schema_location}/{name}"

    def _lined_up(self, table: str, df: DataFrame) -> DataFrame:
        return align_columns(df, self.read(table).columns, table)

    def _details(self, table: str) -> dict:
        details_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        )
        return json.loads(details_df.first()[0])

    def _declare_successor(self, table: str, definition_sql: str, folder: str) -> None:
        """Recreate the staging table. It is external, so dropping a leftover keeps its files."""
        staging_table = self.full_name(_staging_table_name(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} {definition_sql} LOCATION {_to_string_literal(folder)}"
        )

    def _load(self, table: str, df: DataFrame, definition: TableDefinition) -> str:
        """Load `df` into a staging table in a new directory and return that directory."""
        folder = f"{self._home_folder(table)}.versions/{uuid.uuid4().hex}"
        self._own.add(folder)
        self._declare_successor(table, definition.as_sql(), folder)
        self._insert(_staging_table_name(table), df)
        return folder

    def _insert(self, table: str, df: DataFrame) -> None:
        df.write.insertInto(self.full_name(table))

    def _publish(
        self,
        table: str,
        folder: str,
        old_def: TableDefinition,
        new_def: TableDefinition,
    ) -> None:
        if new_def != old_def or new_def.partitions:
            self._swap_in(table)
        else:
            self._alter(table, f"SET LOCATION {_to_string_literal(folder)}")
            self.spark.sql(f"DROP TABLE {self.full_name(_staging_table_name(table))}")

    def _swap_in(self, table: str) -> None:
        """Rename the staging table to `table`. If interrupted, `exists` rolls back the swap."""
        if not self.exists(table):
            self._rename(_staging_table_name(table), table)
            return
        drop_backup_sql = (
            f"DROP TABLE IF EXISTS {self.full_name(_backup_table_name(table))}"
        )
        self.spark.sql(drop_backup_sql)
        self._rename(table, _backup_table_name(table))
        self._rename(_staging_table_name(table), table)
        self.spark.sql(drop_backup_sql)

    def _rename(self, table: str, new_name: str) -> None:
        self._alter(table, f"RENAME TO {self.full_name(new_name)}")

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} {clause}")


def _staging_table_name(table: str) -> str:
    return f"{table}__loading"


def _backup_table_name(table: str) -> str:
    return f"{table}__retired"


def _partition_sql(values: Iterable[Iterable[str | None]]) -> str:
    """Build a PARTITION clause from pairs of column name and string value."""
    terms = (
        f"{quoted(name)} = {'NULL' if value in (None, _NULL_PARTITION) else _to_string_literal(value)}"
        for name, value in values
    )
    return f"PARTITION ({', '.join(terms)})"


def _to_string_literal(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
