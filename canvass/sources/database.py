"""Read and write tables in an external relational database over JDBC.

Executors transfer rows over parallel connections. Every write loads a staging table first, then
updates the target table in a single transaction. Counts, maximum values and duplicate key checks
are pushed down to the database, so they transfer no row data.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from canvass.session import materialize
from canvass.sources.dialects import get_dialect
from canvass.sources.stores import (
    TableStats,
    TableLayout,
    Store,
    align_columns,
    filter_greater_than,
    get_string_columns,
    compute_text_widths,
)

DEFAULT_CONNECTIONS = 8

_JDBC_BATCH_SIZE = 10_000
_ROWS_PER_PARTITION = 1_000_000
_MAX_TASK_WAVES = 64
_MAX_STAGING_ATTEMPTS = 4
_PARTITION_COLUMN = "canvass_part"


class Database(Store):
    """A JDBC-backed store. Table names are case-sensitive: `table` or `schema.table`.

    `properties` are connection properties such as user and password, and are tested on
    construction. `connections` caps the concurrent connections per table to limit load on a shared
    database. Reads are partitioned by `split_column` for tables that have it.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        split_column: str | None = None,
    ):
        self.spark = spark
        self.dialect = get_dialect(url)
        self._options = {**(properties or {}), "url": url}
        self._connections = connections
        self._split_column = split_column
        jvm_timezone = spark._jvm.java.util.TimeZone.getDefault()
        if jvm_timezone.getRawOffset() or jvm_timezone.useDaylightTime():
            raise RuntimeError(
                f"JDBC would shift times by the JVM's zone, {jvm_timezone.getID()}; "
                "start all of Spark's JVMs with -Duser.timezone=UTC"
            )
        self.execute()

    def exists(self, table: str) -> bool:
        try:
            self.declared_widths(table)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in self.dialect.missing_table:
                return False
            raise
        return True

    def read(self, table: str) -> DataFrame:
        """Read the table in parallel partitions. Filters are pushed down to the database."""
        name = self.dialect.table_name(table)
        predicates = self._parts_of(table)
        return self._reader().jdbc(self._options["url"], name, predicates=predicates)

    def extent(self, table: str, column: str | None = None) -> TableStats:
        max_sql = f", MAX({self.dialect.quote(column)}) AS largest" if column else ""
        return TableStats(
            *self._select(f"COUNT(*) AS row_total{max_sql}", table).first()
        )

    def has_repeated_keys(self, table: str, key: str) -> bool:
        duplicates_clause = f"GROUP BY {self.dialect.quote(key)} HAVING COUNT(*) > 1"
        return not self._select(
            "COUNT(*) AS copies", table, duplicates_clause
        ).isEmpty()

    def declared_widths(self, table: str) -> dict[str, int | None]:
        """Map each column, in table order, to its VARCHAR width, or to None for other types."""
        with self._connection() as connection:
            schema_query = f"SELECT * FROM {self.dialect.table_name(table)} WHERE 1 = 0"
            metadata = (
                connection.createStatement().executeQuery(schema_query).getMetaData()
            )
            return {
                metadata.getColumnName(index): (
                    metadata.getPrecision(index)
                    if metadata.getColumnTypeName(index).upper() == "VARCHAR"
                    else None
                )
                for index in range(1, metadata.getColumnCount() + 1)
            }

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Load a new table and swap it in by rename, as some databases cannot roll back a DROP."""
        new_table = f"{table}__loading"
        old_table = f"{table}__retired"
        df = self._frozen(df)
        widths = compute_text_widths(df, get_string_columns(df))
        text_types = {
            name: self.dialect.text_type(width) for name, width in widths.items()
        }
        with self._staged(table, df, widths) as staging:
            self.execute(
                *self._drop_statements(new_table),
                *self._drop_statements(old_table),
                self._create_statement(new_table, df, text_types, layout),
                self._copy_statement(staging, new_table, df),
            )
        if self.exists(table):
            swap = self.dialect.rename_statements(
                [(table, old_table), (new_table, table)]
            )
            self.execute(*swap, f"DROP TABLE {self.dialect.table_name(old_table)}")
        else:
            self.execute(*self.dialect.rename_statements([(new_table, table)]))

    def append(
        self, table: str, df: DataFrame, widths: Mapping[str, int] | None = None
    ) -> None:
        if not self.exists(table):
            text_types = dict.fromkeys(get_string_columns(df), self.dialect.long_text)
            text_types |= {
                name: self.dialect.text_type(n) for name, n in (widths or {}).items()
            }
            self.execute(self._create_statement(table, df, text_types))
        with self._staged_for(table, df) as staging:
            self.execute(self._copy_statement(staging, table, df))

    def refill(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        # TRUNCATE commits implicitly in most databases, so readers would see an empty table.
        with self._staged_for(table, df) as staging:
            self.execute(
                f"DELETE FROM {self.dialect.table_name(table)}",
                self._copy_statement(staging, table, df),
            )

    def append_new(
        self, table: str, df: DataFrame, key: str, layout: TableLayout = TableLayout()
    ) -> None:
        self.append(
            table, filter_greater_than(df, key, self.extent(table, key).largest)
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: str,
        layout: TableLayout = TableLayout(),
        removed: DataFrame | None = None,
    ) -> None:
        quote_table = self.dialect.table_name
        key_col = self.dialect.quote(key)
        with ExitStack() as stack:
            staging_tables = [stack.enter_context(self._staged_for(table, df))]
            deletes = []
            if removed is not None:
                deleted_keys = self._frozen(removed.toDF(key))
                widths = compute_text_widths(
                    deleted_keys, get_string_columns(deleted_keys)
                )
                staging_tables.append(
                    stack.enter_context(
                        self._staged(f"{table}__gone", deleted_keys, widths)
                    )
                )
            for staging in staging_tables:
                if not self.dialect.distributed:
                    index_name = self.dialect.quote(f"{staging.rpartition('.')[2]}_key")
                    self.execute(
                        f"CREATE INDEX {index_name} ON {quote_table(staging)} ({key_col})"
                    )
                staged_keys = f"SELECT {key_col} FROM {quote_table(staging)}"
                deletes.append(
                    f"DELETE FROM {quote_table(table)} WHERE {key_col} IN ({staged_keys})"
                )
            self.execute(*deletes, self._copy_statement(staging_tables[0], table, df))

    def execute(self, *statements: str) -> None:
        """Execute SQL in the database. Multiple statements run in a single transaction."""
        with self._connection() as connection:
            if len(statements) == 1:
                connection.createStatement().execute(statements[0])
                return
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator:
        """Connect through Spark's connection factory, which finds drivers passed with --jars."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap({**self._options, "dbtable": "none"})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._options["url"])
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        return reader.options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE, **self._options
        )

    def _select(self, columns: str, table: str, clauses: str = "") -> DataFrame:
        query = f"SELECT {columns} FROM {self.dialect.table_name(table)} {clauses}"
        return self._reader().load(query=query)

    def _parts_of(self, table: str) -> list[str] | None:
        """Build one partition predicate per connection, such that each row matches exactly one.

        Uses ranges of the split column, falling back to the first non-constant integer, date or
        timestamp column. If none is usable, partitions by the total length of the string columns.
        """
        quote = self.dialect.quote
        df = self._reader().load(dbtable=self.dialect.table_name(table))
        range_types = (IntegralType, TimestampNTZType, DateType)
        candidates = [
            field.name for field in df.schema if isinstance(field.dataType, range_types)
        ]
        steps = range(1, self._connections)
        for column in map(
            quote, sorted(candidates, key=lambda name: name != self._split_column)
        ):
            low, high = self._select(
                f"MIN({column}) AS low, MAX({column}) AS high", table
            ).first()
            if low != high and steps:
                bounds = {
                    high - (high - low) * step // self._connections for step in steps
                }
                return _build_range_predicates(
                    column, [_to_jdbc_literal(bound) for bound in sorted(bounds)]
                )
        length_sql = " + ".join(
            f"COALESCE(LENGTH({quote(name)}), 0)" for name in get_string_columns(df)
        )
        return (
            [f"MOD({length_sql}, {self._connections}) = {n}" for n in (0, *steps)]
            if length_sql
            else None
        )

    def _frozen(self, df: DataFrame) -> DataFrame:
        """Checkpoint with one partition per connection, so that retries write the same rows."""
        return materialize(df.repartition(self._connections))

    @contextmanager
    def _staged_for(self, table: str, df: DataFrame) -> Iterator[str]:
        """Stage `df` for an existing table, widening the table's VARCHAR columns as needed."""
        declared_widths = self.declared_widths(table)
        df = self._frozen(align_columns(df, list(declared_widths), table))
        widths = compute_text_widths(df, get_string_columns(df))
        for name, width in widths.items():
            if declared_widths[name] is not None and declared_widths[name] < width:
                alter_clause = self.dialect.change_type.format(
                    column=self.dialect.quote(name), type=self.dialect.text_type(width)
                )
                self.execute(
                    f"ALTER TABLE {self.dialect.table_name(table)} {alter_clause}"
                )
        with self._staged(table, df, widths) as staging:
            yield staging

    @contextmanager
    def _staged(
        self, table: str, df: DataFrame, widths: Mapping[str, int]
    ) -> Iterator[str]:
        """Load `df` exactly once into a staging table for `table`, and drop it on exit."""
        staging = f"{table}__staging"
        dialect = self.dialect
        text_types = {
            name: (
                dialect.long_text
                if dialect.stages_long_text
                else dialect.text_type(width)
            )
            for name, width in widths.items()
        }
        rows_per_partition = max(
            _ROWS_PER_PARTITION, df.count() // (_MAX_TASK_WAVES * self._connections)
        )
        # The lower 33 bits of this ID are the row number within the Spark partition.
        wave = expr(
            f"int(monotonically_increasing_id() % {1 << 33} DIV {rows_per_partition})"
        )
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, wave * self._connections + spark_partition_id()
        )
        self.execute(
            *self._drop_statements(staging),
            self._create_statement(staging, partitioned_df, text_types),
        )
        try:
            self._send_exactly_once(partitioned_df, staging)
            yield staging
        finally:
            self.execute(f"DROP TABLE {dialect.table_name(staging)}")

    def _send_exactly_once(self, partitioned_df: DataFrame, staging: str) -> None:
        """Write partitions in waves of one per connection, then reload any with a wrong row count.

        Each task commits its partition in one transaction, which keeps retries cheap. Losing an
        executor just after the commit duplicates that partition. Only one count per partition is
        collected to the driver.
        """
        partition_col = self.dialect.quote(_PARTITION_COLUMN)
        expected_counts = dict(
            partitioned_df.groupBy(_PARTITION_COLUMN).count().collect()
        )
        pending_ids = list(expected_counts)
        for _ in range(_MAX_STAGING_ATTEMPTS):
            for wave in sorted(
                {part_id // self._connections for part_id in pending_ids}
            ):
                ids_in_wave = [
                    part_id
                    for part_id in pending_ids
                    if part_id // self._connections == wave
                ]
                self._send(
                    partitioned_df.filter(col(_PARTITION_COLUMN).isin(ids_in_wave)),
                    staging,
                )
            counts_df = self._select(
                f"{partition_col}, COUNT(*) AS row_total",
                staging,
                f"GROUP BY {partition_col}",
            )
            actual_counts = dict(counts_df.collect())
            pending_ids = [
                part_id
                for part_id, count in expected_counts.items()
                if actual_counts.get(part_id) != count
            ]
            if not pending_ids:
                return
            ids_sql = ", ".join(map(str, pending_ids))
            self.execute(
                f"DELETE FROM {self.dialect.table_name(staging)} WHERE {partition_col} IN ({ids_sql})"
            )
        raise RuntimeError(
            f"{staging} still has wrong counts after {_MAX_STAGING_ATTEMPTS} attempts"
        )

    def _send(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").options(
            batchsize=_JDBC_BATCH_SIZE, **self._options
        )
        writer.save(mode="append", dbtable=self.dialect.table_name(table))

    def _drop_statements(self, table: str) -> list[str]:
        return (
            [f"DROP TABLE {self.dialect.table_name(table)}"]
            if self.exists(table)
            else []
        )

    def _create_statement(
        self,
        table: str,
        df: DataFrame,
        text_types: Mapping[str, str],
        layout: TableLayout = TableLayout(),
    ) -> str:
        dialect = self.dialect
        columns = ", ".join(
            f"{dialect.quote(field.name)} "
            f"{text_types.get(field.name) or dialect.value_type(field.dataType)}"
            for field in df.schema
        )
        sql = f"CREATE TABLE {dialect.table_name(table)} ({columns})"
        if dialect.distributed and layout.distkey:
            sql += f" DISTKEY ({dialect.quote(layout.distkey)})"
        if dialect.distributed and layout.sortkey:
            sql += f" SORTKEY ({dialect.quote(layout.sortkey)})"
        return sql

    def _copy_statement(self, staging: str, table: str, df: DataFrame) -> str:
        quote_table = self.dialect.table_name
        columns = ", ".join(map(self.dialect.quote, df.columns))
        return f"INSERT INTO {quote_table(table)} ({columns}) SELECT {columns} FROM {quote_table(staging)}"


def _build_range_predicates(column: str, bounds: list[str]) -> list[str]:
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _to_jdbc_literal(value: int | date) -> str:
    """Format a SQL literal, using the portable JDBC escape syntax for dates and timestamps."""
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return str(value)
