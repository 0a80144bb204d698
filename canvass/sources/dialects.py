"""SQL dialects for the external databases that tables can be synced with."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, DecimalType

_STANDARD_TYPES = {
    "boolean": "BOOLEAN",
    "byte": "SMALLINT",
    "short": "SMALLINT",
    "integer": "INTEGER",
    "long": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Dialect:
    """A database's SQL syntax and types. `missing_table` lists its table-not-found SQLSTATEs."""

    missing_table: tuple[str, ...]
    longest_varchar: int
    long_text: str
    binary: str
    timestamp: str = "TIMESTAMP"
    quote_mark: str = '"'
    change_type: str = "ALTER COLUMN {column} TYPE {type}"
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    # DDL statements auto-commit, but a single statement can rename several tables.
    commits_definitions: bool = False
    # Uses distribution and sort keys instead of indexes.
    distributed: bool = False
    # Spark binds null strings as CLOBs, which this database rejects for VARCHAR columns.
    stages_long_text: bool = False

    def quote(self, name: str) -> str:
        """Quote and escape an identifier."""
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def table_name(self, table: str) -> str:
        """Quote a `table` or `schema.table` name."""
        return ".".join(map(self.quote, table.split(".")))

    def rename_statements(self, renames: Sequence[tuple[str, str]]) -> list[str]:
        """Build statements that apply the `(old, new)` renames atomically in one transaction."""
        quote_table = self.table_name
        if self.commits_definitions:
            clauses = (
                f"{quote_table(old)} TO {quote_table(new)}" for old, new in renames
            )
            return ["RENAME TABLE " + ", ".join(clauses)]
        return [
            self.rename.format(
                old=quote_table(old), new=self.quote(new.rpartition(".")[2])
            )
            for old, new in renames
        ]

    def text_type(self, width: int) -> str:
        """Return the narrowest text type that holds `width` bytes."""
        return f"VARCHAR({width})" if width <= self.longest_varchar else self.long_text

    def value_type(self, data_type: DataType) -> str:
        """Map a non-string Spark type to a database column type."""
        if isinstance(data_type, DecimalType):
            return f"DECIMAL({data_type.precision},{data_type.scale})"
        timestamp_types = dict.fromkeys(("timestamp", "timestamp_ntz"), self.timestamp)
        types = {**_STANDARD_TYPES, **timestamp_types, "binary": self.binary}
        if data_type.typeName() not in types:
            raise ValueError(
                f"A database column cannot hold {data_type.simpleString()}"
            )
        return types[data_type.typeName()]


DIALECTS = {
    "postgresql": Dialect(("42P01", "3F000"), 10_485_760, "TEXT", "BYTEA"),
    "redshift": Dialect(
        ("42P01", "3F000"), 65_535, "VARCHAR(MAX)", "VARBYTE", distributed=True
    ),
    # MySQL's 64 KB row limit covers all VARCHAR columns, so switch to LONGTEXT at a low width.
    "mysql": Dialect(
        ("42S02",),
        1_024,
        "LONGTEXT",
        "LONGBLOB",
        timestamp="DATETIME(6)",
        quote_mark="`",
        change_type="MODIFY COLUMN {column} {type}",
        commits_definitions=True,
    ),
    "derby": Dialect(
        ("42X05", "42Y07"),
        32_672,
        "CLOB",
        "BLOB",
        change_type="ALTER COLUMN {column} SET DATA TYPE {type}",
        rename="RENAME TABLE {old} TO {new}",
        stages_long_text=True,
    ),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL. Errors omit the URL, which may contain a password."""
    db_type = url.removeprefix("jdbc:").partition(":")[0].lower()
    if db_type not in DIALECTS:
        raise ValueError(
            f"Unsupported kind of database {db_type!r}; use one of {sorted(DIALECTS)}"
        )
    return DIALECTS[db_type]
