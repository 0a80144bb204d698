"""Resolve command-line addresses to sources and stores.

    jdbc:postgresql://host/db   an external database (also mysql, redshift and derby)
    warehouse:crm               the `crm` schema in the Spark catalog
    anything else               a read-only directory of Parquet tables

Database credentials are passed separately as `login`: either a mapping with `user` and `password`,
or an environment variable prefix such as 'CRM' for CRM_USER and CRM_PASSWORD. This keeps passwords
out of shell history and lets the source and destination use different credentials.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from canvass.sources.database import Database
from canvass.sources.stores import Source, Store, quoted
from canvass.sources.tables import ParquetFolder
from canvass.sources.warehouse import Warehouse

DATABASE_PREFIX = "jdbc:"
WAREHOUSE_PREFIX = "warehouse:"
DEFAULT_LOGIN = "CANVASS_DB"

Login = str | Mapping[str, str]


def open_database(
    spark: SparkSession, url: str, login: Login = DEFAULT_LOGIN, **db_options
) -> Database:
    """Open a JDBC database, forwarding `db_options` (`connections` and `split_column`)."""
    if isinstance(login, str):
        env_vars = {name: f"{login}_{name.upper()}" for name in ("user", "password")}
        login = {name: os.environ[v] for name, v in env_vars.items() if v in os.environ}
    return Database(spark, url, login, **db_options)


def open_store(spark: SparkSession, address: str, **db_options) -> Store:
    """Open a database or warehouse schema. `db_options` are forwarded to `open_database`."""
    if address.startswith(DATABASE_PREFIX):
        return open_database(spark, address, **db_options)
    if address.startswith(WAREHOUSE_PREFIX):
        return Warehouse(spark, address.removeprefix(WAREHOUSE_PREFIX))
    raise ValueError(
        f"A destination starts with {DATABASE_PREFIX!r} or {WAREHOUSE_PREFIX!r}"
    )


def open_source(spark: SparkSession, address: str, **db_options) -> Source:
    """Open a database, warehouse schema or Parquet directory for reading."""
    if address.startswith(DATABASE_PREFIX):
        return open_database(spark, address, **db_options)
    if address.startswith(WAREHOUSE_PREFIX):
        schema = address.removeprefix(WAREHOUSE_PREFIX)
        if not spark.catalog.databaseExists(quoted(schema)):
            raise ValueError(f"There is no schema {schema!r} to read from")
        return Warehouse(spark, schema)
    return ParquetFolder(spark, address)
