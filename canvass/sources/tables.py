"""Schemas and Parquet readers for the organisation's source tables."""

from pyspark.sql import DataFrame, SparkSession

from canvass.sources import filesystem
from canvass.sources.files import MAX_FILE_AGE
from canvass.sources.stores import Source

_USER_COLUMNS = (
    "id bigint, email string, first_name string, last_name string, city string, state string, "
    "longitude double, latitude double, subscription_status string, tag string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

SCHEMAS = {
    "core_user": _USER_COLUMNS,
    "core_subscription": "id bigint, user_id bigint, list_id bigint, created_at timestamp_ntz",
    "core_mailing": (
        "id bigint, created_at timestamp_ntz, expected_send_count bigint, subject string"
    ),
    "campaigner_list": (
        "campaigner_id bigint, first_name string, last_name string, team string, status string"
    ),
    "core_open": "id bigint, user_id bigint, mailing_id bigint, created_at timestamp_ntz",
    "core_action": (
        "id bigint, user_id bigint, page_id bigint, mailing_id bigint, referring_user_id bigint, "
        "source string, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "core_order": (
        "id bigint, user_id bigint, action_id bigint, created_at timestamp_ntz, status string, "
        "total decimal(12,2)"
    ),
    "core_transaction": (
        "id bigint, order_id bigint, created_at timestamp_ntz, type string, status string, "
        "success int, amount decimal(12,2)"
    ),
    "core_orderrecurring": (
        "id bigint, order_id bigint, status string, account string, amount decimal(12,2), "
        "created_at timestamp_ntz"
    ),
    "user_feed": f"seq bigint, kind string, received_at timestamp_ntz, {_USER_COLUMNS}",
    "user_deletes": (
        "seq bigint, received_at timestamp_ntz, user_id bigint, deleted_at timestamp_ntz"
    ),
    "dmarc_files": "path string, modified_at timestamp_ntz, body string",
    "dmarc_archives": "path string, modified_at timestamp_ntz, content binary",
}


class ParquetFolder(Source):
    """Reads each table from `<folder>/<name>.parquet`, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def exists(self, table: str) -> bool:
        return filesystem.exists(self._spark, self._path(table))

    def read(self, table: str) -> DataFrame:
        return self._spark.read.load(self._path(table), "parquet", SCHEMAS.get(table))

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"


def stream_table(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `<landing_dir>/<table>` using the table's declared schema."""
    return spark.readStream.load(
        f"{landing_dir}/{table}",
        "parquet",
        SCHEMAS[table],
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
