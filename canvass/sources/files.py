"""Export DataFrames as CSV, JSON Lines and day-partitioned Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, left, length, lit, struct, to_json
from pyspark.sql.types import StructType

from canvass.session import new_checkpoint_path, get_shuffle_partitions
from canvass.sources.stores import quoted

# By default, a file stream skips files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

# RFC 4180 quoting with no whitespace trimming, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_export_path(spark: SparkSession, export_dir: str | None, name: str) -> str:
    """Return a dedicated subdirectory for an export, so overwriting it affects nothing else."""
    return f"{export_dir or new_checkpoint_path(spark, 'export')}/{name}"


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a CSV export and read it back. CSV cannot distinguish null from empty strings."""
    rows.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite", quoteAll=True)
    reader = rows.sparkSession.read.options(**_CSV_OPTIONS)
    return reader.csv(folder, rows.schema, multiLine=True, mode="FAILFAST").fillna("")


def write_json_lines(rows: DataFrame, json_column: str, folder: str) -> None:
    """Overwrite a JSON Lines export with `json_column` as "document", plus the other columns."""
    metadata_json = to_json(
        struct(*(name for name in rows.columns if name != json_column))
    )
    json_prefix = left(metadata_json, length(metadata_json) - 1)
    line = concat(json_prefix, lit(',"document":'), json_column, lit("}"))
    rows.select(line).write.mode("overwrite").text(folder)


def read_json_lines(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read JSON Lines of any nesting depth with an explicit schema, failing on malformed lines."""
    parser_limits = dict.fromkeys(("maxNestingDepth", "maxStringLen"), 2**31 - 1)
    return spark.read.options(**parser_limits).json(
        folder, schema, lineSep="\n", mode="FAILFAST"
    )


def write_partitioned_by_day(
    rows: DataFrame, day_column: str, folder: str
) -> DataFrame:
    """Overwrite a Parquet export partitioned by day and read it back.

    Range partitioning gives low-volume days one file and splits bulk-edit days across many tasks.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    row_hash = F.hash(*map(quoted, rows.columns))
    balanced_df = rows.repartitionByRange(num_partitions, day_column, row_hash)
    balanced_df.write.parquet(folder, mode="overwrite", partitionBy=day_column)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
