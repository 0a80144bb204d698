"""Document-level processing of report files: file statistics, XML profiling and JSON export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    btrim,
    col,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    replace,
    sha2,
    try_element_at,
    zeroifnull,
)

from canvass.functions.markup import TEXT_KEY, WHITESPACE, count_elements, xml_to_json
from canvass.functions.text import null_if_empty
from canvass.session import limit_arrow_batch_size
from canvass.sources.files import read_json_lines, write_json_lines

_LEAF_ARRAY_TYPE = f"array<struct<`{TEXT_KEY}` string>>"

# Schema for the subset of the exported JSON that `summarise_json` reads.
_JSON_SCHEMA = f"""
    path string,
    document map<string, struct<
        report_metadata array<struct<org_name {_LEAF_ARRAY_TYPE}, report_id {_LEAF_ARRAY_TYPE}>>,
        record array<struct<row array<struct<source_ip {_LEAF_ARRAY_TYPE}>>>>
    >>"""


def compute_file_stats(files: DataFrame) -> DataFrame:
    """Compute the size, line feed count and SHA-256 digest of each file's `content`."""
    size = octet_length("content").cast("bigint")
    without_line_feeds = replace(col("content").cast("string"), lit("\n"))
    return files.select(
        "path",
        size.alias("size_bytes"),
        (size - octet_length(without_line_feeds)).alias("line_feeds"),
        sha2("content", 256).alias("sha256"),
    )


def profile_element_paths(files: DataFrame) -> DataFrame:
    """Count occurrences of each element path in well-formed files, including unexpected paths."""
    limit_arrow_batch_size(files.sparkSession)
    return (
        files.select(count_elements("body").alias("counts"))
        .select(explode("counts").alias("element_path", "elements"))
        .groupBy("element_path")
        .agg(
            count("*").alias("files"),
            F.sum("elements").alias("occurrences"),
            F.max("elements").alias("most_in_one_file"),
        )
    )


def export_json(files: DataFrame, export_dir: str) -> None:
    """Write each well-formed file's path and XML tree as JSON Lines, overwriting `export_dir`."""
    limit_arrow_batch_size(files.sparkSession)
    converted = files.select(
        "path", xml_to_json("body")["json_text"].alias("json_text")
    )
    write_json_lines(converted.filter("json_text IS NOT NULL"), "json_text", export_dir)


def summarise_json(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a JSON export and return each report's identifiers, record count and last source IP."""
    return (
        read_json_lines(spark, export_dir, _JSON_SCHEMA)
        .select("path", explode("document").alias("root_name", "root"))
        .select(
            "path",
            "root_name",
            _last_text(col("root.report_metadata.org_name")).alias("org_name"),
            _last_text(col("root.report_metadata.report_id")).alias("report_id"),
            zeroifnull(array_size("root.record")).alias("records"),
            _last_text(_last_element(col("root.record"))["row"]["source_ip"]).alias(
                "last_source_ip"
            ),
        )
    )


def _last_element(elements: Column) -> Column:
    return try_element_at(elements, lit(-1))


def _last_text(leaves_per_parent: Column) -> Column:
    leaf = _last_element(flatten(array_compact(leaves_per_parent)))
    return null_if_empty(btrim(leaf[TEXT_KEY], lit(WHITESPACE)))
