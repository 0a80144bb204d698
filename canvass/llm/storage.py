"""Helpers for sharing intermediate tables, binary files and models across a job's tasks."""

import pickle
from itertools import count

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from canvass.session import new_checkpoint_path
from canvass.sources.filesystem import ManagedFolders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, folder: str) -> DataFrame:
    """Materialize a DataFrame to a new Parquet folder and read it back, to survive executor loss.

    Eager shuffle cleanup is enabled for the write, since its shuffle files are never reused.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


class Scratch:
    """Context manager that stores intermediate tables under a checkpoint path deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_checkpoint_path(spark, "scratch")
        self._own = ManagedFolders(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._own.add(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._own.discard(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and truncate its lineage."""
        return store(df, f"{self._folder}/{next(self._numbers)}")


def write_blobs(blobs_df: DataFrame, folder: str, per_file: int) -> None:
    """Write the binary column `blob` as concatenated raw bytes to files in a new folder.

    Uses Spark's text writer because it preserves bytes, commits only one attempt per task and
    supports any file system. It appends a line separator to every row, so each blob must end in a
    zero byte, which is stripped here and written back as that separator.
    """
    body = expr("substring(blob, 1, length(blob) - 1)").cast("string")
    writer = blobs_df.select(body).write.option("maxRecordsPerFile", per_file)
    writer.text(folder, compression="none", lineSep="\0")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its class definition once to each Python worker."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
