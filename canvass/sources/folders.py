"""Distributed directory listing and whole-file reads.

Spark's built-in file sources skip empty files and names starting with '_' or '.', fail on ':', and
hold the entire listing in one process. These functions include every file and build the listing as
a DataFrame on the executors. They support the same filesystems as Arrow: local and mounted
directories, HDFS, S3, GCS and Azure.
"""

import math
import re
import sys
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.functions.text import decode_utf8
from canvass.operators.grouping import union_by_name
from canvass.session import materialize
from canvass.sources import filesystem
from canvass.sources.files import MAX_FILE_AGE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = "path string, modified_at timestamp_ntz, size bigint"
_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

# Number of subdirectories a task lists before deferring the rest to the next round of tasks.
_FOLDERS_PER_TASK = 256
# Target bytes read per task, including the estimated cost of opening each file.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 32 << 10
_BATCH_BYTES = 16 << 20


def read_folder(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read matching files as rows of relative `path`, `modified_at` and `content`.

    A file deleted between listing and reading has null content.
    """
    return _with_content(
        repartition_by_size(list_folder(spark, folder, name_pattern)), folder
    )


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on total file size, with at least one partition per core."""
    total_bytes = listing_df.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return listing_df.repartition(num_partitions, "path")


def list_folder(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively list the relative `path`, `modified_at` and `size` of matching files."""
    uri = _to_arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        root = root.rstrip("/") + "/"
        pending_dirs = deque(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        for _ in range(len(pending_dirs) + _FOLDERS_PER_TASK):
            if not pending_dirs:
                return
            rows = []
            for entry in fs.get_file_info(FileSelector(root + pending_dirs.popleft())):
                path = entry.path.removeprefix(root)
                if entry.type == FileType.Directory:
                    pending_dirs.append(path)
                elif entry.is_file and fnmatchcase(entry.base_name, name_pattern):
                    rows.append(
                        {"path": path, "modified_at": entry.mtime, "size": entry.size}
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_pylist(
            [{"path": path} for path in pending_dirs], schema
        )

    listings = []
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while True:
        listings.append(
            materialize(pending_df.mapInArrow(list_directories, _LISTING_SCHEMA))
        )
        pending_df = listings[-1].where("size IS NULL").select("path")
        if not (num_pending := pending_df.count()):
            return union_by_name(*listings).where("size IS NOT NULL")
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_pending // _FOLDERS_PER_TASK
        )
        pending_df = pending_df.repartition(num_partitions, "path")


def decode_documents(files_df: DataFrame) -> DataFrame:
    """Replace `content` with its decoded text, `body`, which is null for invalid UTF-8."""
    return files_df.withColumn("body", decode_utf8("content")).drop("content")


class Inbox:
    """Streams a directory with the `read_folder` schema, emitting each path once.

    New files are recorded in a Parquet manifest, one manifest file per micro-batch, which the
    stream reads. Files that an interrupted run did not record are picked up by the next run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, manifest_path: str, files_per_batch: int
    ):
        self._spark = spark
        self._folder = folder
        self._ledger = manifest_path
        self._files_per_batch = files_per_batch

    def note_arrivals(self) -> None:
        """Append newly arrived files to the manifest."""
        new_files_df = list_folder(self._spark, self._folder)
        manifest_exists = filesystem.exists(self._spark, self._ledger)
        if manifest_exists:
            manifest_df = self._spark.read.load(
                self._ledger, "parquet", _LISTING_SCHEMA
            )
            new_files_df = materialize(
                new_files_df.join(manifest_df, "path", "left_anti")
            )
        num_batches = math.ceil(new_files_df.count() / self._files_per_batch)
        if num_batches or not manifest_exists:
            batched_df = new_files_df.repartitionByRange(
                max(num_batches, 1), "modified_at", "path"
            )
            batched_df.write.parquet(self._ledger, "append")

    def stream(self) -> DataFrame:
        """Stream the existing files and any that `note_arrivals` discovers later."""
        self.note_arrivals()
        manifest_df = self._spark.readStream.load(
            self._ledger,
            "parquet",
            _LISTING_SCHEMA,
            maxFilesPerTrigger=1,
            maxFileAge=MAX_FILE_AGE,
        )
        repartitioned_df = manifest_df.repartition(
            self._spark.sparkContext.defaultParallelism, "path"
        )
        return _with_content(repartitioned_df, self._folder)


def _with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    uri = _to_arrow_uri(listing_df.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                with fs.open_input_file(f"{root.rstrip('/')}/{file['path']}") as stream:
                    rows.append(file | {"content": stream.read()})
            except FileNotFoundError:
                rows.append(file)
            buffered_bytes += file["size"] + _OPEN_COST_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return listing_df.mapInArrow(read_files, _FILES_SCHEMA)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, host, path = filesystem.qualify_path(spark, folder)
    return f"{re.sub('^s3[an]$', 's3', scheme)}://{host}{quote(path)}"
