"""Hadoop FileSystem operations missing from the DataFrame API, for any storage Spark can read."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a path as Spark does and return its scheme, authority and absolute path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


class ManagedFolders:
    """Tracks the directories written by this process, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def add(self, folder: str) -> None:
        """Register a directory written by this process."""
        self._written.add(folder)

    def discard(self, folder: str) -> None:
        """Delete the directory if this process wrote it; otherwise do nothing."""
        if folder in self._written:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
