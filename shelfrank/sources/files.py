"""Helpers for marker files and directory listings on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Spark writes this file last, once all of a job's output is committed.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at ``path``, or 0 if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def has_data(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains any entry that Spark's readers don't skip as hidden."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/[^_.]*")
    return bool(fs.globStatus(pattern))


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a success marker, meaning its write completed."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Atomically mark ``directory`` as complete."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def list_completed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories that have a success marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


class OutputDirTracker:
    """Tracks the directories written by this run, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def add(self, directory: str) -> None:
        self._folders.add(directory)

    def remove_if_own(self, directory: str) -> None:
        if directory in self._folders:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, directory)
            fs.delete(hadoop_path, True)
            self._folders.remove(directory)

    def remove_all(self) -> None:
        for directory in list(self._folders):
            self.remove_if_own(directory)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
