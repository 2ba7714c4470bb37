"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage configured in Spark."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def split_filesystem_uri(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its filesystem URI and its absolute path within that filesystem."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getUri().toString(), fs.makeQualified(hadoop_path).toUri().getPath()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def _create_new_folder(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the Spark application exits. The path must not already exist."""
    fs, hadoop_path = _create_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named temporary folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a folder that is deleted when the context exits. The path must not already exist."""
    _create_new_folder(spark, path)
    try:
        yield
    finally:
        remove_temp_folder(spark, path)
