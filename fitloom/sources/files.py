"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from fitloom.execution import make_scratch_path


class FileEntry(NamedTuple):
    """An entry in a folder listing."""

    name: str
    path: str
    is_file: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's top-level entries, sorted by name.

    Returns a single entry if `path` is a file, or an empty list if it does not exist.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(), status.getPath().toString(), status.isFile()
        )
        for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in the shared scratch folder, deleted on process exit."""
    path = make_scratch_path(spark, purpose)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host Spark would use."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
