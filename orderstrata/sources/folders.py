"""Hadoop file system helpers for operations that Spark's readers and writers don't expose."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time in epoch milliseconds, or None if ``path`` doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return _extract_paths(spark, file_system.globStatus(hadoop_path))


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory.

    For a file, the list contains only its name. For a missing path, it is empty.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        entry.rpartition("/")[2]
        for entry in _extract_paths(spark, file_system.listStatus(hadoop_path))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, path)
    _, target_path = resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {path} to {new_path}.")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, file_statuses: JavaObject | None) -> list[str]:
    """Extract the paths from a ``FileStatus`` array.

    The paths are fetched as a single delimited string because each Py4J call is slow.
    """
    if not file_statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(file_statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
