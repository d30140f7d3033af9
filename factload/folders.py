"""Directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from factload.errors import SettingsError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as the catalog would report it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, or raise ``SettingsError`` if it does not exist.

    Spark reads a table with a missing location as empty, so a full load would empty the target.
    """
    if not exists(spark, path):
        raise SettingsError(f"There is no file or folder {path}.")
    return qualify_path(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _get_sorted_paths(spark, fs.globStatus(hadoop_path))


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the entries directly under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return [
        child_path.rpartition("/")[2]
        for child_path in _get_sorted_paths(spark, statuses)
    ]


def hash_directory_listing(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when an entry is added or removed directly under ``path``."""
    return hashlib.sha256(
        "/".join([path, *list_directory(spark, path)]).encode()
    ).hexdigest()


def move_directory(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory to ``destination``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {source} to {destination}.")


def _get_sorted_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of ``statuses``, fetched from the JVM in a single transfer."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))


class OwnedDirectory:
    """A uniquely named directory that only this process writes to.

    These are the only directories the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{qualify_path(spark, parent)}/{self.name}"

    def move_out(self, subdir: str, destination: str) -> None:
        """Move ``subdir`` to ``destination``, which must not already exist."""
        move_directory(self._spark, f"{self.path}/{subdir}", destination)

    def discard(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
