"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing found at {path}")
    return str(path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without a scheme or trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``. A path without a scheme resolves to the cluster's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_latest_version(
    spark: SparkSession, folder: str, name: str, marker_file: str
) -> str:
    """Return the path of the latest timestamped version of ``name`` in ``folder`` that contains ``marker_file``."""
    for entry in reversed(list_names(spark, folder)):
        if entry.startswith(f"{name}_") and exists(
            spark, f"{folder}/{entry}/{marker_file}"
        ):
            return f"{folder}/{entry}"
    raise FileNotFoundError(f"No saved {name} in {folder}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file by writing a temporary file and renaming it. Never overwrites an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish writing {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, resuming any interrupted earlier attempt. Nothing is deleted."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not fs.exists(source_path):
        return
    if fs.isDirectory(target_path):
        for name in list_names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif not fs.exists(target_path) and not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
    elif fs.exists(source_path):
        # A copy-then-delete rename was interrupted. Give the leftover source a hidden name that readers skip.
        move(spark, source, f"{source_path.getParent()}/_spare_{uuid.uuid4().hex}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
