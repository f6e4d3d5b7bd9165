"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's last modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def path_signature(spark: SparkSession, path: str | None) -> str:
    """Return a fingerprint of a path for change detection.

    It changes when a file is replaced, or when a file in a directory is added, removed or resized.
    """
    if path is None or not exists(spark, path):
        return "missing"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = modified_millis(spark, path)
    return f"{path} files={summary.getFileCount()} bytes={summary.getLength()} modified={modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a staged file or directory to its final path, which must not exist."""
    fs, target = _get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        raise FileExistsError(f"already published: {path}")
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], target):
        raise OSError(f"could not publish {staging_path} as {path}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically so that readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def concatenate(spark: SparkSession, part_paths: Sequence[str], path: str) -> bool:
    """Concatenate part files into a new file in the same directory.

    Returns False if the file system does not support concatenation.
    """
    fs, target = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        _concatenate_in_tasks(spark, part_paths, path)
        return True
    if not fs.hasPathCapability(target, "fs.capability.paths.concat"):
        return False
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    sources = spark.sparkContext._gateway.new_array(path_class, len(part_paths))
    for index, part_path in enumerate(part_paths):
        sources[index] = path_class(part_path)
    fs.create(target, False).close()
    fs.concat(target, sources)
    return True


def _concatenate_in_tasks(
    spark: SparkSession, part_paths: Sequence[str], path: str
) -> None:
    """Copy each part to its byte range of a `file:` target, using one idempotent task per part.

    The local file system's own concat would copy all the bytes on the driver.
    """
    fs, target = _get_fs_and_path(spark, path)
    files = [
        fs.pathToFile(_get_fs_and_path(spark, part_path)[1]) for part_path in part_paths
    ]
    offsets = accumulate((file.length() for file in files), initial=0)
    parts_with_offsets = [
        (file.getPath(), offset) for file, offset in zip(files, offsets)
    ]
    output_path = fs.pathToFile(target).getPath()
    # Use the raw file system to avoid a checksum file, which the tasks' writes would invalidate.
    fs.getRawFileSystem().create(target, False).close()

    def copy_part(part_path: str, offset: int) -> None:
        with open(part_path, "rb") as source, open(
            os.open(output_path, os.O_WRONLY), "wb"
        ) as sink:
            sink.seek(offset)
            shutil.copyfileobj(source, sink)

    spark.sparkContext.parallelize(parts_with_offsets, len(parts_with_offsets)).foreach(
        lambda pair: copy_part(*pair)
    )


class TemporaryFolder:
    """A unique directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the temporary directory."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
