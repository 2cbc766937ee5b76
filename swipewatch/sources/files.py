"""File utilities for any file system Spark is configured to use (HDFS, object stores, local disk)."""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    """Generate a file name that is unique across runs and attempts."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths matching ``pattern``, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in lexicographic order, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively list the data files at ``path``, mapped to their modification times."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    root = fs.makeQualified(hadoop_path).toString()
    mtimes = {}
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        file_path = status.getPath().toString()
        if not any(
            segment.startswith((".", "_"))
            for segment in file_path.removeprefix(root).split("/")
        ):
            mtimes[file_path] = status.getModificationTime()
    return mtimes


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder. The target must not already exist."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file using :func:`create_file_atomically`."""
    create_file_atomically(spark, path, json.dumps(content).encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    # HDFS rejects a rename onto an existing file. Other file systems allow it, so serialize threads with a lock.
    with _publish_lock:
        if fs.exists(target) or not fs.rename(temp_path, target):
            raise (
                FileExistsError(path)
                if fs.exists(target)
                else OSError(f"could not create {path}")
            )


def _new_folder_name(parent: str) -> str:
    return f"{parent.rstrip('/')}/swipewatch-{unique_name()}"


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a subfolder of ``parent``. Only that subfolder is deleted when the application exits."""
    path = _new_folder_name(parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a subfolder of ``parent``. Only that subfolder is deleted when the context exits."""
    path = _new_folder_name(parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
