"""Directory and small-file utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

from creditloom.errors import MissingInputError, StorageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Falls back to a temporary directory in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_temp_dir()
    raise StorageError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )


def new_shared_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_dir(spark), "creditloom", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique scratch directory in shared storage and delete only that directory on exit."""
    scratch_dir = new_shared_dir(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise StorageError(f"Could not create {scratch_dir}.")
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a string, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{path} does not exist.")
    return str(path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains a ``_SUCCESS`` marker."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value, such as fitted statistics or a run report, to a pretty-printed JSON file."""
    write_text(spark, path, json.dumps(value, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="creditloom-")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``; PySpark has no public wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
