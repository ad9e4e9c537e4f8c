"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lotclock.errors import InputError


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``InputError`` if ``path``, which may be a glob pattern, has no matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise InputError(f"{what} not found at {path}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of a path."""
    return _get_fs_and_path(spark, qualify_path(spark, path))[1].getParent().toString()


def uri_to_path(uri: str) -> str:
    """Decode a file URI from Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from a folder's ``column=value`` subfolders."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def list_dates(spark: SparkSession, folder: str, column: str) -> list[date]:
    """Return a folder's partition dates in ascending order."""
    return [
        date.fromisoformat(value) for value in list_partitions(spark, folder, column)
    ]


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` now. No-op for any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file via an atomic rename, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    atomic_replace(spark, temp_path.toString(), path)


def atomic_replace(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename ``draft`` to ``path``.

    A file can overwrite another file. A folder can only overwrite an empty folder.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(_get_fs_and_path(spark, draft)[1], hadoop_path, options)
