"""File operations for any Hadoop-compatible file system.

These helpers never delete or overwrite data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden subdirectories, or ``[]`` if ``path`` is missing."""
    return _list_visible_names(spark, path, folders=True)


def files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden files, or ``[]`` if ``path`` is missing."""
    return _list_visible_names(spark, path, folders=False)


def move(spark: SparkSession, source: str, path: str) -> None:
    """Rename a file or directory to ``path``, which must not exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"Another writer has published {path}.")
    fs.mkdirs(target.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target):
        raise OSError(f"Could not publish {source} as {path}.")


def copy(spark: SparkSession, source: str, path: str) -> None:
    """Copy a small directory to a new ``path``, which may be on another file system."""
    with staged(spark, path) as staging_dir:
        copy_args = (
            *_get_fs_and_path(spark, source),
            *_get_fs_and_path(spark, staging_dir),
        )
        _get_hadoop_class(spark, "FileUtil").copy(
            *copy_args, False, spark._jsc.hadoopConfiguration()
        )


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory path and rename it to ``path`` on success.

    Readers never see partial output, provided the file system renames directories atomically.
    """
    staging_dir = f"{path.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    yield staging_dir
    move(spark, staging_dir, path)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _list_visible_names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        entry for entry in fs.listStatus(hadoop_path) if entry.isDirectory() == folders
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
