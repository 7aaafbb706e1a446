"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob `pattern`."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under `directory`."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the path is not a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_in_subfolders(spark: SparkSession, directory: str, name: str) -> list[str]:
    """Return the paths matching `directory/*/name`, excluding hidden subdirectories."""
    fs, pattern = resolve_hadoop_path(spark, posixpath.join(directory, "[!_.]*", name))
    return [status.getPath().toString() for status in fs.globStatus(pattern) or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if `target` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write `value` to a small JSON file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a file written by `write_json`, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `path` on success.

    Readers never see partial output, and existing data at `path` is never overwritten.
    """
    staging_dir = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )
    fs, staging_hadoop_path = resolve_hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
        move(spark, staging_dir, path)
    finally:
        fs.delete(staging_hadoop_path, True)
