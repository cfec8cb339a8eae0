"""Path and marker file helpers built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Matches the files that Spark reads in a folder, regardless of format or compression.
DATA_FILE_GLOB = "[^_.]*"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_any_of(values: Iterable[object]) -> str:
    """Build a glob pattern matching any of the values, which must be plain names or dates."""
    return "{" + ",".join(sorted(set(map(str, values)))) + "}"


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths matching a glob pattern, relative to `folder`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    }


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return any data file path in `folder`, or None. If the file survives a write, the folder wasn't overwritten."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{DATA_FILE_GLOB}")
    statuses = file_system.globStatus(hadoop_path)
    return f"{folder}/{statuses[0].getPath().getName()}" if statuses else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a text marker file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a marker file, or an empty string if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
