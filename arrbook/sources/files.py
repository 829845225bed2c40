"""Helpers for small files and directory listings on any Hadoop-compatible file system (local, HDFS, object stores)."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def get_file_signature(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or ``None`` for a directory, whose mtime is unreliable."""
    fs, path = resolve(spark, location)
    status = fs.getFileStatus(path)
    return (status.getLen(), status.getModificationTime()) if status.isFile() else None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that equivalent paths compare equal."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = resolve(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing contents."""
    fs, path = resolve(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode("utf-8"))


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, since PySpark has no file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
