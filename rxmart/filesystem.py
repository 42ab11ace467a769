"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class IncompleteFileError(OSError):
    """A file failed its checksum because its write was interrupted or is still in progress."""


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, target = resolve(spark, path)
    return fs.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, target = resolve(spark, path)
    return fs.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, target = resolve(spark, path)
    fs.mkdirs(target)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the fully qualified paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([]\[{}*?\\])", r"\\\1", folder)
    fs, target = resolve(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(target) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, target = resolve(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise IncompleteFileError(path) from error
        raise
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent folder if needed."""
    fs, target = resolve(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
