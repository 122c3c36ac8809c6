"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, with the scheme and host that Spark resolves for it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers match only that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))


def list_stems_with_suffix(
    spark: SparkSession, directory: str, suffix: str
) -> list[str]:
    """Return the sorted stems of direct children ending in ``suffix``, or ``[]`` if the directory is missing."""
    fs, pattern = _get_fs_and_path(spark, f"{directory}/*{suffix}")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        status.getPath().getName().removesuffix(suffix) for status in statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/donorlens-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Cannot create a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named directory under ``parent`` and delete it when the context exits."""
    path = create_temp_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
