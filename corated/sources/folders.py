"""File system operations missing from the DataFrame API, implemented with Hadoop to support any storage backend."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the format Spark uses to report input files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/")
    )


def require_safe_overwrite(spark: SparkSession, path: str, file_format: str) -> None:
    """Raise if ``path`` contains anything other than previous output, since an overwrite deletes all of it.

    Output consists of ``file_format`` part files, partition directories, and hidden marker and metadata files.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not re.fullmatch(rf"part-.*\.{file_format}|name=.*|_.*|\..*\.crc", name):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier result"
            )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small text file, such as a report or a marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether a file, directory or glob is Parquet by reading the magic bytes of its first data file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    for status in file_system.globStatus(hadoop_path) or []:
        if (data_file := _find_first_data_file(file_system, status)) is not None:
            with closing(file_system.open(data_file)) as stream:
                return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC
    return False


def _find_first_data_file(file_system, status):
    if status.isFile():
        return status.getPath() if status.getLen() else None
    children = file_system.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        is_hidden = child.getPath().getName().startswith(("_", "."))
        if (
            not is_hidden
            and (data_file := _find_first_data_file(file_system, child)) is not None
        ):
            return data_file
    return None
