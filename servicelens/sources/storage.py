"""Listing folders on the cluster's file system (HDFS, object stores, local) through Hadoop's API.

Versioned tables keep each version in its own folder and find the newest
complete one by listing; Hadoop's ``FileSystem`` does that the same way on
every storage the cluster can read.
"""

from __future__ import annotations

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if it exists, so of several callers only one gets True.

    HDFS and local folders guarantee that; object stores only if they refuse to overwrite.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    if fs.getUri().getScheme() == "file":
        # Hadoop's own call checks and creates a local file in two steps.
        fs.mkdirs(hpath.getParent())
        return spark.sparkContext._jvm.java.io.File(hpath.toUri().getPath()).createNewFile()
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError as exc:
        if fs.exists(hpath):
            return False
        raise exc
    return True


def marked_numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers that markers under ``path`` are named by, in order."""
    fs, hpath = _fs(spark, path)
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(hpath)) if fs.exists(hpath) else []


def reserve_number(spark: SparkSession, path: str, first: int = 0) -> int:
    """The next free number under ``path``, at least ``first``; no other caller gets it."""
    number = max([first, *[n + 1 for n in marked_numbers(spark, path)]])
    while not create_marker(spark, f"{path}/{number}"):
        number += 1
    return number


def remove_marker(spark: SparkSession, path: str) -> None:
    """Remove an empty file that the caller created with :func:`create_marker`."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, False)


def marked_at(spark: SparkSession, path: str) -> float | None:
    """When the file at ``path`` was written, in epoch seconds by the storage's clock, or None if there is none."""
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() / 1000 if fs.exists(hpath) else None


def touched(spark: SparkSession, path: str) -> float:
    """Write an empty file at ``path`` again; returns the time now by the storage's clock."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()
    return marked_at(spark, path)


def _numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    names = (name.partition("=") for name in child_dirs(spark, path))
    return sorted(int(value) for key, _, value in names if key == column and value.isdecimal())


def partition_values(spark: SparkSession, path: str, column: str, known: Collection[int] = ()) -> list[int]:
    """Numbers of the ``column=<n>`` folders under ``path`` whose writes committed, without those in ``known``."""
    known = set(known)
    return [n for n in _numbers(spark, path, column) if n not in known and is_complete(spark, f"{path}/{column}={n}")]


def last_partition(spark: SparkSession, path: str, column: str, upto: int | None = None) -> int | None:
    """The greatest such number, at most ``upto`` if given; folders before it are not looked at."""
    return next((n for n in reversed(_numbers(spark, path, column))
                 if (upto is None or n <= upto) and is_complete(spark, f"{path}/{column}={n}")), None)


def signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """(files, total bytes, modification time) of ``path``, or None when it does not exist.

    The file system adds up the files itself: cheap enough to tell whether they changed.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    return summary.getFileCount(), summary.getLength(), fs.getFileStatus(hpath).getModificationTime()
