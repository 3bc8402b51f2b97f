"""Folders of numbered results, each complete once it holds a marker.

The library writes the marker itself, after the result.  Spark's own marker may be
switched off (``mapreduce.fileoutputcommitter.marksuccessfuljobs``); where present, it
counts too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_COMPLETE"
SPARK_MARKER = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as that system names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, hpath = file_system(spark, f"{folder}/{MARKER}")
    fs.create(hpath, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MARKER}") or exists(spark, f"{folder}/{SPARK_MARKER}")


def complete_numbers(spark: SparkSession, root: str, prefix: str, last_part: str = "") -> list[int]:
    """The numbers N, in order, of the complete folders ``<root>/<prefix>N``.

    A folder written in parts is complete once its ``last_part`` is.
    """
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hroot)]
    return sorted(
        int(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix) and is_complete(spark, f"{root}/{name}{last_part}")
    )
