"""Intermediate tables in the folder that all executors share.

Operators that read an intermediate result more than once, or that would
otherwise carry a long lineage, write it below ``spark.checkpoint.dir``.  The
table survives a lost executor.  Every call makes a folder of its own.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from modelserve.config import checkpoint_root
from modelserve.folders import file_system

# Names that Arrow gives to stores which Hadoop knows by others.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder below the shared root that no other run uses.

    It names its file system, so that tasks which write files themselves use the same one
    as Spark does.
    """
    store, path = file_system(spark, f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}")
    return store.makeQualified(path).toString()


def arrow_uri(path: str) -> str:
    """A path that names its file system, as Arrow writes it; others stay as they are."""
    scheme, colon, rest = path.partition(":/")
    if not colon:
        return path
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:/{rest if rest.startswith('/') else '//' + rest}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` for use inside tasks, and the path in it."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and return the written table."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
