"""Session-level settings shared by the jobs.

Two things are read from the session rather than hard-coded:

* the shared folder for checkpoints and intermediate tables
  (``spark.checkpoint.dir``); jobs that cut lineage or keep stream state write
  below it, never to a machine-local folder when running on a cluster;
* the size limits for broadcasting a small side of a join
  (``modelserve.broadcast.maxRows`` and ``modelserve.broadcast.maxBytes``),
  checked against an exact row count and a byte estimate before a side is
  broadcast.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BROADCAST_MAX_ROWS_KEY = "modelserve.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES_KEY = "modelserve.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Model parameters travel to Python workers in shares of about so many numbers.
MODEL_SHARE_VALUES_KEY = "modelserve.broadcast.modelValues"
DEFAULT_MODEL_SHARE_VALUES = 4_000_000


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_KEY, str(DEFAULT_BROADCAST_MAX_BYTES)))


def model_share_values(spark: SparkSession) -> int:
    return int(spark.conf.get(MODEL_SHARE_VALUES_KEY, str(DEFAULT_MODEL_SHARE_VALUES)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh folder under the system
    temporary directory is created and registered, so tests and laptops work
    out of the box.  On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="modelserve-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
