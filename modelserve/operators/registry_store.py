"""A stored registry of model versions, merged from announcement batches.

The registry lives in a folder of numbered snapshots.  Merging a batch reads
the latest snapshot, adds the batch and writes the next snapshot, together
with the ids of all batches merged so far; a batch whose id is already
recorded changes nothing, so a retried or repeated merge is harmless.  The
first announcement of a version fixes its path and ``active_from``; later
lines only raise ``announcements`` and ``last_announced_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelserve.folders import complete_numbers, mark_complete
from modelserve.functions.paths import make_model_id
from modelserve.operators.registry import parse_announcements

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("active_from", T.TimestampType()),
        T.StructField("announcements", T.LongType()),
        T.StructField("last_announced_at", T.TimestampType()),
    ]
)
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


def _snapshot(root: str, n: int) -> str:
    return f"{root}/snapshot-{n:08d}"


def read_registry(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """(registry, merged batch ids, snapshot number) of the latest snapshot."""
    snaps = complete_numbers(spark, root, "snapshot-", "/batches")
    if not snaps:
        empty = spark.createDataFrame([], REGISTRY_SCHEMA)
        return empty, spark.createDataFrame([], BATCH_SCHEMA), 0
    path = _snapshot(root, snaps[-1])
    return (
        spark.read.schema(REGISTRY_SCHEMA).parquet(f"{path}/registry"),
        spark.read.schema(BATCH_SCHEMA).parquet(f"{path}/batches"),
        snaps[-1],
    )


def merge_announcements(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: str
) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of announcement lines into the registry at ``root``.

    Returns (registry after the merge, lines of the batch that carry no version).
    """
    parsed = parse_announcements(batch)
    unversioned = parsed.where(F.col("version").isNull()).select("received_at", "app", "line")
    current, batches, number = read_registry(spark, root)
    if batches.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return current, unversioned
    new = (
        parsed.where(F.col("version").isNotNull())
        .groupBy("app", "version")
        .agg(
            F.min(F.struct("received_at", "path")).alias("first"),
            F.count(F.lit(1)).alias("n_new"),
            F.max("received_at").alias("last_new"),
        )
    )
    merged = current.join(new, ["app", "version"], "full_outer").select(
        "app",
        "version",
        make_model_id(F.col("app"), F.col("version")).alias("model_id"),
        F.coalesce("path", F.col("first.path")).alias("path"),
        F.coalesce("active_from", F.col("first.received_at")).alias("active_from"),
        (F.coalesce("announcements", F.lit(0)) + F.coalesce("n_new", F.lit(0))).cast("long").alias("announcements"),
        F.greatest("last_announced_at", "last_new").alias("last_announced_at"),
    )
    target = _snapshot(root, number + 1)
    merged.write.mode("overwrite").parquet(f"{target}/registry")
    unversioned.write.mode("overwrite").parquet(f"{target}/unversioned")
    batches.unionByName(spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)).write.mode(
        "overwrite"
    ).parquet(f"{target}/batches")
    mark_complete(spark, f"{target}/batches")
    registry, _, _ = read_registry(spark, root)
    return registry, unversioned
