"""Joins against a small side whose size is checked before it is broadcast.

The registry and the model table grow with the number of announced versions,
not with traffic, so they are normally broadcast.  The size is never assumed:
an exact row count is compared with ``modelserve.broadcast.maxRows`` first.
Beyond the limit the join is left to a shuffle, where adaptive execution
splits skewed partitions of a hot application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.config import broadcast_max_bytes, broadcast_max_rows


def fits_broadcast(small: DataFrame, row_bytes: Column | None = None) -> bool:
    """True when ``small`` has at most the configured number of rows and,
    given a per-row byte estimate, at most the configured bytes."""
    spark = small.sparkSession
    max_rows = broadcast_max_rows(spark)
    if row_bytes is None:
        return small.limit(max_rows + 1).count() <= max_rows
    stats = small.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= broadcast_max_bytes(spark)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    row_bytes: Column | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it fits."""
    if fits_broadcast(small, row_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer
    partitions, e.g. a table stored as one large row group.  Tables stored as
    many files are left as they are, without a shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
