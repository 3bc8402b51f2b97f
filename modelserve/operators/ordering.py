"""A seeded, repeatable shuffle of the event table.

Every row gets a position 1..N in an order fixed by a seeded hash of the
row's values, so the same seed and input give the same positions in any run
and under any partitioning (identical rows are interchangeable).  Positions
are assigned without a single-partition window: rows are range-partitioned
on the hash, numbered inside each partition, and offset by the sizes of the
earlier partitions, a table with one row per partition.  A random salt in the
range key splits a large group of identical rows across partitions; it only
reorders identical rows among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffle_events(events: DataFrame, seed: int, partitions: int | None = None) -> DataFrame:
    """Events with ``shuffle_pos``, a seeded permutation of 1..N."""
    spark = events.sparkSession
    cols = events.columns
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = events.select(
        *cols,
        F.xxhash64(F.lit(seed), *cols).alias("_key"),
        F.rand(seed).alias("_salt"),
    )
    order = ["_key", *cols, "_salt"]
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.select(
        *cols,
        F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).alias("_idx"),
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    positioned = numbered.join(F.broadcast(offsets), "_part")
    return positioned.select(*cols, (F.col("_offset") + F.col("_idx") + 1).cast("long").alias("shuffle_pos"))
