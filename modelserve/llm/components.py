"""Connected components of a graph too large for one machine.

Large-star and small-star steps alternate: each node passes its smallest
neighbour on to the others, until every component is a star around its smallest
node.  Each step is a grouped minimum and a join, and every round is written to
the shared folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    passed = down.join(least, "u").where(F.col("v") != F.col("m"))
    return passed.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).distinct()


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 30)))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (u, v) that is not itself the root."""
    edges = stored(edges.where("u != v").toDF("u", "v").distinct(), "component-edges")
    before, now = None, _digest(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "component-edges")
        before, now = now, _digest(edges)
    return edges.toDF("node", "root")
