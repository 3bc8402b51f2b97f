"""How far the events a version scores have moved from those before its announcement.

Events are counted once by application, announcement interval, feature and value.  What
happened before and after each announcement is then summed from these counts, so no event
is copied per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelserve.operators.joins import join_small, spread

FEATURES = ("r", "g", "b")


def feature_shift_by_version(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered version and feature: the greatest distance between the value
    distributions before and after the version's announcement (Kolmogorov-Smirnov).

    0 means equal distributions.  Versions without rows on both sides have no row.
    One task handles the distinct values of one feature and version, never its events.
    """
    starts = registry.groupBy(F.col("app").alias("_app")).agg(
        F.sort_array(F.collect_set("active_from")).alias("starts")
    )
    placed = join_small(spread(events), starts, F.col("app") == F.col("_app"))
    interval = F.size(F.filter("starts", lambda s: s <= F.col("received_at")))
    features = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    counts = (
        placed.select("app", interval.alias("interval"), features.alias("f"))
        .where("f.value IS NOT NULL")
        .groupBy("app", "interval", "f.feature", "f.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # An announcement's events are those of the intervals from its own number on.
    numbered = starts.select("_app", F.posexplode("starts").alias("number", "active_from"))
    after = F.col("interval") > F.col("number")
    sides = join_small(counts, numbered, F.col("app") == F.col("_app")).groupBy(
        "app", "active_from", "feature", "value"
    ).agg(F.sum(F.when(after, 0).otherwise(F.col("n"))).alias("before"), F.sum(F.when(after, F.col("n")).otherwise(0)).alias("after"))
    one = Window.partitionBy("app", "active_from", "feature")
    up_to = one.orderBy("value")
    running = sides.select(
        "app", "active_from", "feature",
        F.sum("before").over(up_to).alias("before"), F.sum("after").over(up_to).alias("after"),
        F.sum("before").over(one).alias("rows_before"), F.sum("after").over(one).alias("rows_after"),
    ).where("rows_before > 0 AND rows_after > 0")
    distance = F.abs(F.col("before") / F.col("rows_before") - F.col("after") / F.col("rows_after"))
    shifts = running.groupBy("app", "active_from", "feature").agg(
        F.max("rows_before").alias("rows_before"),
        F.max("rows_after").alias("rows_after"),
        F.max(distance).alias("shift"),
    )
    return registry.join(shifts, ["app", "active_from"]).select(
        "app", "version", "model_id", "feature", "rows_before", "rows_after", "shift"
    )
