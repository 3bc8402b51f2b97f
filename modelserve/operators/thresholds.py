"""The score threshold that would have classified each model's events best.

A model answers +1 above its threshold, normally 0.  Equal scores always fall on the same
side, so rows are first counted by score.  Moving the threshold up past a score wins its
negative rows and loses its positive ones; the best threshold lies where the sum of these
changes is greatest, which one ordered scan over the counts finds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.config import run_folder
from modelserve.operators.scans import scan_models

# The scores of a stretch (first, last), what moving the threshold past all of them wins
# (total), the most that moving it past some of them wins (best), the last score then
# passed (cut) and the one after it (above; NaN if it lies in the next stretch).
_SEGMENT = "first double, last double, total bigint, best bigint, cut double, above double"


def _summarise(counts: pa.RecordBatch) -> dict:
    scores = counts["score"].to_numpy()
    won = np.cumsum(counts["negatives"].to_numpy() - counts["positives"].to_numpy())
    at = int(np.argmax(won))
    return {
        "first": float(scores[0]),
        "last": float(scores[-1]),
        "total": int(won[-1]),
        "best": int(won[at]),
        "cut": float(scores[at]),
        "above": float(scores[at + 1]) if at + 1 < len(scores) else math.nan,
    }


def _merge(a: dict, b: dict) -> dict:
    later = a["total"] + b["best"]
    if later > a["best"]:
        best = {"best": later, "cut": b["cut"], "above": b["above"]}
    else:
        best = {"best": a["best"], "cut": a["cut"], "above": b["first"] if math.isnan(a["above"]) else a["above"]}
    return {"first": a["first"], "last": b["last"], "total": a["total"] + b["total"], **best}


def score_counts(counted: DataFrame, n: Column | int = 1) -> DataFrame:
    """Rows, positive and negative ones per model and score, stored once.

    Each row stands for ``n`` equal ones."""
    n = F.lit(n).cast("long")
    counts = counted.groupBy("app", "version", "model_id", "score").agg(
        F.sum(n).alias("events"),
        F.sum(F.when(F.col("label") == 1, n).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col("label") == -1, n).otherwise(0)).alias("negatives"),
    )
    path = f"{run_folder(counted.sparkSession, 'score_counts')}/rows"
    counts.write.parquet(path)
    return counted.sparkSession.read.schema(counts.schema).parquet(path)


def tune_thresholds(counted: DataFrame) -> DataFrame:
    """Per model version: right answers at threshold 0, and the best threshold with its accuracy.

    ``counted`` holds counted rows with their ``score``.  A score that is not a number
    answers -1 at any threshold.  A threshold halfway between two scores is given where
    there is one, the highest score if all rows are best answered -1, and a number below
    all scores if all are best answered +1.
    """
    counts = score_counts(counted)
    ordered = ~F.isnan("score")
    positive = ordered & (F.col("score") > 0)
    totals = counts.groupBy("app", "version", "model_id").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(positive, F.col("positives")).otherwise(F.col("negatives"))).alias("successes"),
        # Right answers when every score that is a number answers +1.
        F.sum(F.when(ordered, F.col("positives")).otherwise(F.col("negatives"))).alias("all_positive"),
    )
    cuts = scan_models(counts.where(ordered), ["score"], _summarise, _merge, _SEGMENT)

    # No threshold lies below a score of minus infinity.
    below_all = (F.col("best") <= 0) & (F.col("first") > -math.inf)
    middle = F.col("cut") / 2 + F.col("above") / 2
    threshold = (
        F.when(F.col("best").isNull(), 0.0)
        .when(below_all, F.col("first") - F.greatest(F.lit(1.0), F.abs("first")))
        .when((F.col("cut") < middle) & (middle < F.col("above")), middle)
        .otherwise(F.col("cut"))
    )
    right = F.col("all_positive") + F.when(below_all, 0).otherwise(F.coalesce("best", F.lit(0)))
    return totals.join(cuts, "model_id", "left").select(
        "app", "version", "model_id", "events", "successes",
        threshold.alias("threshold"),
        (right / F.col("events")).alias("best_accuracy"),
    )
