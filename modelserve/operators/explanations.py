"""What decided a score, and where a model errs.

A score is split over its inputs by switching them, one after the other, from the model's
average event to the scored one, and averaging each input's change over all orders of
switching.  An input changes the score only through its event column, so a score is
needed for every choice of switched columns, not for every order.

A model errs by colour.  Its rows reduce to at most 65,536 counts of equal (green, red),
whatever the traffic, and one task per model searches all ranges of both.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.config import run_folder
from modelserve.operators.joins import join_small
from modelserve.operators.scoring import FIELD_TO_COLUMN, arrow_score, feature_value, share_models
from modelserve.operators.training import WHITE

HOTSPOT_SCHEMA = (
    "app string, version int, model_id string, total_events bigint, total_errors bigint, g_from int, g_to int,"
    " r_from int, r_to int, events bigint, errors bigint, excess double"
)


def explain_scores(attached: DataFrame, served: DataFrame, binding: dict[str, str] = FIELD_TO_COLUMN) -> DataFrame:
    """Each scored row's score, that of its model's average event, and the part of the
    difference that each input contributed, in the order of the model's inputs."""
    spark = attached.sparkSession
    rows = attached.where(F.col("status") == "ok")
    shares = share_models(served)
    used = served.where(F.col("model_status") == "ok").select(F.explode("input_fields").alias("field")).distinct()
    fields = {r["field"].upper() for r in used.collect()}
    columns = sorted({column for field, column in binding.items() if field.upper() in fields})

    def score(switched: tuple[str, ...]):
        return arrow_score(shares, binding={f: c if c in switched else f"usual_{c}" for f, c in binding.items()})

    usual = rows.groupBy("model_id", "status").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"usual_{c}") for c in sorted(set(binding.values()))]
    )
    path = f"{run_folder(spark, 'explain_scores')}/usual"
    usual.withColumn("baseline_score", score(())).drop("status").write.parquet(path)

    choices = [c for size in range(1, len(columns) + 1) for c in combinations(columns, size)]
    named = {(): "baseline_score"} | {choice: "score_" + "_".join(choice) for choice in choices}
    scored = join_small(rows, spark.read.parquet(path), "model_id").withColumns(
        {named[choice]: score(choice) for choice in choices}
    )
    parts = {}
    for column in columns:
        part = F.lit(0.0)
        for choice in choices:
            if column in choice:
                others = tuple(c for c in choice if c != column)
                orders = factorial(len(others)) * factorial(len(columns) - len(choice))
                change = F.col(named[choice]) - F.col(named[others])
                part = part + change * (orders / factorial(len(columns)))
        parts[f"part_{column}"] = part
    by_field = {field: f"part_{column}" for field, column in binding.items() if column in columns}
    return scored.withColumns(parts).select(
        "event_id",
        "model_id",
        F.col(named[tuple(columns)]).alias("score"),
        "baseline_score",
        F.transform("input_fields", lambda f: feature_value(f, by_field)).alias("contributions"),
    )


def worst_box(events: np.ndarray, errors: np.ndarray) -> tuple[int, int, int, int]:
    """(first row, last row, first column, last column) of the part of two grids whose
    errors exceed the overall share of errors by the greatest number."""
    excess = errors - events * (errors.sum() / events.sum())
    most, box = -np.inf, (0, 0, 0, 0)
    for top in range(len(excess)):
        # Sums over the rows from ``top`` to each later one and the columns before each end.
        sums = np.pad(np.cumsum(np.cumsum(excess[top:], axis=0), axis=1), ((0, 0), (1, 0)))
        gains = sums[:, 1:] - np.minimum.accumulate(sums, axis=1)[:, :-1]
        height, right = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[height, right] > most:
            left = np.argmin(sums[height, : right + 1])
            most, box = gains[height, right], (top, top + int(height), int(left), int(right))
    return box


def _hotspot(counts: pd.DataFrame) -> pd.DataFrame:
    grids = np.zeros((2, WHITE + 1, WHITE + 1), np.int64)
    grids[:, counts["g"], counts["r"]] = counts[["events", "errors"]].to_numpy().T
    n, wrong = (int(grid.sum()) for grid in grids)
    if not 0 < wrong < n:
        return pd.DataFrame(columns=[field.split()[0] for field in HOTSPOT_SCHEMA.split(", ")])
    g_from, g_to, r_from, r_to = worst_box(*grids)
    events, errors = (int(grid[g_from : g_to + 1, r_from : r_to + 1].sum()) for grid in grids)
    model = counts.iloc[0]
    return pd.DataFrame([{
        "app": model["app"], "version": model["version"], "model_id": model["model_id"],
        "total_events": n, "total_errors": wrong,
        "g_from": g_from, "g_to": g_to, "r_from": r_from, "r_to": r_to,
        "events": events, "errors": errors, "excess": errors - events * wrong / n,
    }])


def error_hotspots(counted: DataFrame) -> DataFrame:
    """Per model with both errors and successes, the range of green and red with the most
    errors beyond the model's usual share.  Rows with a colour outside 0 to 255 don't count."""
    coloured = counted.where(F.col("g").between(0, WHITE) & F.col("r").between(0, WHITE))
    return (
        coloured.groupBy("app", "version", "model_id", "g", "r")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(1 - F.col("hit")).alias("errors"))
        .groupBy("model_id")
        .applyInPandas(_hotspot, HOTSPOT_SCHEMA)
    )
