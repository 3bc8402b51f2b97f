"""Each version's accuracy under several bindings of model fields to event columns.

A model fed with the wrong columns still gives scores.  Comparing its accuracy under the
bindings a caller finds likely shows which one it was trained for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.operators.scoring import (
    EVENT_COLUMNS,
    arrow_score,
    attach_models,
    classify_score,
    is_hit,
    scoring_status,
    share_models,
)

# The fields by name, and green and red exchanged.
LIKELY_BINDINGS = {
    "named": {"G": "g", "R": "r", "B": "b"},
    "swapped": {"G": "r", "R": "g", "B": "b"},
}


def binding_accuracy(
    events: DataFrame, served: DataFrame, bindings: dict[str, dict[str, str]] = LIKELY_BINDINGS
) -> DataFrame:
    """Counted rows, successes and accuracy per model version and binding.

    ``bindings`` maps names to bindings from model fields, in any case, to event columns.
    Events are fanned out and counted once for all bindings.
    """
    columns = {c for binding in bindings.values() for c in binding.values()}
    attached = attach_models(events, served, keep=tuple(sorted(columns - set(EVENT_COLUMNS))))
    shares = share_models(served)
    scored = attached.select(
        "app", "version", "model_id", "label",
        *[
            F.struct(
                scoring_status(binding).alias("status"),
                arrow_score(shares, scoring_status(binding), binding).alias("score"),
            ).alias(f"under_{i}")
            for i, binding in enumerate(bindings.values())
        ],
    )
    figures = []
    for i, name in enumerate(bindings):
        counted = (F.col(f"under_{i}.status") == "ok") & F.col("label").isNotNull()
        hit = is_hit(F.col("label"), classify_score(F.col(f"under_{i}.score")))
        figures.append(
            F.struct(
                F.lit(name).alias("binding"),
                F.count_if(counted).alias("events"),
                F.count_if(counted & hit).alias("successes"),
            )
        )
    totals = scored.groupBy("app", "version", "model_id").agg(F.array(*figures).alias("figures"))
    return (
        totals.select("app", "version", "model_id", F.inline("figures"))
        .where("events > 0")
        .withColumn("accuracy", F.col("successes") / F.col("events"))
    )
