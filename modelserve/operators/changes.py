"""When each model's accuracy dropped and recovered.

An error weighs one minus the model's usual error share, and a success minus that share,
so usual traffic sums to nothing.  The stretch of consecutive events with the greatest sum
is where errors piled up most.  Stretches are found per task and joined across tasks.
Weights are counted as whole numbers (times the model's rows), so ties are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.operators.joins import join_small
from modelserve.operators.scans import scan_models

_STRETCH = (
    "struct<start: bigint, events: bigint, errors: bigint, "
    "from_time: bigint, from_event: bigint, to_time: bigint, to_event: bigint>"
)
# The model's rows and errors; then all rows of the segment, and its best stretches: from
# its start, to its end, and anywhere.
_SEGMENT = f"rows bigint, wrong bigint, whole {_STRETCH}, head {_STRETCH}, tail {_STRETCH}, best {_STRETCH}"


def _summarise(run: pa.RecordBatch) -> dict:
    rows, wrong = run["rows"][0].as_py(), run["wrong"][0].as_py()
    error = 1 - run["hit"].to_numpy()
    time, event = run["received"].to_numpy(), run["event_id"].to_numpy()
    total = np.concatenate([[0], np.cumsum(error * rows - wrong)])
    errors = np.concatenate([[0], np.cumsum(error)])

    def stretch(start: int, end: int) -> dict:
        """The rows from ``start`` up to but not including ``end``."""
        return {
            "start": int(start), "events": int(end - start), "errors": int(errors[end] - errors[start]),
            "from_time": int(time[start]), "from_event": int(event[start]),
            "to_time": int(time[end - 1]), "to_event": int(event[end - 1]),
        }

    # The least total before each row, and the first place where it occurs.
    before = total[:-1]
    least = np.minimum.accumulate(before)
    is_new = np.concatenate([[True], before[1:] < least[:-1]])
    place = np.maximum.accumulate(np.where(is_new, np.arange(len(before)), 0))
    end = int(np.argmax(total[1:] - least))
    return {
        "rows": rows,
        "wrong": wrong,
        "whole": stretch(0, len(error)),
        "head": stretch(0, int(np.argmax(total[1:])) + 1),
        "tail": stretch(int(np.argmin(before)), len(error)),
        "best": stretch(place[end], end + 1),
    }


def _join(a: dict, b: dict) -> dict:
    return {
        "start": a["start"], "events": a["events"] + b["events"], "errors": a["errors"] + b["errors"],
        "from_time": a["from_time"], "from_event": a["from_event"],
        "to_time": b["to_time"], "to_event": b["to_event"],
    }


def _merge(a: dict, b: dict) -> dict:
    rows, wrong, shift = a["rows"], a["wrong"], a["whole"]["events"]

    def later(stretch: dict) -> dict:
        return stretch | {"start": stretch["start"] + shift}

    def first_and_shortest(stretch: dict) -> tuple:
        return stretch["errors"] * rows - stretch["events"] * wrong, -stretch["start"], -stretch["events"]

    return {
        "rows": rows,
        "wrong": wrong,
        "whole": _join(a["whole"], b["whole"]),
        "head": max(a["head"], _join(a["whole"], b["head"]), key=first_and_shortest),
        "tail": max(_join(a["tail"], b["whole"]), later(b["tail"]), key=first_and_shortest),
        "best": max(a["best"], _join(a["tail"], b["head"]), later(b["best"]), key=first_and_shortest),
    }


def accuracy_change_points(counted: DataFrame) -> DataFrame:
    """Per model with errors and successes: the stretch of counted rows, in order of
    arrival, with the most errors beyond its usual share.

    Ties go to the stretch that starts first, then to the shorter.  ``counted`` is read
    twice, so a caller whose rows are costly to compute stores them before.
    """
    totals = counted.groupBy("app", "version", "model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(1 - F.col("hit")).alias("wrong")
    )
    totals = totals.where("wrong > 0 AND wrong < rows")
    rows = join_small(counted, totals.select("model_id", "rows", "wrong"), "model_id").select(
        "model_id", F.unix_micros("received_at").alias("received"), "event_id", "hit", "rows", "wrong",
        F.rand(17).alias("salt"),  # lets a large block of copies span partitions
    )
    found = scan_models(rows, ["received", "event_id", "salt"], _summarise, _merge, _SEGMENT)
    share = F.col("wrong") / F.col("rows")
    excess = (
        F.col("best.errors").cast("decimal(38,0)") * F.col("rows") - F.col("best.events") * F.col("wrong")
    ).cast("double") / F.col("rows")
    return found.drop("rows", "wrong").join(totals, "model_id").select(
        "app", "version", "model_id",
        F.timestamp_micros("best.from_time").alias("from_time"),
        "best.from_event",
        F.timestamp_micros("best.to_time").alias("to_time"),
        "best.to_event",
        "best.events",
        "best.errors",
        (1 - share).alias("overall_accuracy"),
        excess.alias("excess"),
        (excess / F.sqrt(F.col("rows") * share * (1 - share))).alias("strength"),
    )
