"""Turn each model's scores into the probability of a positive label.

The probability never falls as the score rises and fits the labels with the least squared
error (isotonic regression): neighbouring scores whose positive shares break the order
are pooled into blocks until none do.  Each task pools its range of scores; since pooling
may happen in any order, pooling the blocks of all ranges gives the model's blocks.

Models score events of equal colours alike.  Labelled events are therefore counted by
colour before they are scored for the fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelserve.operators.ensembles import count_colours
from modelserve.operators.joins import join_small
from modelserve.operators.scans import in_order, model_runs
from modelserve.operators.scoring import attach_models, drop_unscored, score_attached
from modelserve.operators.thresholds import score_counts

# Scores so close may differ by rounding alone, beside 1 or their own size.
ROUNDING = 1e-9

BLOCK_SCHEMA = "model_id string, score_from double, score_to double, events bigint, positives bigint"

Block = tuple[float, float, int, int]


def pool(blocks: Iterator[Block], pooled: list[Block]) -> None:
    """Add ``blocks`` (score_from, score_to, events, positives), in order of score, to
    ``pooled``, whose positive shares rise."""
    for low, high, events, positives in blocks:
        while pooled and pooled[-1][3] * events >= positives * pooled[-1][2]:
            low, _, more, more_positives = pooled.pop()
            events, positives = events + more, positives + more_positives
        pooled.append((low, high, events, positives))


def _values(rows: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    return zip(*(rows[c].to_pylist() for c in ("score_from", "score_to", "events", "positives")), strict=True)


def _table(model: str, blocks: list[Block]) -> pa.RecordBatch:
    low, high, events, positives = zip(*blocks, strict=True)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([model] * len(blocks)), pa.array(low, pa.float64()), pa.array(high, pa.float64()),
            pa.array(events, pa.int64()), pa.array(positives, pa.int64()),
        ],
        names=["model_id", "score_from", "score_to", "events", "positives"],
    )


def _pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, pooled = None, []
    for run in model_runs(batches):
        if run["model_id"][0].as_py() != model:
            if pooled:
                yield _table(model, pooled)
            model, pooled = run["model_id"][0].as_py(), []
        pool(_values(run), pooled)
    if pooled:
        yield _table(model, pooled)


def _pool_model(blocks: pa.Table) -> pa.Table:
    pooled: list[Block] = []
    pool(_values(blocks.sort_by("score_from")), pooled)
    return pa.Table.from_batches([_table(blocks["model_id"][0].as_py(), pooled)])


def label_counts(
    events: DataFrame, served: DataFrame, method: str = "arrow", shares: list[Broadcast] | None = None
) -> DataFrame:
    """Events labelled +1 and -1 per model and score, from one scored row per colour."""
    colours = count_colours(events.where(F.col("label").isin(1, -1)), served, "label")
    attached = attach_models(colours, served, keep=("n",), in_place=True)
    return score_counts(drop_unscored(score_attached(attached, served, method, shares)), F.col("n"))


def calibrate_scores(score_counts: DataFrame) -> DataFrame:
    """The blocks of each model, numbered by rising probability.

    ``score_counts`` has rows, positives and negatives per model and score; other labels
    and scores that are not numbers are left out.  The last step pools one model's blocks
    in one task.  Their shares are different fractions of whole numbers that sum to the
    model's rows, so there are far fewer of them than rows.
    """
    fitted = score_counts.where(~F.isnan("score") & (F.col("positives") + F.col("negatives") > 0)).select(
        "model_id", F.col("score").alias("score_from"), F.col("score").alias("score_to"),
        (F.col("positives") + F.col("negatives")).alias("events"), "positives",
    )
    ranges = in_order(fitted, "score_from").mapInArrow(_pool_range, BLOCK_SCHEMA)
    blocks = ranges.groupBy("model_id").applyInArrow(_pool_model, BLOCK_SCHEMA)
    number = F.row_number().over(Window.partitionBy("model_id").orderBy("score_from"))
    versions = score_counts.select("app", "version", "model_id").distinct()
    return blocks.join(versions, "model_id").select(
        "app", "version", "model_id", number.alias("block"), "score_from", "score_to", "events", "positives",
        (F.col("positives") / F.col("events")).alias("probability"),
    )


def with_probability(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Scored rows with the calibrated ``probability`` of a positive label.

    A score between two blocks gets the mean of their probabilities, one beyond the first
    or last block that block's.  Rows without a number as score, and those of a model
    without blocks, get NULL.  A score may differ by rounding from the equal one that the
    blocks were made from, so blocks reach a little into the gaps between them.
    """
    ordered = Window.partitionBy("model_id").orderBy("block")

    def margin(edge: Column, other: Column) -> Column:
        near = ROUNDING * F.greatest(F.lit(1.0), F.abs(edge))
        return F.when(F.abs(edge) < math.inf, F.least(F.abs(edge - other) / 3, near)).otherwise(0.0)

    start, end = F.col("score_from"), F.col("score_to")
    before, after = F.lag("score_to").over(ordered), F.lead("score_from").over(ordered)
    steps = calibration.select(
        F.col("model_id").alias("_model"),
        F.when(F.col("block") > 1, start - margin(start, before)).alias("_from"),
        (end + margin(end, after)).alias("_to"),
        (after - margin(after, end)).alias("_next"),
        F.col("probability").alias("_p"),
        F.lead("probability").over(ordered).alias("_next_p"),
    )
    score = F.col("score")
    in_step = (
        (F.col("model_id") == F.col("_model"))
        & ~F.isnan(score)
        & (F.col("_from").isNull() | (score >= F.col("_from")))
        & (F.col("_next").isNull() | (score < F.col("_next")))
    )
    between = F.col("_next_p").isNotNull() & (score > F.col("_to"))
    probability = F.when(between, (F.col("_p") + F.col("_next_p")) / 2).otherwise(F.col("_p"))
    return join_small(scored, steps, in_step, "left").withColumn("probability", probability).drop(*steps.columns)
