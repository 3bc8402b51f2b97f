"""Accuracy of each model version: totals, running figures and error.

Counted rows are classified rows with a non-NULL label; repeated event rows
each count.  A hit is a row whose label equals the prediction.

Running accuracy is a cumulative count per model ordered by
``(received_at, event_id)``.  A plain window partitioned by model would send
all of a model's rows - possibly a third of the traffic - to one task.
Instead the events are range-partitioned once in that order, before they are
fanned out to their versions; the rows are counted up inside each partition
and stored; the totals of a model's earlier partitions, a
table with at most one row per model and partition, are added back.  Neither
a burst of traffic nor a block of copies of one event has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelserve.config import run_folder
from modelserve.operators.joins import fits_broadcast, join_small
from modelserve.operators.scoring import (
    EVENT_COLUMNS,
    attach_models,
    classify_score,
    drop_unscored,
    is_hit,
    score_attached,
)

RUNNING_COLUMNS = [
    "model_id", "event_id", "received_at", "label", "prediction",
    "successes", "events", "accuracy",
]

ARRIVAL_ORDER = ("received_at", "event_id")
# Parts into which a block of copies can be split.
SALTS = 4096
# Rows that one task sorts, few enough to stay in memory.
ROWS_PER_TASK = 2_000_000


def counted_rows(classified: DataFrame) -> DataFrame:
    """Classified rows that count toward accuracy, with a 0/1 ``hit``."""
    rows = classified.where(F.col("label").isNotNull())
    return rows.withColumn("hit", is_hit(F.col("label"), F.col("prediction")).cast("long"))


def _counted_up(model_id: Column, hit: Column) -> Column:
    """Each model's ``_events`` and ``_hits`` so far in a partition, whose rows come in order.
    Rows without a hit don't count."""

    @F.arrow_udf("_events long, _hits long")
    def count_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        totals: dict[str, np.ndarray] = {}
        for ids, hits in batches:
            models = ids.dictionary_encode(null_encoding="encode")
            codes, names = models.indices.to_numpy(zero_copy_only=False), models.dictionary.to_pylist()
            by_model = np.argsort(codes, kind="stable")
            sizes = np.bincount(codes, minlength=len(names))
            ends = np.cumsum(sizes)
            carried = np.array([totals.get(name, (0, 0)) for name in names], np.int64).reshape(-1, 2)
            counts = []
            for place, values in enumerate((hits.is_valid(), hits.fill_null(0))):
                total = np.concatenate([[0], np.cumsum(values.to_numpy(zero_copy_only=False)[by_model], dtype=np.int64)])
                offset = carried[:, place] - total[ends - sizes]
                running = np.empty(len(codes), np.int64)
                running[by_model] = total[1:] + np.repeat(offset, sizes)
                carried[:, place] = offset + total[ends]
                counts.append(pa.array(running))
            totals.update(zip(names, carried, strict=True))
            yield pa.StructArray.from_arrays(counts, names=["_events", "_hits"])

    return count_up(model_id, hit)


def _in_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` range-partitioned and sorted by ``keys``, with their partition as ``_part``.

    The salt lets a large block of copies span partitions.  As a small number it adds little
    to the rows that are moved.  The number of partitions grows with the rows, so that
    sorting one does not spill.
    """
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(configured, rows.count() // ROWS_PER_TASK + 1)
    return (
        rows.select("*", F.floor(F.rand(17) * SALTS).cast("short").alias("_salt"))
        .repartitionByRange(partitions, *keys, "_salt")
        .sortWithinPartitions(*keys, "_salt")
        .select(*rows.columns, F.spark_partition_id().alias("_part"))
    )


def _store_counted_up(ranged: DataFrame, folder: str) -> DataFrame:
    """Write rows of :func:`_in_ranges` with the counts of their model in their partition."""
    counts = ranged.withColumn("_counts", _counted_up(F.col("model_id"), F.col("hit")))
    rows = counts.select(*ranged.columns, "_counts._events", "_counts._hits")
    rows.write.mode("overwrite").parquet(folder, compression="zstd")
    return ranged.sparkSession.read.schema(rows.schema).parquet(folder)


def score_in_order(
    events: DataFrame,
    served: DataFrame,
    columns: list[str],
    folder: str,
    method: str = "arrow",
    shares: list[Broadcast] | None = None,
    counted_only: bool = False,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Score the events and count up each model's hits in order of arrival, in one pass.

    The events are put in order before they are fanned out to their versions, so the many
    more scored rows are never moved.  The named ``columns`` of all tagged rows, or of
    counted ones only, are written to ``folder`` for :func:`running_counts`.  ``choose``
    drops tagged rows before they are scored; it must leave the others in place.
    """

    def scored(rows: DataFrame, **how) -> DataFrame:
        attached = attach_models(rows, served, **how)
        return score_attached(choose(attached) if choose else attached, served, method, shares)

    if counted_only:
        events = events.where(F.col("label").isNotNull())
    if method == "arrow" and fits_broadcast(served):
        rows = scored(_in_ranges(events.select(*EVENT_COLUMNS), *ARRIVAL_ORDER), keep=("_part",), in_place=True)
    else:  # joins move the rows, so they are put in order last
        rows = _in_ranges(scored(events), *ARRIVAL_ORDER)
    if counted_only:
        rows = drop_unscored(rows)
    rows = rows.withColumn("prediction", F.when(F.col("status") == "ok", classify_score(F.col("score"))))
    counts = F.col("prediction").isNotNull() & F.col("label").isNotNull()
    hit = F.when(counts, is_hit(F.col("label"), F.col("prediction")).cast("long"))
    return _store_counted_up(rows.select(*columns, "prediction", hit.alias("hit"), "_part"), folder)


def running_accuracy(
    counted: DataFrame,
    offsets: DataFrame | None = None,
    extra_columns: list[str] | None = None,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    folder: str | None = None,
) -> DataFrame:
    """One row per counted row with the model's running successes and events.

    ``order`` names the columns that order a model's rows; rows equal in them
    are copies and may take their counts in either order.  ``offsets`` is that of
    :func:`running_counts`.  The sorted rows are
    written to ``folder``, by default a new one below the checkpoint folder.

    ``counted`` is read twice, first to sample the range bounds, so a caller
    whose rows are costly to compute stores them before.  Events that are yet to be
    scored go through :func:`score_in_order` instead.
    """
    extra = [c for c in (extra_columns or []) if c not in (*RUNNING_COLUMNS, *order)]
    columns = ["model_id", *order, "label", "prediction", "hit", *extra]
    ranged = _in_ranges(counted.select(*columns), "model_id", *order, "label", "prediction")
    rows = _store_counted_up(ranged, folder or f"{run_folder(counted.sparkSession, 'running')}/rows")
    return running_counts(rows, offsets, extra, order)


def running_counts(
    rows: DataFrame,
    offsets: DataFrame | None = None,
    extra_columns: list[str] | None = None,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    folder: str | None = None,
) -> DataFrame:
    """Running accuracy from stored rows that were counted up within their partitions.

    ``offsets`` (model_id, successes, events) optionally gives counts carried in from
    earlier input, as a stream does between batches.  The few totals of models and
    partitions are written to ``folder``, by default a new one below the checkpoint folder.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("hit").isNotNull())
    totals = rows.groupBy("model_id", "_part").agg(F.max("_events").alias("_e"), F.max("_hits").alias("_h"))
    folder = folder or f"{run_folder(spark, 'running')}/totals"
    totals.write.mode("overwrite").parquet(folder)
    totals = spark.read.schema(totals.schema).parquet(folder)
    earlier = Window.partitionBy("model_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "model_id", "_part",
        F.coalesce(F.sum("_e").over(earlier), F.lit(0)).alias("_before_events"),
        F.coalesce(F.sum("_h").over(earlier), F.lit(0)).alias("_before_hits"),
    )
    if offsets is not None:
        carried = offsets.select("model_id", F.col("events").alias("_c_events"), F.col("successes").alias("_c_hits"))
        before = before.join(carried, "model_id", "left").select(
            "model_id", "_part",
            (F.col("_before_events") + F.coalesce("_c_events", F.lit(0))).alias("_before_events"),
            (F.col("_before_hits") + F.coalesce("_c_hits", F.lit(0))).alias("_before_hits"),
        )
    successes = (F.col("_hits") + F.col("_before_hits")).cast("long")
    events = (F.col("_events") + F.col("_before_events")).cast("long")
    return join_small(rows, before, ["model_id", "_part"]).select(
        "model_id", *order, "label", "prediction",
        successes.alias("successes"),
        events.alias("events"),
        (successes / events).alias("accuracy"),
        *[c for c in (extra_columns or []) if c not in (*RUNNING_COLUMNS, *order)],
    )


def model_accuracy(counted: DataFrame) -> DataFrame:
    """Per model version: counted rows, hits and their ratio."""
    totals = counted.groupBy("app", "version", "model_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("hit").alias("successes")
    )
    return totals.select(
        "app", "version", "model_id", "events", "successes",
        (F.col("successes") / F.col("events")).alias("accuracy"),
    )


def error_rate(running: DataFrame) -> DataFrame:
    """Running error, ``1 - accuracy``, per running-accuracy row."""
    return running.select(
        "model_id", "event_id", "received_at", "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error"),
    )


def keep_latest_version(running: DataFrame, timeline: DataFrame) -> DataFrame:
    """Running-accuracy rows of the version that was the app's highest
    announced at the row's arrival time (``running`` must carry app, version).

    A version is the highest from its announcement on until a higher one comes, or never.
    Its kept rows are therefore its first ones, and their counts stay the same if tagged
    rows are chosen by this function before they are counted."""
    intervals = timeline.select(
        F.col("app").alias("_t_app"), "valid_from", "valid_to", "latest_version"
    )
    cond = (
        (F.col("app") == F.col("_t_app"))
        & (F.col("version") == F.col("latest_version"))
        & (F.col("valid_from") <= F.col("received_at"))
        & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    )
    return join_small(running, intervals, cond, "left_semi")


def latest_version_error_report(latest: DataFrame, expected: DataFrame) -> DataFrame:
    """The newest version's running error beside its expected accuracy."""
    exp = expected.select("model_id", "expected_accuracy")
    joined = join_small(latest, exp, "model_id", "left")
    return joined.select(
        "app", "model_id", "version", "event_id", "received_at", "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error"),
        F.coalesce("expected_accuracy", F.lit(0.0)).alias("expected_accuracy"),
    )


def event_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_accuracy(counted: DataFrame) -> DataFrame:
    """Accuracy per model and UTC day of event time."""
    per_day = counted.groupBy("model_id", event_day(F.col("occurred_at")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("hit").alias("successes")
    )
    return per_day.select(
        "model_id", "event_day", "events", "successes",
        (F.col("successes") / F.col("events")).alias("accuracy"),
    )


def confusion_matrix(counted: DataFrame) -> DataFrame:
    """Per model version, predictions split against the true labels."""
    label = F.col("label")
    pos = F.col("prediction") == 1.0

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return counted.groupBy("app", "version", "model_id").agg(
        count_if((label == 1) & pos).alias("true_pos"),
        count_if((label == -1) & pos).alias("false_pos"),
        count_if((label == -1) & ~pos).alias("true_neg"),
        count_if((label == 1) & ~pos).alias("false_neg"),
        count_if(~label.isin(1, -1)).alias("other_label"),
        F.count(F.lit(1)).alias("events"),
    )
