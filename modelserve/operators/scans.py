"""Scans over each model's rows in an order, for models of any size.

Rows are range-partitioned once by model and order, so a model with a third of the
traffic spans many tasks.  Each task folds its part of a model into one small row, a
segment; neighbouring segments merge into longer ones.  Only segments, at most one per
model and partition plus one, meet in the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` range-partitioned and sorted by model and ``order``."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(partitions, "model_id", *order).sortWithinPartitions("model_id", *order)


def model_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of sorted rows cut into pieces that belong to one model."""
    for batch in batches:
        if batch.num_rows:
            start = 0
            for end in pc.run_end_encode(batch["model_id"]).run_ends.to_pylist():
                yield batch.slice(start, end - start)
                start = end


def scan_models(
    rows: DataFrame,
    order: list[str],
    summarise: Callable[[pa.RecordBatch], dict],
    merge: Callable[[dict, dict], dict],
    segment: str,
) -> DataFrame:
    """One row per model: its rows, in ``order``, folded into one segment.

    ``summarise`` turns rows of one model into a segment, a dict of the fields that the
    DDL string ``segment`` names; ``merge`` joins a segment and the one after it.
    """
    fields = StructType.fromDDL(segment)
    partial = StructType.fromDDL(f"model_id string, part int, {segment}")
    whole = StructType.fromDDL(f"model_id string, {segment}")

    def row(schema: StructType, keys: dict, found: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([keys | found], schema=to_arrow_schema(schema))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        model, found = None, None
        for run in model_runs(batches):
            name, new = run["model_id"][0].as_py(), summarise(run)
            if found is not None and name == model:
                found = merge(found, new)
            else:
                if found is not None:
                    yield row(partial, {"model_id": model, "part": part}, found)
                model, found = name, new
        if found is not None:
            yield row(partial, {"model_id": model, "part": part}, found)

    def join(segments: pa.Table) -> pa.Table:
        parts = segments.sort_by("part").select(fields.names).to_pylist()
        found = row(whole, {"model_id": segments["model_id"][0].as_py()}, reduce(merge, parts))
        return pa.Table.from_batches([found])

    segments = in_order(rows, *order).mapInArrow(fold, partial)
    return segments.groupBy("model_id").applyInArrow(join, whole)
