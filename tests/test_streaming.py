"""The serving stream gives the batch result however its input is cut into
files and batches, and across a restart."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelserve.operators.accuracy import RUNNING_COLUMNS
from modelserve.streaming.serving import  ServingStream


def _split_events(spark, data_dir, target, parts=4):
    """Copy the events into ``parts`` files in received_at order."""
    events = spark.read.parquet(f"{data_dir}/pixel_events.parquet")
    ranked = events.withColumn("_q", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    for q in range(1, parts + 1):
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("overwrite").parquet(f"{target}/part-{q}")
    return [f"{target}/part-{q}" for q in range(1, parts + 1)]


def _stage_tables(spark, data_dir, folder, parts):
    """A data folder whose event table is a folder of ``parts`` files."""
    staged = os.path.join(folder, "tables")
    os.makedirs(f"{staged}/pixel_events.parquet")
    for i, src in enumerate(_split_events(spark, data_dir, os.path.join(folder, "split"), parts)):
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), f"{staged}/pixel_events.parquet/part-{i:03d}.parquet")
    for t in ("model_announcements", "model_documents", "accuracy_targets"):
        os.symlink(f"{data_dir}/{t}.parquet", f"{staged}/{t}.parquet")
    return staged


class _FailOnce(ServingStream):
    """Fails inside one batch after its outputs are written and before its
    counters are stored, as a lost driver or executor would."""

    failed = False

    def write(self, df, name, batch_id, fmt="parquet"):
        if name == "state/totals" and batch_id == 1 and not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("failure injected by the test")
        super().write(df, name, batch_id, fmt)


def _wait(condition, query, seconds=90):
    end = time.time() + seconds
    while not condition():
        assert query.exception() is None and time.time() < end
        query.awaitTermination(0.5)


def test_stream_writes_text_with_the_given_codec(spark, tmp_path):
    server = ServingStream(spark, str(tmp_path), lambda: None, compression="gzip")
    server.write(spark.createDataFrame([("a line",)], "value string"), "main-stream", 0, "text")
    names = os.listdir(tmp_path / "main-stream" / "batch_id=0")
    assert [n for n in names if n.startswith("part-") and not n.endswith(".gz")] == []
    assert [r.value for r in server.read_text("main-stream").collect()] == ["a line"]
