"""A small serving set-up on the shared ``events`` table, whose totals were
worked out independently: features and labels are derived from the events,
three models with one kernel each are announced, one of them twice, and a
fourth version that has no file."""

import os

import pytest
from pyspark.sql import functions as F

from modelserve.operators import accuracy, registry, scoring
from modelserve.sources.pmml import load_models
from modelserve.sources.tables import MODEL_ANNOUNCEMENTS, MODEL_DOCUMENTS
from tests import fixtures as fx
from tests.conftest import data_root

APP = "demo"

# (successes, events) per version, and fan-out rows with those of version 4.
EXPECTED = {
    "sf0.001": {1: (631, 928), 2: (585, 692), 3: (401, 445)},
    "sf0.01": {1: (6442, 9297), 2: (5968, 7023), 3: (4212, 4680)},
}
FAN_OUT_SF001 = (21994, 994)


def _events(spark, folder):
    ev = spark.read.parquet(os.path.join(folder, "events.parquet"))
    r = F.least(F.lit(255), F.floor(F.col("value") * 2)).cast("int")
    k = F.get_json_object("props", "$.k").cast("int")
    g = F.expr("div(k * 255, 99)").cast("int")
    staged = ev.select("event_id", F.col("ts").cast("timestamp").alias("ts"), r.alias("r"), k.alias("k"))
    staged = staged.withColumn("g", g)
    label = F.when((F.col("r") > F.col("g")) != (F.col("event_id") % 10 == 0), 1).otherwise(-1)
    return staged.select(
        "event_id", F.lit(APP).alias("app"), F.lit(None).cast("string").alias("device"),
        F.col("ts").alias("occurred_at"), F.col("ts").alias("received_at"),
        "r", "g", F.lit(None).cast("int").alias("b"), label.alias("label"),
    )


def _served(spark):
    docs = spark.createDataFrame(
        [(f"/models/{APP}/svm_1.pmml", fx.MODEL_RBF, fx.ts(1)),
         (f"/models/{APP}/svm_2.pmml", fx.MODEL_LINEAR, fx.ts(1)),
         (f"/models/{APP}/svm_3.pmml", fx.MODEL_POLY, fx.ts(1))],
        MODEL_DOCUMENTS,
    )
    ann = spark.createDataFrame(
        [(fx.ts(day), APP, f"/models/{APP}/svm_{v}.pmml") for day, v in [(3, 1), (10, 2), (17, 3), (20, 1), (28, 4)]],
        MODEL_ANNOUNCEMENTS,
    )
    return scoring.served_versions(registry.active_versions(ann), load_models(docs))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_demo_model_accuracy(spark, sf):
    served = _served(spark)
    attached = scoring.attach_models(_events(spark, os.path.join(data_root(), sf)), served)
    counted = accuracy.counted_rows(scoring.classify(scoring.score_attached(attached, served)))
    got = {r.version: (r.successes, r.events) for r in accuracy.model_accuracy(counted).collect()}
    assert got == EXPECTED[sf]
    if sf == "sf0.01":
        fan = attached.groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("version") == 4).cast("int")).alias("v4")).first()
        assert (fan["n"], fan["v4"]) == FAN_OUT_SF001


def test_demo_latest_version_errors(spark):
    served = _served(spark)
    events = _events(spark, os.path.join(data_root(), "sf0.01"))
    attached = scoring.attach_models(events, served)
    counted = accuracy.counted_rows(scoring.classify(scoring.score_attached(attached, served)))
    running = accuracy.running_accuracy(counted, extra_columns=["app", "version"])
    reg = served.select("app", "version", "model_id", "path", "active_from")
    latest = accuracy.keep_latest_version(running, registry.latest_version_timeline(reg))
    rows = latest.groupBy("version").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.lit(1.0) - F.col("accuracy"), F.struct("received_at", "event_id")).alias("last_error"),
    )
    got = {r.version: (r.n, round(r.last_error, 6)) for r in rows.collect()}
    assert got == {1: (2274, 0.305629), 2: (2343, 0.151088), 3: (3686, 0.100109)}
