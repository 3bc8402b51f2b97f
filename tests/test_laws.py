"""Laws between jobs, checked on the smallest data folder and the dirty copy."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelserve.operators import accuracy
from modelserve.operators.ordering import shuffle_events
from modelserve.plans import jobs
from modelserve.plans.serving import Serving


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_running_accuracy_equals_plain_window(spark, folder):
    s = Serving(spark, folder)
    counted = s.counted
    w = Window.partitionBy("model_id").orderBy("received_at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    plain = counted.select("model_id", "event_id", "received_at",
                           F.sum("hit").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    ranged = accuracy.running_accuracy(counted)
    key = ["model_id", "event_id", "received_at"]
    a = sorted(tuple(r) for r in plain.select(*key, "s", "n").collect())
    b = sorted(tuple(r) for r in ranged.select(*key, F.col("successes"), F.col("events")).collect())
    assert a == b


def test_last_running_row_equals_model_accuracy(spark, folder):
    running = jobs.running_accuracy(spark, folder)
    last = running.groupBy("model_id").agg(F.max("events").alias("events"), F.max_by("successes", "events").alias("successes"))
    totals = jobs.model_accuracy(spark, folder).select("model_id", "events", "successes")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))


def test_confusion_matrix_sums(spark, folder):
    cm = jobs.confusion_matrix_by_version(spark, folder).toPandas()
    assert (cm[["true_pos", "false_pos", "true_neg", "false_neg", "other_label"]].sum(axis=1) == cm["events"]).all()
    acc = jobs.model_accuracy(spark, folder).toPandas().set_index("model_id")
    cm = cm.set_index("model_id")
    assert ((cm["true_pos"] + cm["true_neg"]) == acc.loc[cm.index, "successes"]).all()


def test_daily_sums_equal_totals(spark, folder):
    daily = jobs.daily_accuracy_by_version(spark, folder).groupBy("model_id").agg(
        F.sum("events").alias("e"), F.sum("successes").alias("s"))
    totals = jobs.model_accuracy(spark, folder).select("model_id", "events", "successes")
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, totals.collect()))


def test_status_summary_sums_to_fan_out(spark, folder):
    summary = jobs.scoring_status_summary(spark, folder).groupBy("model_id").agg(F.sum("row_count").alias("n"))
    fan = jobs.fan_out_versions(spark, folder).groupBy("model_id").count()
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, fan.collect()))


def test_shuffle_positions_are_a_stable_permutation(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/pixel_events.parquet")
    a = shuffle_events(events, seed=7, partitions=3)
    b = shuffle_events(events.repartition(5), seed=7, partitions=6)
    n = events.count()
    pos = sorted(r.shuffle_pos for r in a.select("shuffle_pos").collect())
    assert pos == list(range(1, n + 1))
    cols = events.columns
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*cols, "shuffle_pos").collect()))
    c = shuffle_events(events, seed=8, partitions=3)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.select(*cols, "shuffle_pos").collect()))


def test_score_drift_counts_scored_rows(spark, folder):
    drift = jobs.score_drift_by_day(spark, folder).groupBy("model_id").agg(F.sum("n").alias("n"))
    totals = jobs.approx_score_quantiles(spark, folder).select("model_id", "n")
    assert sorted(map(tuple, drift.collect())) == sorted(map(tuple, totals.collect()))
    q = jobs.score_drift_by_day(spark, folder).toPandas()
    assert (q["q01"] <= q["q25"]).all() and (q["q25"] <= q["q50"]).all() and (q["q75"] <= q["q99"]).all()


def test_unannounced_models_complement_announced_ones(spark, folder):
    orphans = {r.path for r in jobs.unannounced_models(spark, folder).collect()}
    named = {r.path for r in jobs.active_versions(spark, folder).collect()}
    docs = {r.path for r in spark.read.parquet(f"{folder}/model_documents.parquet").select("path").collect()}
    assert orphans == docs - named
    assert orphans


@pytest.mark.parametrize("broadcast_rows", [None, 0])
def test_events_scored_in_order_count_like_a_plain_window(spark, odd_dir, tmp_path, broadcast_rows):
    if broadcast_rows is not None:
        spark.conf.set("modelserve.broadcast.maxRows", broadcast_rows)
    try:
        s = Serving(spark, odd_dir)
        rows = accuracy.score_in_order(s.events, s.served, ["event_id", "received_at", "label", "model_id"], str(tmp_path))
        got = accuracy.running_counts(rows).select("model_id", "event_id", "received_at", "successes", "events").collect()
    finally:
        spark.conf.unset("modelserve.broadcast.maxRows")
    w = Window.partitionBy("model_id").orderBy("received_at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    plain = s.counted.select("model_id", "event_id", "received_at", F.sum("hit").over(w), F.count(F.lit(1)).over(w))
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain.collect()))
    assert rows.count() == s.attached.count()
    assert rows.select("_part").distinct().count() > 1
