"""Thresholds, calibration, change points, best versions and retraining against plain
Python that tries every possibility.  All rows are made up for the tests."""

import datetime as dt
import functools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelserve.operators import calibration, changes, registry, scoring, thresholds, training
from modelserve.plans import jobs
from modelserve.plans.serving import Serving
from modelserve.sources.pmml import load_models
from modelserve.sources.tables import Tables

COUNTED = "app string, version int, model_id string, event_id bigint, received_at timestamp, label int, score double, hit bigint"


def _rows():
    rng = random.Random(3)
    rows = []
    for model in range(6):
        scores = [rng.choice([-2.5, -1.0, 0.0, 0.5, 3.0, rng.gauss(0, 2)]) for _ in range(rng.randint(1, 90))]
        if model == 1:
            scores += [math.nan, math.inf, -math.inf, math.nan]
        if model == 2:
            scores = [math.nan] * 3
        for i, score in enumerate(scores):
            label = rng.choices([1, -1, 0], [2 + model, 5, 1])[0]
            hit = int(label == (1 if score > 0 else -1))
            at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randint(0, 40))
            copies = 40 if i == 5 else 1
            rows += [("a", model, f"a_{model}", i, at, label, score, hit)] * copies
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def counted(spark, rows):
    return spark.createDataFrame(rows, COUNTED).repartition(5)


def _by_model(rows):
    models = defaultdict(list)
    for row in rows:
        models[row[2]].append(row)
    return models


def test_thresholds_equal_trying_every_cut(counted, rows):
    def right(own, t):
        return sum(label == (1 if score > t else -1) for *_, label, score, _ in own)

    found = {r.model_id: r for r in thresholds.tune_thresholds(counted).collect()}
    for model, own in _by_model(rows).items():
        scores = [s for *_, s, _ in own if not math.isnan(s)]
        tries = [*scores, 0.0, min([s for s in scores if s > -math.inf], default=0) - 1]
        r = found.pop(model)
        assert (r.events, r.successes) == (len(own), right(own, 0))
        assert r.best_accuracy == max(right(own, t) for t in tries) / len(own)
        assert right(own, r.threshold) / len(own) == r.best_accuracy
    assert not found


def test_calibration_equals_the_min_max_fit(counted, rows):
    blocks = calibration.calibrate_scores(thresholds.score_counts(counted))
    scored = counted.withColumn("n", F.lit(1))
    found = {
        (r.model_id, r.score): r.probability
        for r in calibration.with_probability(scored, blocks).collect()
        if not math.isnan(r.score)
    }
    for model, own in _by_model(rows).items():
        by_score = defaultdict(list)
        for *_, label, score, _ in own:
            if label in (1, -1) and not math.isnan(score):
                by_score[score].append(label == 1)
        groups = [by_score[s] for s in sorted(by_score)]
        totals = np.cumsum([0] + [len(g) for g in groups])
        wins = np.cumsum([0] + [sum(g) for g in groups])
        for i, score in enumerate(sorted(by_score)):
            fit = max(
                min((wins[b] - wins[a]) / (totals[b] - totals[a]) for b in range(i + 1, len(groups) + 1))
                for a in range(i + 1)
            )
            assert found[model, score] == pytest.approx(fit)
    numbers = [(r.model_id, r.block, r.probability) for r in blocks.orderBy("model_id", "block").collect()]
    for (m, b, p), (m2, b2, p2) in zip(numbers, numbers[1:]):
        assert (m != m2 and b2 == 1) or (b2 == b + 1 and p2 > p)


def test_rounding_of_a_score_keeps_its_probability(counted):
    blocks = calibration.calibrate_scores(thresholds.score_counts(counted)).localCheckpoint()
    for nudge in (1 - 4e-16, 1 + 4e-16):
        nudged = counted.withColumn("same", F.col("score")).withColumn("score", F.col("score") * nudge)
        found, want = (
            sorted(map(str, calibration.with_probability(rows, blocks).select("model_id", score, "probability").collect()))
            for rows, score in ((nudged, F.col("same").alias("score")), (counted, "score"))
        )
        assert found == want


def test_calibration_stores_each_scored_event_once(spark, data_dir):
    blocks = jobs.calibrate_scores(spark, data_dir)
    assert blocks.columns[:4] == ["app", "version", "model_id", "block"]
    folder = blocks.inputFiles()[0].removeprefix("file://").rsplit("/calibration/", 1)[0]
    assert sorted(os.listdir(folder)) == ["calibration", "probabilities"]
    rows = spark.read.parquet(f"{folder}/probabilities")
    assert rows.count() == Serving(spark, data_dir).classified.count()
    fitted = rows.where("label in (1, -1)").groupBy("model_id", "probability").agg(
        F.count("*").alias("events"), F.count_if(F.col("label") == 1).alias("positives")
    )
    assert sorted(map(tuple, fitted.collect())) == sorted(
        map(tuple, blocks.select("model_id", "probability", "events", "positives").collect())
    )


def test_change_points_equal_trying_every_stretch(spark, counted, rows):
    found = {r.model_id: r for r in changes.accuracy_change_points(counted).collect()}
    for model, own in _by_model(rows).items():
        own = sorted(own, key=lambda r: (r[4], r[3]))
        wrong = [1 - r[-1] for r in own]
        n, e = len(own), sum(wrong)
        if not 0 < e < n:
            assert model not in found
            continue
        sums = np.cumsum([0] + [w * n - e for w in wrong])
        best = max(((sums[b] - sums[a]), -a, -b) for a in range(n) for b in range(a + 1, n + 1))
        excess, a, b = best[0] / n, -best[1], -best[2]
        r = found.pop(model)
        assert (r.events, r.errors) == (b - a, sum(wrong[a:b]))
        assert (r.from_event, r.to_event) == (own[a][3], own[b - 1][3])
        assert r.excess == pytest.approx(excess)
        assert r.overall_accuracy == pytest.approx(1 - e / n)
    assert not found


def test_change_points_are_the_same_for_any_partitioning(spark, counted):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for partitions in ("1", "3", "29"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(map(tuple, changes.accuracy_change_points(counted).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def _served_by_record(classified):
    """The expected row of each event row, from classified rows of all versions."""
    records = defaultdict(lambda: [0, 0])
    for r in classified:
        if r.label is not None:
            own = records[r.model_id, r.received_at.date()]
            own[0] += 1
            own[1] += r.label == r.prediction
    events = defaultdict(list)
    for r in classified:
        events[r.event_id, r.app, r.received_at, r.label].append(r)
    expected = Counter()

    @functools.cache
    def record(model_id, today):
        past = [v for (m, day), v in records.items() if m == model_id and day < today]
        n, right = sum(v[0] for v in past), sum(v[1] for v in past)
        return right / n if n else -1.0, n

    for event, own in events.items():
        best = max(own, key=lambda r: (*record(r.model_id, r.received_at.date()), r.version))
        copies = sum(r.version == best.version for r in own)
        expected[(*event, best.version, best.model_id, best.prediction)] = copies
    return expected


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_best_version_serves_each_event_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = _served_by_record(jobs.classify(spark, path).collect())
    assert Counter(map(tuple, jobs.serve_best_version(spark, path).collect())) == expected


def test_hinge_loss_is_within_its_gap_of_the_least():
    rng = np.random.default_rng(4)
    for case in range(4):
        g, r = rng.integers(0, 256, (2, 400))
        label = np.where(g * (1, -1, 0.2, 1)[case] + r + rng.normal(0, (1, 60, 90, 30)[case], 400) > 150, 1, -1)
        label[0], label[1] = 1, -1
        n = rng.integers(1, 50, 400)

        def loss(model):
            short = np.maximum(0, 1 - label * (model[2] + model[0] * g + model[1] * r))
            return (n * short).sum() / n.sum() + training.PENALTY * 255**2 * (model[0] ** 2 + model[1] ** 2)

        found = np.array(training.least_hinge_loss(g, r, label, n))
        least, size = loss(found), np.array([0.05, 0.05, 5.0])
        best = found
        for _ in range(4000):  # a random search may not find a model that is much better
            other = best + rng.normal(0, 1, 3) * size
            if loss(other) < loss(best):
                best = other
            else:
                size = np.maximum(size * 0.998, 1e-7)
        assert least <= loss(best) + training.GAP + 1e-9


def test_retrained_models_load_and_score_as_trained(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    versions = registry.active_versions(t.model_announcements)
    trained = training.retrain_linear_models(t.pixel_events, versions).collect()
    assert trained
    highest = {r.app: r.top for r in versions.groupBy("app").agg(F.max("version").alias("top")).collect()}
    assert all(r.version == highest.get(r.app, 0) + 1 for r in trained)
    models = spark.createDataFrame(trained)
    documents, lines = training.publish(models, str(tmp_path / "published"))
    announced = registry.active_versions(t.model_announcements.select("received_at", "app", "line").union(lines))
    served = scoring.served_versions(announced, load_models(documents)).where("model_status = 'ok'")
    found = {r.model_id: r for r in served.collect()}
    assert len(found) == len(trained)
    for r in trained:
        model = found[f"{r.app}_{r.version}"]
        assert (model.kernel, model.weights, model.intercept) == ("linear", r.weights, r.intercept)


def test_bindings_by_name_give_the_model_accuracy(spark, data_dir):
    audit = jobs.feature_binding_audit(spark, data_dir)
    assert {r.binding for r in audit.select("binding").distinct().collect()} == {"named", "swapped"}
    named = audit.where("binding = 'named'").drop("binding")
    assert sorted(map(tuple, named.collect())) == sorted(map(tuple, jobs.model_accuracy(spark, data_dir).collect()))
    # Any event column may feed a field; a field without a column leaves its model unscored.
    label = jobs.feature_binding_audit(spark, data_dir, {"odd": {"g": "label", "r": "event_id"}})
    assert label.count() > 0
    assert jobs.feature_binding_audit(spark, data_dir, {"none": {}}).count() == 0


def test_jobs_without_rows_give_empty_tables(counted):
    none = counted.limit(0)
    assert thresholds.tune_thresholds(none).count() == 0
    assert changes.accuracy_change_points(none).count() == 0
    assert calibration.calibrate_scores(thresholds.score_counts(none)).count() == 0
