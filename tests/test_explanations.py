"""Explained scores and error ranges against plain Python that tries every possibility."""

from collections import defaultdict
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelserve.operators import explanations, scoring
from modelserve.plans import jobs
from tests import brute_force


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_contributions_are_averages_over_all_orders(spark, request, folder):
    path = request.getfixturevalue(folder)
    events, lines, documents = (
        spark.read.parquet(f"{path}/{name}.parquet").toPandas()
        for name in ("pixel_events", "model_announcements", "model_documents")
    )
    models = {r.path: brute_force.parse_model(r.content) for r in documents.itertuples()}
    scored = brute_force.scored_rows(events, lines, documents)
    expected = defaultdict(list)
    for model_id, own in scored[scored["status"] == "ok"].groupby("model_id"):
        model = models[own["path"].iloc[0]]
        inputs = own[[brute_force.FIELDS[f.upper()] for f in model["fields"]]].to_numpy(float)
        usual = inputs.mean(axis=0)
        for event_id, x in zip(own["event_id"], inputs, strict=True):
            parts, largest = np.zeros(len(x)), 0.0
            orders = list(permutations(range(len(x))))
            for order in orders:
                now = usual.copy()
                before, size = brute_force.score(model, now)
                for i in order:
                    now[i] = x[i]
                    after, size_after = brute_force.score(model, now)
                    parts[i] += (after - before) / len(orders)
                    before, largest = after, max(largest, size, size_after)
            expected[model_id, event_id].append([before, brute_force.score(model, usual)[0], *parts, largest])
    found = defaultdict(list)
    for r in jobs.explain_scores(spark, path).collect():
        found[r.model_id, r.event_id].append([r.score, r.baseline_score, *r.contributions])
    assert found.keys() == expected.keys()
    for key, rows in expected.items():
        own = sorted(found[key])
        assert len(own) == len(rows)
        for got, (*want, largest) in zip(own, sorted(rows), strict=True):
            assert np.abs(np.subtract(got, want)).max() <= 1e-6 * largest
            assert abs(got[1] + sum(got[2:]) - got[0]) <= 1e-6 * largest


def test_scores_beside_an_average_are_remembered_by_colour(spark, monkeypatch):
    made = []
    monkeypatch.setattr(scoring.F, "arrow_udf", lambda kind: lambda fn: made.append(fn) or (lambda *columns: F.lit(0.0)))
    model = {"fields": ["G", "R"], "kernel": "rbf", "gamma": 0.001, "intercept": 0.5, "weights": None,
             "coefficients": np.array([1.0, -2.0]), "vectors": np.array([[10.0, 20.0], [90.0, 5.0]])}
    tables = {}
    share = SimpleNamespace(value=({"a_1": model}, tables))
    scoring.score_column([share], F.lit("a_1"), F.lit(True), {"G": F.lit(1), "R": F.lit(1)})
    green = np.array([3.0, 200.0, 3.0])
    got = made[0](pa.array(["a_1"] * 3), pa.array([True] * 3), pa.array(green), pa.array([12.5] * 3)).to_numpy()
    distance = (green[:, None] - [10, 90]) ** 2 + (12.5 - np.array([20, 5])) ** 2
    assert np.allclose(got, 0.5 + np.exp(-0.001 * distance) @ [1, -2])
    assert [len(table) for table in tables.values()] == [256]


def test_worst_box_equals_trying_every_box():
    rng = np.random.default_rng(2)
    for case in range(20):
        events = rng.integers(0, 5, (6, 7))
        errors = rng.binomial(events, 0.3 if case else 0.01)
        events[0, 0] += 1
        errors[1, 1], events[1, 1] = 1, events[1, 1] + 1
        excess = errors - events * errors.sum() / events.sum()
        most = max(
            excess[a : b + 1, c : d + 1].sum() for a in range(6) for b in range(a, 6) for c in range(7) for d in range(c, 7)
        )
        a, b, c, d = explanations.worst_box(events, errors)
        assert a <= b and c <= d
        assert excess[a : b + 1, c : d + 1].sum() == pytest.approx(most)


def test_hotspots_hold_the_rows_of_their_box(spark):
    """Made-up rows: one model errs in a corner, one never errs, one always."""
    rows = [("a", 1, "a_1", g, r, int(not (g >= 200 and r <= 3))) for g in range(0, 256, 5) for r in range(0, 256, 3)]
    rows += [("a", 1, "a_1", None, 3, 0), ("a", 1, "a_1", 256, 3, 0), ("a", 1, "a_1", 255, 0, 0)]
    rows += [("a", 2, "a_2", 1, 1, 1), ("a", 3, "a_3", 1, 1, 0)]
    counted = spark.createDataFrame(rows, "app string, version int, model_id string, g int, r int, hit long")
    (found,) = explanations.error_hotspots(counted).collect()
    used = pd.DataFrame([r for r in rows[:-2] if r[3] not in (None, 256)], columns=counted.columns)
    errors = int((used.hit == 0).sum())
    assert (found.model_id, found.total_events, found.total_errors) == ("a_1", len(used), errors)
    inside = used[used.g.between(found.g_from, found.g_to) & used.r.between(found.r_from, found.r_to)]
    assert (found.events, found.errors) == (len(inside), errors) and errors == len(inside)
    assert found.excess == pytest.approx(errors - errors * errors / len(used))
    assert explanations.error_hotspots(counted.limit(0)).count() == 0
