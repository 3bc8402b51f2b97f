"""Weekly retraining against plain loops over the weeks."""

import datetime as dt

import numpy as np
import pytest

from modelserve.operators import backtest, training
from modelserve.plans import jobs


def _monday(at):
    return at.date() - dt.timedelta(days=at.weekday())


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_each_week_is_judged_by_a_model_of_the_weeks_before(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{path}/pixel_events.parquet").toPandas()
    fit = events[events.label.isin([1, -1]) & events.g.between(0, 255) & events.r.between(0, 255)].copy()
    fit["week"] = fit.received_at.map(_monday)
    best = jobs.serve_best_version(spark, path).toPandas()
    colours = fit.drop_duplicates(["event_id", "app", "received_at", "label"])
    best = best.merge(colours, on=["event_id", "app", "received_at", "label"])
    found = {(r.app, r.week_start): r for r in jobs.backtest_retraining(spark, path).collect()}
    expected = 0
    for (app, week), own in best.groupby(["app", "week"]):
        train = fit[(fit.app == app) & (fit.week < week)]
        if train.label.nunique() < 2:
            assert (app, week) not in found
            continue
        expected += 1
        r = found[app, week]
        assert (r.train_events, r.events) == (len(train), len(own))
        assert r.served_successes == (own.label == own.prediction).sum()
        score = r.intercept + r.weights[0] * own.g + r.weights[1] * own.r
        assert r.retrained_successes == ((score > 0) == (own.label == 1)).sum()

        def loss(green, red, intercept):
            short = np.maximum(0, 1 - train.label * (intercept + green * train.g + red * train.r))
            return short.mean() + training.PENALTY * 255**2 * (green**2 + red**2)

        columns = [train[c].to_numpy(np.int64) for c in ("g", "r", "label")]
        least = loss(*training.least_hinge_loss(*columns, np.ones(len(train), np.int64)))
        assert loss(*r.weights, r.intercept) <= least + training.GAP + 1e-9
    assert expected == len(found) > 0


def test_later_events_never_change_a_weeks_model(spark):
    """Made-up events of three weeks; the third week's are all mislabelled."""
    monday = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", monday + dt.timedelta(days=d), g, 9, 1 if g > 100 else -1) for d in range(14) for g in range(0, 256, 15)]
    late = [("a", monday + dt.timedelta(days=14), g, 9, -1 if g > 100 else 1) for g in range(256)]
    schema = "app string, received_at timestamp, g int, r int, label int"
    weeks = spark.createDataFrame([("a", dt.date(2024, 1, d)) for d in (1, 8, 15)], "app string, week_start date")
    models = [
        {r.week_start.day: (r.weights, r.intercept, r.events) for r in backtest.weekly_models(events, weeks).collect()}
        for events in (spark.createDataFrame(rows, schema), spark.createDataFrame(rows + late, schema))
    ]
    assert set(models[0]) == {8, 15} and models[0][15][2] == 2 * models[0][8][2] == len(rows)
    for day in (8, 15):
        (w, b, n), (w2, b2, n2) = models[0][day], models[1][day]
        assert n == n2 and np.allclose([*w, b], [*w2, b2])
