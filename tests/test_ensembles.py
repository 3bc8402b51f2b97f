"""Combined versions against plain Python.  Votes and labels are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from modelserve.plans import jobs

VOTES = "app string, day date, label int, votes array<struct<version: int, prediction: double>>, n long"
FIRST = dt.date(2024, 1, 1)


def _votes():
    """Counts of five apps: noisy, never wrong together, always alike, one label, too short."""
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        day = rng.randrange(20)
        truth = rng.choice([1, -1])
        noisy = [(v, float(truth * rng.choice([1] * v + [-1]))) for v in (1, 2, 3, 5) if day > v or v == 1]
        rows.append(("noisy", day, truth, noisy, rng.randint(1, 30)))
        a, b, c = (rng.choice([1.0, -1.0]) for _ in range(3))
        rows.append(("majority", day, 1 if a + b + c > 0 else -1, [(1, a), (2, b), (3, c)], 1))
        rows.append(("alike", day, truth if rng.random() < 0.8 else -truth, [(1, float(truth)), (4, float(truth))], 2))
        rows.append(("one_label", day, -1, [(1, a)], 3))
    rows.append(("short", 3, 1, [(1, 1.0)], 9))
    rows.append(("noisy", 19, 1, [(9, 1.0)], 1))  # a version without training rows
    return [(app, FIRST + dt.timedelta(days=day), label, votes, n) for app, day, label, votes, n in rows]


def _combined(row, votes):
    given = dict(votes)
    return row.intercept + sum(w * given.get(v, 0) for v, w in zip(row.versions, row.weights, strict=True))


def _mean_loss(x, label, n, w):
    return n @ np.logaddexp(0, -label * (x @ w)) / n.sum()


def _least_loss(x, label, n):
    """By gradient steps with momentum, slow but unlike Newton's method."""
    w = ahead = np.zeros(x.shape[1])
    for step in range(20_000):
        doubt = 1 / (1 + np.exp(np.clip(label * (x @ ahead), -500, 500)))
        new = ahead + 4 / x.shape[1] * ((n * label * doubt) @ x) / n.sum()
        w, ahead = new, new + step / (step + 3) * (new - w)
    return _mean_loss(x, label, n, w)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_votes_are_those_of_each_classified_event(spark, request, folder):
    path = request.getfixturevalue(folder)
    events, copies = defaultdict(dict), Counter()
    for r in jobs.classify(spark, path).collect():
        if r.label in (1, -1):
            event = (r.event_id, r.app, r.received_at, r.label)
            events[event][r.version] = r.prediction
            copies[event, r.version] += 1
    expected = defaultdict(Counter)
    for event, votes in events.items():
        _, app, at, label = event
        expected[app][at.date(), label, tuple(sorted(votes.items()))] += copies[event, min(votes)]
    for r in jobs.combine_versions(spark, path).collect():
        own = expected[r.app]
        border = max(day for day, _, _ in own) - dt.timedelta(days=7)
        assert r.train_events == sum(n for (day, _, _), n in own.items() if day <= border)
        later = {key: n for key, n in own.items() if key[0] > border}
        assert r.events == sum(later.values())
        assert r.successes == sum(n for (_, y, votes), n in later.items() if (_combined(r, votes) > 0) == (y == 1))
