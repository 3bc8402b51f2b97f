from pyspark.sql import functions as F

from modelserve.functions.paths import version_from_model_id, version_from_path
from modelserve.operators import accuracy, registry, scoring
from modelserve.sources.pmml import load_models
from modelserve.sources.tables import MODEL_ANNOUNCEMENTS, MODEL_DOCUMENTS, PIXEL_EVENTS
from tests import fixtures as fx

PATH_CASES = [
    ("/models/app/svm_2.pmml", 2),
    ("/m/svm_12.pmml", 12),
    ("/m/svm_12.PMML", 12),
    ("/m/svm_007.pmml", 7),
    ("/m/svm_2_.pmml", 2),
    ("/m/svm_1.5.pmml", 1),
    ("./svm_2.pmml", 2),
    ("/m_7.d/svm_2.pmml", 2),
    ("/m/rel_5.d/svm_3.pmml", 3),
    ("/m/svm.pmml", None),
    ("/m/svm_x.pmml", None),
    ("/m/svm_99999999999.pmml", None),
    ("  /m/svm_4.pmml \r", 4),
    ("/m/7.pmml", 7),
]


def test_version_from_path(spark):
    df = spark.createDataFrame([(p,) for p, _ in PATH_CASES], "line string")
    got = [r.v for r in df.select(version_from_path(F.regexp_replace("line", r"^\s+|\s+$", "")).alias("v")).collect()]
    assert got == [v for _, v in PATH_CASES]


def test_version_from_model_id(spark):
    df = spark.createDataFrame([("a_b_11",), ("app_7",), ("app_x",), ("app",)], "model_id string")
    got = [r.v for r in df.select(version_from_model_id(F.col("model_id")).alias("v")).collect()]
    assert got == [11, 7, None, None]


def _timeline_inputs(spark):
    """Announce version 1 at t=2, version 2 at t=4, version 1 again at t=5 and
    the missing version 4 at t=6; six events at t=1..6."""
    app = "app-a"
    ann = spark.createDataFrame(
        [
            (fx.ts(2), app, f"/m/{app}/svm_1.pmml"),
            (fx.ts(4), app, f"/m/{app}/svm_2.pmml "),
            (fx.ts(5), app, f"/m/{app}/other/svm_1.pmml"),
            (fx.ts(6), app, f"/m/{app}/svm_4.pmml"),
            (fx.ts(3), app, f"/m/{app}/svm.pmml"),
        ],
        MODEL_ANNOUNCEMENTS,
    )
    docs = spark.createDataFrame(
        [(f"/m/{app}/svm_1.pmml", fx.MODEL_RBF, fx.ts(1)), (f"/m/{app}/svm_2.pmml", fx.MODEL_LINEAR, fx.ts(1))],
        MODEL_DOCUMENTS,
    )
    points = [(40, 200, 1), (40, 200, 1), (100, 110, 1), (200, 40, -1), (100, 110, 1), (0, 0, -1)]
    events = spark.createDataFrame(
        [(t + 1, app, None, fx.ts(t + 1), fx.ts(t + 1), r, g, None, label) for t, (g, r, label) in enumerate(points)],
        PIXEL_EVENTS,
    )
    return ann, docs, events


def test_timeline_running_accuracy_and_latest(spark):
    ann, docs, events = _timeline_inputs(spark)
    reg = registry.active_versions(ann)
    assert sorted((r.version, r.active_from.day, r.path) for r in reg.collect()) == [
        (1, 2, "/m/app-a/svm_1.pmml"), (2, 4, "/m/app-a/svm_2.pmml"), (4, 6, "/m/app-a/svm_4.pmml")
    ]
    timeline = registry.latest_version_timeline(reg)
    assert [(r.valid_from.day, r.valid_to.day if r.valid_to else None, r.latest_version)
            for r in timeline.orderBy("valid_from").collect()] == [(2, 4, 1), (4, 6, 2), (6, None, 4)]

    served = scoring.served_versions(reg, load_models(docs))
    attached = scoring.attach_models(events, served)
    fan = sorted((r.event_id, r.version, r.status) for r in attached.collect())
    assert fan == [(2, 1, "ok"), (3, 1, "ok"), (4, 1, "ok"), (4, 2, "ok"), (5, 1, "ok"), (5, 2, "ok"),
                   (6, 1, "ok"), (6, 2, "ok"), (6, 4, "missing")]
    counted = accuracy.counted_rows(scoring.classify(scoring.score_attached(attached, served)))
    running = accuracy.running_accuracy(counted, extra_columns=["app", "version"])
    got = {(r.event_id, r.version): (r.successes, r.events) for r in running.collect()}
    assert got == {
        (2, 1): (1, 1), (3, 1): (1, 2), (4, 1): (2, 3), (5, 1): (2, 4), (6, 1): (3, 5),
        (4, 2): (1, 1), (5, 2): (1, 2), (6, 2): (2, 3),
    }
    latest = accuracy.keep_latest_version(running, timeline)
    errors = {r.event_id: 1 - r.accuracy for r in latest.collect()}
    assert errors == {2: 0.0, 3: 0.5, 4: 0.0, 5: 0.5}


def test_expected_accuracy_lookup(spark):
    reg = spark.createDataFrame(
        [("a", 1, "a_1"), ("a", 2, "a_2"), ("a", 3, "a_3")], "app string, version int, model_id string"
    )
    targets = spark.createDataFrame(
        [("a", 1, 0.5, fx.ts(1), "code"), ("a", 1, 0.7, fx.ts(2), "docs"), ("a", 2, None, fx.ts(3), None),
         ("a", 2, 0.9, fx.ts(1), "code"), ("a", 9, 0.1, fx.ts(1), "code")],
        "app string, version int, expected_accuracy double, stated_at timestamp, source string",
    )
    got = {r.version: r.expected_accuracy for r in registry.attach_expected_accuracy(reg, targets).collect()}
    assert got == {1: 0.7, 2: 0.9, 3: 0.0}
