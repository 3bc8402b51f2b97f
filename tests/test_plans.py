"""Physical plan checks for the serving pipeline."""

import re

from modelserve.operators import accuracy
from modelserve.plans import jobs
from modelserve.plans.serving import Serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_accuracy_plan(spark, data_dir):
    s = Serving(spark, data_dir)
    plan = _plan(accuracy.model_accuracy(s.counted))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "partial_count" in plan
    # The event scan reads only the columns scoring needs.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "pixel_events" in line]
    assert scan and "device" not in scan[0] and "occurred_at" not in scan[0]
    assert "PushedFilters: [IsNotNull(label)" in scan[0]


def test_running_accuracy_reads_stored_rows(spark, data_dir):
    s = Serving(spark, data_dir)
    plan = _plan(s.running())
    assert "ArrowEvalPython" not in plan
    # The rows are stored in order; only the totals of partitions are shuffled.
    assert "SortMergeJoin" not in plan
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("event_id" not in line for line in shuffles)


def test_only_events_of_the_latest_version_are_scored_for_it(spark, data_dir):
    s = Serving(spark, data_dir)
    latest = jobs.keep_latest_version(spark, data_dir)
    stored = spark.read.parquet(*[f for f in latest.inputFiles() if "/rows/" in f])
    assert stored.count() == latest.count() > 0
    want = accuracy.keep_latest_version(s.running(["app", "version"]), s.timeline).select(*latest.columns)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, want.collect()))


def test_rendering_moves_events_and_never_scored_rows(spark, data_dir, monkeypatch):
    moved = []
    in_ranges = accuracy._in_ranges
    monkeypatch.setattr(accuracy, "_in_ranges", lambda rows, *keys: moved.append(rows.columns) or in_ranges(rows, *keys))
    jobs.render_records(spark, data_dir)
    assert moved == [accuracy.EVENT_COLUMNS]


def test_ranges_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(accuracy, "ROWS_PER_TASK", 10)
    ranged = accuracy._in_ranges(spark.range(1000), "id")
    assert ranged.rdd.getNumPartitions() == 101
    assert [r.id for r in ranged.collect()] == list(range(1000))


def test_best_version_scores_all_events_once_for_its_rankings(spark, data_dir):
    assert _plan(jobs.serve_best_version(spark, data_dir)).count("ArrowEvalPython") == 1


def test_version_agreement_gathers_an_event_before_the_shuffle(spark, data_dir):
    lines = _plan(jobs.version_agreement(spark, data_dir)).splitlines()
    moved = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "event_id" in line]
    assert len(moved) == 1
    assert "partial_collect_set" in lines[moved[0] + 1]


def test_champion_challenger_never_shuffles_events_by_app(spark, data_dir):
    plan = _plan(jobs.champion_challenger(spark, data_dir))
    assert "Exchange hashpartitioning(app" in plan
    assert not re.search(r"Exchange hashpartitioning\(app#\d+, \d+\)", plan)
