"""Jobs that count events first, so that their tasks stay small."""

from pyspark.sql import functions as F

from modelserve.operators import reports
from modelserve.sources.tables import PIXEL_EVENTS
from tests import fixtures as fx


def _events(spark, colours):
    rows = [(i, "a", None, fx.ts(2), fx.ts(2 + i % 2), r, g, None, 1) for i, (r, g) in enumerate(colours)]
    return spark.createDataFrame(rows, PIXEL_EVENTS)


def test_tasks_of_the_quality_report_grow_with_the_events(spark, monkeypatch):
    monkeypatch.setattr(reports, "EVENTS_PER_TASK", 1)
    events = _events(spark, [(1, 2)] * 99 + [(300, None)])
    report = reports.event_quality_report(events.union(events.limit(1)))
    assert ", 102)" in report._jdf.queryExecution().executedPlan().toString()
    row = report.first()
    assert (row.total_rows, row.distinct_events, row.repeated_rows) == (101, 100, 1)
    assert (row.null_feature_rows, row.out_of_range_rows) == (1, 1)
