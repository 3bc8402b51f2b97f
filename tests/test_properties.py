import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelserve.functions.paths import version_from_path
from modelserve.operators import accuracy

folder = st.text(alphabet="abc_.7/", max_size=12)
ext = st.sampled_from(["pmml", "PMML", "xml", "pmml.bak"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(folder, st.integers(0, 2**31 - 1), st.integers(0, 3), st.integers(0, 2), ext),
                min_size=1, max_size=20))
def test_version_comes_from_the_file_name_only(spark, cases):
    rows, want = [], []
    for prefix, version, zeros, underscores, extension in cases:
        name = f"svm_{'0' * zeros}{version}{'_' * underscores}.{extension}"
        rows.append((f"/{prefix}/{name}",))
        want.append(version)
    df = spark.createDataFrame(rows, "path string")
    got = [r.v for r in df.select(version_from_path(F.col("path")).alias("v")).collect()]
    assert got == want


events = st.lists(
    st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 30), st.integers(0, 5), st.integers(0, 1)),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_running_counts_equal_plain_cumulative_counts(spark, rows):
    base = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    data = [(m, eid, base + dt.timedelta(hours=h), 1, 1.0, hit) for m, h, eid, hit in rows]
    df = spark.createDataFrame(
        data, "model_id string, event_id long, received_at timestamp, label int, prediction double, hit long"
    )
    got = accuracy.running_accuracy(df).collect()
    # Plain cumulative counts; exact copies may take their counts in either order.
    by_key = {}
    for m, h, eid, hit in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        by_key.setdefault(m, []).append(((h, eid), hit))
    want = []
    for m, seq in by_key.items():
        hits = n = 0
        for key, hit in seq:
            hits += hit
            n += 1
            want.append((m, key, n))
    naive = base.replace(tzinfo=None)
    got_keys = sorted(
        (r.model_id, (int((r.received_at - naive).total_seconds() // 3600), r.event_id), r.events) for r in got
    )
    assert got_keys == sorted(want)
    finals = {}
    for r in got:
        finals[r.model_id] = max(finals.get(r.model_id, (0, 0)), (r.events, r.successes))
    for m, seq in by_key.items():
        assert finals[m] == (len(seq), sum(hit for _, hit in seq))


def test_hot_block_of_copies_is_counted_in_order(spark):
    base = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    # Made-up rows: one event delivered 3000 times between other events.
    rows = [("m", 1, base, 1, 1.0, 1)]
    rows += [("m", 2, base + dt.timedelta(hours=1), -1, 1.0, 0)] * 3000
    rows += [("m", 3, base + dt.timedelta(hours=2), 1, 1.0, 1)]
    df = spark.createDataFrame(
        rows, "model_id string, event_id long, received_at timestamp, label int, prediction double, hit long"
    ).repartition(4)
    got = sorted((r.event_id, r.events, r.successes) for r in accuracy.running_accuracy(df).collect())
    want = sorted([(1, 1, 1)] + [(2, 1 + i, 1) for i in range(1, 3001)] + [(3, 3002, 2)])
    assert got == want


def test_a_burst_of_one_model_in_one_second_is_split(spark, tmp_path):
    # Made-up rows: all events of one model arrive at the same second.
    second = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("m", i, second, 1, 1.0 if i % 3 else -1.0, int(i % 3 > 0)) for i in range(4000)]
    df = spark.createDataFrame(
        rows, "model_id string, event_id long, received_at timestamp, label int, prediction double, hit long"
    )
    folder = str(tmp_path / "rows")
    got = sorted((r.event_id, r.events, r.successes) for r in accuracy.running_accuracy(df, folder=folder).collect())
    assert got == [(i, i + 1, sum(1 for j in range(i + 1) if j % 3)) for i in range(4000)]
    largest = spark.read.parquet(folder).groupBy("_part").count().agg(F.max("count")).first()[0]
    assert largest < 2000
