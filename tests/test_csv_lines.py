import pytest
from pyspark.sql import functions as F

from modelserve.sources.csv_lines import merge_new_rows, split_fields
from modelserve.sources import csv_lines
from modelserve.sources.tables import EVENT_CSV_LINES

# Uploaded lines made up for the test.
LINES = [
    ("/uploads/a/f1.csv", 1, '﻿"R","G","Y"  '),
    ("/uploads/a/f1.csv", 2, "10,20,1"),
    ("/uploads/a/f1.csv", 3, "3,4,-1,"),
    ("/uploads/a/f1.csv", 4, "1,2"),
    ("/uploads/a/f1.csv", 5, "1,2,1,9"),
    ("/uploads/a/f1.csv", 6, "6,7,"),
    ("/uploads/a/f1.csv", 7, ""),
    ("/uploads/a/f1.csv", 8, "x,2,1"),
    ("/uploads/a/f1.csv", 9, "5,,1"),
    ("/uploads/a/f1.csv", 10, " 7,+1,-1\r"),
    ("/uploads/a/f1.csv", 11, '"12",1,1'),
    ("/uploads/a/f1.csv", 12, "12.5,1,1"),
    ("/uploads/a/f1.csv", 13, "1,1,99999999999"),
    ("/uploads/a/f1.csv", 2, "10,20,1"),
    ("/uploads/b/f2.csv", 1, "G,G,Y"),
    ("/uploads/b/f2.csv", 2, "1,2,1"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, EVENT_CSV_LINES)


def test_scan_and_well_formed(lines):
    scanned = {(r.file_path, r.line_no): r.fields for r in csv_lines.scan_event_csv(lines).collect()}
    assert scanned[("/uploads/a/f1.csv", 3)] == ["3", "4", "-1"]
    assert scanned[("/uploads/a/f1.csv", 6)] == ["6", "7"]
    assert scanned[("/uploads/a/f1.csv", 7)] == []
    assert scanned[("/uploads/a/f1.csv", 9)] == ["5", "", "1"]
    assert scanned[("/uploads/a/f1.csv", 10)] == [" 7", "+1", "-1"]
    kept = csv_lines.keep_well_formed(csv_lines.scan_event_csv(lines))
    assert kept.count() == 10  # f1: line 2 twice, 3 and 8-13; f2: line 2


def test_ingest_binds_by_header_and_quarantines(lines):
    accepted, rejected = csv_lines.ingest_event_csv(lines)
    acc = {r.line_no: (r.app, r.g, r.r, r.label) for r in accepted.where("file_path = '/uploads/a/f1.csv'").collect()}
    assert acc == {2: ("a", 20, 10, 1), 3: ("a", 4, 3, -1), 10: ("a", 1, 7, -1)}
    reasons = {(r.file_path, r.line_no): r.reason for r in rejected.collect()}
    assert reasons[("/uploads/a/f1.csv", 4)] == "field_count"
    assert reasons[("/uploads/a/f1.csv", 7)] == "field_count"
    assert reasons[("/uploads/a/f1.csv", 8)] == "bad_value"
    assert reasons[("/uploads/a/f1.csv", 9)] == "bad_value"
    assert reasons[("/uploads/a/f1.csv", 11)] == "bad_value"
    assert reasons[("/uploads/a/f1.csv", 12)] == "bad_value"
    assert reasons[("/uploads/a/f1.csv", 13)] == "bad_value"
    assert reasons[("/uploads/b/f2.csv", 2)] == "bad_header"
    distinct_body = {(p, n) for p, n, _ in LINES if n > 1}
    assert set(reasons) | {("/uploads/a/f1.csv", n) for n in acc} == distinct_body
    assert not set(reasons) & {("/uploads/a/f1.csv", n) for n in acc}


def test_to_events_modes(lines):
    lenient = csv_lines.to_events(lines, lenient=True)
    assert sorted(r.line_no for r in lenient.collect()) == [2, 2, 3, 10]
    with pytest.raises(Exception):
        csv_lines.to_events(lines).collect()


def test_merge_is_idempotent(spark, lines, tmp_path):
    events_path, quarantine_path = str(tmp_path / "events"), str(tmp_path / "quarantine")
    first, _ = csv_lines.write_ingest(lines, events_path, quarantine_path)
    n = first.count()
    again, rejected = csv_lines.write_ingest(lines, events_path, quarantine_path)
    assert again.count() == n
    assert rejected.count() == rejected.dropDuplicates(["file_path", "line_no"]).count()


def test_read_uploaded_files(spark, tmp_path):
    folder = tmp_path / "uploads" / "app-9"
    folder.mkdir(parents=True)
    # Made-up uploads for the test.
    (folder / "a.csv").write_text('"G","R","Y"\n1,2,1\n3,4,-1,\n')
    (folder / "b.csv").write_text("R,G,Y\r\n5,6,1\r\n\r\n7,8,-1")
    lines = csv_lines.read_uploaded_files(spark, str(tmp_path / "uploads"))
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("a.csv", 1, '"G","R","Y"'), ("a.csv", 2, "1,2,1"), ("a.csv", 3, "3,4,-1,"),
        ("b.csv", 1, "R,G,Y\r"), ("b.csv", 2, "5,6,1\r"), ("b.csv", 3, "\r"), ("b.csv", 4, "7,8,-1"),
    ]
    accepted, rejected = csv_lines.ingest_event_csv(lines)
    assert sorted((r.line_no, r.g, r.r, r.label) for r in accepted.collect()) == [
        (2, 1, 2, 1), (2, 6, 5, 1), (3, 3, 4, -1), (4, 8, 7, -1)
    ]
    assert [r.reason for r in rejected.collect()] == ["field_count"]


def test_stored_rows_survive_a_second_ingest_without_success_markers(spark, tmp_path):
    table = str(tmp_path / "events")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for key in (1, 2, 2):
            merge_new_rows(spark.createDataFrame([(key,)], "k int"), table, ["k"])
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert sorted(row.k for row in spark.read.parquet(table).collect()) == [1, 2]


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("1,2,3\r\r",)], "line string")
    assert lines.select(split_fields(lines.line)).first()[0] == ["1", "2", "3\r"]


def test_commas_before_a_second_carriage_return_stay(spark):
    """Only commas at the very end of a line are dropped."""
    row = spark.createDataFrame([("3,4,,\r\r",)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == ["3", "4", "", "\r"]
