from modelserve.operators import registry, registry_store
from modelserve.sources.tables import MODEL_ANNOUNCEMENTS
from tests import fixtures as fx


def _lines(spark, rows):
    return spark.createDataFrame(rows, MODEL_ANNOUNCEMENTS)


def test_merges_in_batches_first_announcement_wins(spark, tmp_path):
    root = str(tmp_path / "registry")
    first = _lines(spark, [(fx.ts(1), "a", "/m/a/svm_1.pmml"), (fx.ts(2), "a", "/m/a/svm.pmml")])
    second = _lines(spark, [(fx.ts(3), "a", "/m/a/other/svm_1.pmml"), (fx.ts(4), "a", "/m/a/svm_2.pmml"),
                            (fx.ts(5), "a", "/m/a/svm_2.pmml")])
    stored, unversioned = registry_store.merge_announcements(spark, root, first, "b1")
    assert [r.line for r in unversioned.collect()] == ["/m/a/svm.pmml"]
    stored, _ = registry_store.merge_announcements(spark, root, second, "b2")
    again, _ = registry_store.merge_announcements(spark, root, second, "b2")
    rows = {r.version: (r.path, r.active_from.day, r.announcements, r.last_announced_at.day) for r in again.collect()}
    assert rows == {1: ("/m/a/svm_1.pmml", 1, 2, 3), 2: ("/m/a/svm_2.pmml", 4, 2, 5)}
    whole = registry.active_versions(first.unionByName(second))
    assert sorted((r.app, r.version, r.path) for r in whole.collect()) == sorted(
        (r.app, r.version, r.path) for r in again.collect()
    )


def test_merges_are_kept_without_spark_markers(spark, tmp_path, no_markers):
    root = str(tmp_path / "registry")
    for version in (1, 2, 3):
        batch = _lines(spark, [(fx.ts(version), "a", f"/m/a/svm_{version}.pmml")])
        stored, _ = registry_store.merge_announcements(spark, root, batch, f"b{version}")
    assert sorted(r.version for r in stored.collect()) == [1, 2, 3]
