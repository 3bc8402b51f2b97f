"""The stages from raw documents to token files.  Planted documents are made up for the test."""

import pytest

import corpus_pipeline
from modelserve.llm.queries import read_table


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_table(spark, data_dir, "documents")


def _with(spark, docs, **changed):
    """``docs`` and a changed copy of its longest document, and that document."""
    model = docs.orderBy(-docs.n_chars, "doc_id").first().asDict()
    changes = {name: value(model) if callable(value) else value for name, value in changed.items()}
    return docs.unionByName(spark.createDataFrame([model | changes], docs.schema)), model


def test_one_of_two_copies_stays(spark, data_dir, docs):
    planted, model = _with(spark, docs, doc_id=-1)
    kept = corpus_pipeline.near_copies(spark, planted, data_dir)
    assert kept.schema.names == docs.schema.names
    assert kept.where(kept.text == model["text"]).count() == 1


def test_a_document_with_a_benchmark_item_goes(spark, data_dir, docs):
    items = [r["text"] for r in read_table(spark, data_dir, "benchmark").collect() if r["text"]]
    item = max(items, key=lambda text: len(text.split()))
    planted, _ = _with(spark, docs, doc_id=-2, text=lambda d: f"{d['text']} {item} {d['text']}")
    planted = planted.unionByName(_with(spark, docs.limit(1), doc_id=-3, text="made up and clean " * 30)[0].where("doc_id = -3"))
    kept = corpus_pipeline.benchmark_items(spark, planted, data_dir)
    assert kept.schema.names == docs.schema.names
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-3]


def test_the_whole_run_gives_token_files_without_gaps(spark, data_dir, docs):
    found = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    ids = {r.doc_id for r in docs.collect()}
    assert found and {r.doc_id for r in found} <= ids
    at = 0
    for r in found:
        assert r.start == at and r.n_tokens > 0
        at += r.n_tokens
