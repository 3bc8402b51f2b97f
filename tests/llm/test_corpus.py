"""Corpus operators against plain Python versions, on small rows with odd cases.

All texts are made up for the tests.
"""

import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelserve.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    quality_rules,
    queries,
    repeated_passages,
    simhash,
    storage,
    token_records,
    web_archive,
)
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, bits string"


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [
        "\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 9)))
        for _ in range(40)
    ]
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts += [f"{texts[0][:50]} {shared} {texts[i]}" for i in range(5)]
    texts += [texts[3]] * 3 + [texts[4] + " x", None, "", " \n\t", "Same Line\n" * 4, "ab " * 300, "a, #b | c"]
    return texts + [f" same line \nown {i}" for i in range(12)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [
        (i, text, [None, "en", "de"][i % 3], None if i % 7 == 0 else f"s{i % 3}", "clash", "clash")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame):
    return {row[0]: tuple(row)[1:] for row in frame.collect()}


def test_text_counts(docs, texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = _by_id(quality_rules.measured(docs).select("doc_id", *names))
    assert found == {i: plain.text_counts(text) for i, text in enumerate(texts)}


def test_cutoffs_hold_their_risk(spark):
    good, bad = "word other third " + " ".join(f"w{i}" for i in range(60)), "a# " * 10 + " ".join(
        f"v{i}#" for i in range(60)
    )
    rows = [(i, bad if i % 4 == 0 else good, "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    kept = {row.doc_id for row in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(4000) if i % 4}
    # Ten labelled documents prove nothing, so nothing more is rejected.
    few = quality_rules.judge(docs.where("doc_id < 10"), labels)
    assert few.where("kept = base_failed").count() == 0


def test_a_stratum_without_labels_loses_nothing_to_the_learned_rules(spark):
    bad = "a# " * 10 + " ".join(f"v{i}#" for i in range(60))
    good = " ".join(f"w{i}" for i in range(70))
    rows = [(i, bad if i % 4 == 0 else good, "en") for i in range(4000)]
    rows += [(5000 + i, bad, lang) for i, lang in enumerate(["fr", None] * 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.where("doc_id < 4000").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    kept = {row.doc_id for row in quality_rules.judge(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(4000) if i % 4} | set(range(5000, 5020))


def test_a_share_is_judged_by_the_step_it_was_counted_in(spark):
    """0.29 * 200 is just below 58, so a cutoff at step 58 spares it."""
    rows = spark.createDataFrame([("en", False, [0.29, 0.0]), ("en", False, [0.295, 0.0])],
                                 "stratum string, base_failed boolean, shares array<double>")
    cutoffs = spark.createDataFrame([("en", {0: 58})], "grp string, cutoffs map<int,bigint>")
    kept = {row.shares[0]: row.kept for row in quality_rules._judged(rows, cutoffs).collect()}
    assert kept == {0.29: True, 0.295: False}


def test_binomial_tail_is_exact(spark):
    row = spark.range(1).select(quality_rules._log_binomial_tail(F.lit(4), F.lit(300), 0.05)).first()
    exact = sum(math.comb(300, i) * 0.05**i * 0.95 ** (300 - i) for i in range(5))
    assert math.isclose(math.exp(row[0]), exact, rel_tol=1e-9)


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_common_lines(docs, texts, batches):
    found = _by_id(line_dedup.drop_common_lines(docs, min_documents=10, batches=batches))
    assert found == dict(enumerate(plain.without_common_lines(texts, 10)))


def test_near_duplicate_groups(docs, texts):
    prints = {i: plain.fingerprint(text) for i, text in enumerate(texts)}
    groups = plain.groups(prints, 3)
    found = _by_id(simhash.near_duplicates(docs, 3, 3))
    assert {i: (bits % 2**64, group) for i, (bits, group) in found.items()} == {
        i: (prints[i], groups[i]) for i in prints
    }
    assert {row.doc_id for row in simhash.one_of_each(docs).collect()} == set(groups.values())


def test_one_of_each_group_stays_when_ids_repeat_or_are_null(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, a), (1, a), (2, a), (2, c), (None, a), (None, b), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = [tuple(row) for row in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(1, a), (None, b), (2, c)]


@pytest.mark.parametrize("group_limit", [1, 20_000])
def test_repeated_passages(docs, texts, group_limit):
    found = repeated_passages.without_repeated_passages(docs, 100, group_limit)
    expected = dict(enumerate(plain.without_repeats(texts, 100)))
    assert {i: (*row[:3], bytes(row[3])) for i, row in _by_id(found).items()} == expected


def test_benchmark_items(spark, docs, texts):
    inside = " ".join(texts[40].split()[20:50])
    items = [(1, inside.upper().replace("É", "é").replace("SS", "ß")), (2, "one two"), (3, None), (4, "not in any text at all")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.matches(docs, items)
    assert {row.item_id for row in found.collect()} <= {1}
    exact = spark.createDataFrame([(1, inside)], "item_id bigint, text string")
    hit = {row.doc_id for row in decontamination.matches(docs, exact).collect()}
    assert {40, 41, 42, 43, 44} <= hit
    kept = decontamination.without_matches(docs, exact)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(range(len(texts))) - hit


def test_items_at_the_threshold_are_found_whatever_is_missing():
    words = [f"w{i}" for i in range(19)]
    shingles = [" ".join(words[i : i + 5]) for i in range(15)]
    sketches = decontamination._Sketches([(1, " ".join(words))], 0.8)
    for held in itertools.combinations(shingles, 12):
        assert sketches.contained(" between ".join(held)) == [{"item_id": 1, "containment": 0.8}]


def test_mix_keeps_all_documents_and_meets_its_weights(docs, texts):
    rows = mixing.mixed(docs, mixing.Mix(max_repeats=2.0)).select("document.*", "n_tokens", "weight", "epoch").collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert max(row.epoch for row in rows) <= 1
    shares = [(0.7, 1), (0.1, 3)]
    t = mixing.exponent(shares, mixing.Mix(target_entropy=1.9))
    total = sum(n * p**t for p, n in shares)
    assert math.isclose(-sum(n * p**t / total * math.log2(p**t / total) for p, n in shares), 1.9, abs_tol=1e-6)


def test_an_entropy_below_that_of_the_sources_is_met():
    shares = [(0.4, 1), (0.3, 1), (0.2, 1), (0.1, 1)]
    t = mixing.exponent(shares, mixing.Mix(target_entropy=1.0))
    total = sum(p**t for p, _ in shares)
    assert t > 1 and math.isclose(-sum(p**t / total * math.log2(p**t / total) for p, _ in shares), 1.0, abs_tol=1e-6)
    assert mixing.exponent(shares, mixing.Mix(target_entropy=9.0)) < 1e-6


def test_misspelt_notices_keep_the_words_that_name_their_license(spark):
    texts = {
        "Released under the MPL license": [],
        "Lisensed under CC BY-ND 4.0": ["cc-by-nd"],
        "licensed under CC BY 4.0": ["cc-by"],
        "Licenced under the GNU Lesser General Public License": ["lgpl"],
        "it was released under the mit lcense " + "word " * 50_000: ["mit"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = _by_id(license_scan.license_notices(rows))
    assert [[n.label for n in found[i][0].notices] for i in range(len(texts))] == list(texts.values())


def test_paths_are_written_as_arrow_reads_them(spark):
    assert storage.arrow_uri("file:/tmp/a") == "file:///tmp/a"
    assert storage.arrow_uri("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert storage.arrow_uri("hdfs://node:8020/a") == "hdfs://node:8020/a"
    assert storage.arrow_uri("/tmp/a") == "/tmp/a"
    assert storage.new_folder(spark, "x").startswith("file:/")


def test_license_notices(spark):
    rows = [(1, "x Released under the MIT Lisense. y"), (2, "The MIT  license, the mit-license"), (3, None), (4, "mit")]
    found = _by_id(license_scan.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [(n.label, n.first_word, n.last_word, n.errors) for n in found[1][0].notices] == [("mit", 1, 5, 1)]
    assert (found[2][0].n_names, found[2][0].first_word, found[2][0].last_word) == (2, 1, 4)
    assert found[3][0].n_words == 0 and found[4][0].n_names == 0


def test_captures_come_back_from_the_archive(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/é b", long), (1, None, long), (2, "x", None), (5, "http://c", "short"), (6, "http://d", "short")]
    files = web_archive.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    found = {
        int(row.metadata[0].header.split(": ")[1]): row.response for row in web_archive.captures(files).collect()
    }
    assert {i: r.record_type for i, r in found.items()} == {
        1: "response", 2: "response", 3: "revisit", 5: "response", 6: "response"
    }
    assert bytes(found[1].payload).decode() == long and found[3].payload is None
    assert found[3].payload_bytes == len(long.encode())


def test_token_files_round_trip(docs, texts):
    import numpy as np
    from tokenizers import Tokenizer

    path = queries.default_tokenizer()
    index = token_records.write_token_records(docs, path)
    found = _by_id(token_records.read_token_records(index.orderBy(F.desc("offset"))))
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i][:2] == (start, len(ids))
        assert np.frombuffer(found[i][2], "<u4").tolist() == ids
        start += len(ids)


def test_ids_are_those_of_the_tokenizer_with_odd_spaces_and_special_tokens():
    with open(queries.default_tokenizer(), encoding="utf-8") as file:
        encoder = token_records.PieceEncoder(file.read())
    parts = ["a", "The", "word", " ", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "é", "ß", "<|endoftext|>", "\x85", "\u00a0", "\u0120"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + ["long words " * 50_000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids, encoder.dtype).tolist() == expected


def test_token_files_may_keep_the_order_of_a_mix(docs):
    mix = mixing.in_mix_order(mixing.mixed(docs)).coalesce(1).persist()
    index = token_records.write_token_records(mix, queries.default_tokenizer(), by_id=False)
    assert [r.doc_id for r in index.orderBy("shard", "offset").collect()] == [r.doc_id for r in mix.collect()]


def test_damaged_records_are_refused():
    record = bytearray(token_records.framed(b"payload"))
    record[14] ^= 1
    with pytest.raises(ValueError, match="payload"):
        token_records.unframed(bytes(record))


def test_model_beats_word_counts_on_held_out_documents(spark):
    # Words of two made-up languages, so that what came before tells what follows.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices([f"{'ab'[i % 2]}{j}" for j in range(20)], k=60))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id bigint, text string")
    found = language_model.score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).collect()
    held_out = [row for row in found if row.held_out]
    assert {row.doc_id for row in held_out} == {i for i in range(601) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert sum(row.score for row in held_out) > 0.9 * sum(row.base_score for row in held_out)


def test_context_tells_apart_words_of_one_class(spark):
    # Four made-up languages; all words end alike, and most are too rare for a class of their own.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices([f"{'abcd'[i % 4]}{j}zz" for j in range(60)], k=60))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = language_model.score(docs, F.col("doc_id") >= 720).where("held_out").collect()
    assert len(found) == 80
    assert sum(row.score for row in found) > 0.88 * sum(row.base_score for row in found)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for frame in (
        quality_rules.judge(empty, labels),
        line_dedup.drop_common_lines(empty),
        simhash.near_duplicates(empty),
        repeated_passages.without_repeated_passages(empty),
        decontamination.matches(empty, items),
        mixing.mixed(empty),
        license_scan.license_notices(empty),
        web_archive.captures(web_archive.write_archives(pages)),
        token_records.read_token_records(token_records.write_token_records(empty, queries.default_tokenizer())),
        language_model.score(empty, F.lit(False)),
    ):
        assert frame.collect() == []
