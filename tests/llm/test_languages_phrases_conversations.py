"""Language identification, phrases and the conversation tree against plain Python.

All texts and chat turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelserve.llm import conversation_trie, language_id, phrases

UPPER = {c: c + 32 for c in range(65, 91)}


# ------------------------------------------------------------------ languages


def _parse(text, sample):
    """Phrases of a text, each the longest found in the sample."""
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_automaton_cuts_a_text_into_the_longest_phrases():
    rng = random.Random(2)
    sample = "".join(rng.choices("abc", k=200))
    automaton = language_id.SuffixAutomaton(np.array([ord(c) - 96 for c in sample]), 5)
    texts = sorted(("".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(1, 60))) for _ in range(50)), key=len)[::-1]
    blocks = np.zeros((len(texts[0]), len(texts)), np.int32)
    for i, text in enumerate(texts):  # d is in the alphabet but not in the sample
        blocks[: len(text), i] = [ord(c) - 96 for c in text]
    found = automaton.phrases(blocks, np.array(list(map(len, texts))))
    assert found.tolist() == [_parse(text, sample) for text in texts]


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(7)
    parts = {"xa": ["ka", "lo", "mi", "ta"], "xb": ["str", "eng", "und", "ach"], "xc": ["éa", "ou", "ique", "le"]}

    def say(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, say(lang, rng.randint(5, 40)), lang) for i, lang in enumerate(list(parts) * 60)]
    rows += [(900, None, "xa"), (901, "", "xb"), (902, "12 !? 3", "xc"), (903, say("xb", 60_000), None)]
    return spark.createDataFrame(
        [(*row, "clash", 0.5) for row in rows], "doc_id bigint, text string, lang string, lang_pred string, score double"
    ).repartition(3)


def test_held_out_texts_get_their_language(spoken):
    found = {r.doc_id: r for r in language_id.identify(spoken, F.col("doc_id") % 4 != 2).collect()}
    assert len(found) == 184 and spoken.columns == list(found[0].__fields__)[:3] + ["lang_pred", "score"]
    held_out = [r for i, r in found.items() if i % 4 == 2 and i < 900]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.95 * len(held_out)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].lang_pred == "xb" and 0 <= found[903].score <= 1


def test_languages_without_anything_to_learn(spoken):
    found = language_id.identify(spoken, F.lit(False))
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
    assert language_id.identify(spoken.limit(0), F.lit(True)).count() == 0


# -------------------------------------------------------------------- phrases


def _collocations(rows, least, best):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * m >= 50 * a and p in (q[:2], q[1:]) for q, m in found.items()):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def written():
    rng = random.Random(11)
    words = ["Un", "dé", "tri", "ka", "\x08x", " ", "lo", "mi", "A", "b"] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice([None, "en", "fr"]), text + rng.choice(["", " tri ka lo tri ka lo", " New York City"])))
    return rows + [("en", None), ("en", ""), (None, " \t"), ("de", "only here"), ("fr", "long text " * 30_000)]


@pytest.mark.parametrize("held", [phrases.HELD, 40])
def test_phrases_equal_plain_counts(spark, written, held):
    docs = spark.createDataFrame(written, "lang string, text string").withColumn("n", F.lit("clash")).repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, least=5, best=40, held=held).collect()))
    assert found == _collocations(written, 5, 40)


def test_a_trie_keeps_counts_when_tables_burst_and_empty(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 8)
    rng = np.random.default_rng(1)
    trie, total = phrases.PhraseTrie(), Counter()
    expected = Counter()
    for _ in range(30):
        words = rng.integers(0, 6, (3, 40))
        keys = words[0] << 42 | words[1] << 21 | words[2]
        expected.update(keys.tolist())
        trie.add(keys)
        for own, counts in trie.take(len(trie) // 3):
            assert (np.diff(own) > 0).all()
            total.update(dict(zip(own.tolist(), counts.tolist())))
    for own, counts in trie.take(len(trie)):
        total.update(dict(zip(own.tolist(), counts.tolist())))
    assert total == expected and len(trie) == 0 and len(trie.tables) > 5


def test_no_phrases_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# -------------------------------------------------------------- conversations


def tree(conversations):
    """The nodes over {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    result = []

    def visit(node):
        below = [visit(child) for child in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        result.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
        return leaves, saved

    if members:
        visit(())
    return sorted(result, key=repr)


def _talk(copies):
    rng = random.Random(copies)
    said = {}
    for conv_id in rng.sample(range(2000), 150):
        said[conv_id] = [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "", "é" * 3])) for _ in range(rng.randint(1, 6))]
    for conv_id in range(3000, 3000 + copies):
        said[conv_id] = [("user", "same"), ("bot", "answer")]
    said[5000] = [("user", str(i)) for i in range(400)]
    return said


@pytest.mark.parametrize(("partitions", "copies"), [("1", 3), ("8", 200), ("23", 40)])
def test_conversation_tree_equals_plain_nodes(spark, partitions, copies):
    said = _talk(copies)
    rows = [
        (c, None if t == 0 else t, role or None, text or None, "clash")
        for c, turns in said.items() for t, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    silent = {c: [] for c in (-1, 7000)}
    ids = spark.createDataFrame([(c,) for c in [*said, *silent]], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = conversation_trie.shared_beginnings(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == tree(said | silent)


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert conversation_trie.shared_beginnings(none).count() == 0
