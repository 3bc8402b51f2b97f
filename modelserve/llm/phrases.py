"""Phrases whose words occur together more often than apart.

Each task counts phrases in a HAT-trie: a shallow trie over word numbers whose leaves are
hash tables.  A table that grows too large bursts into two along the next word.  When all
tables together reach a limit, whole subtrees are written out as sorted runs.  The runs of
all tasks are then range-partitioned by phrase, so a partition holds a stretch of prefixes
and a frequent first word spans many, and equal phrases are added up there.

Phrases are counted by length.  A phrase can only be frequent if the phrases one word
shorter inside it are, so these are kept in a bit filter of fixed size, and others are not
counted.  A full filter lets too much through, never too little, so counts stay exact.

Everything is counted per language; documents without one count as ``und``.  A to Z are
lower-cased.  Stops and line ends cut a text into pieces, and no phrase spans two.

Defined cases: a null or empty text has no words.  Repeated rows each count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelserve.llm.storage import stored
from modelserve.llm.text import LOWER_BYTES
from modelserve.operators.joins import join_small

RUN_SCHEMA = "lang string, phrase string, n bigint"
WORD_BITS = 21
WORDS = (1 << WORD_BITS) - 2  # word numbers start at 1
BURST = 1 << 16
# Phrases held by one task before subtrees are written out.
HELD = 2_000_000
FILTER_BITS = 1 << 26
CHUNK_BYTES = 16_000_000
WINDOW_WORDS = 500_000

# What each byte is: part of a word, a space, or the end of a piece.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_NO_WORD = _PIECE_END.copy()
_NO_WORD[[0x20, 0x09]] = True


def word_hashes(words: list[bytes | str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)


def filter_places(lang: np.ndarray | np.uint64, words: list[np.ndarray]) -> np.ndarray:
    """The place of each phrase in the filter, from the hashes of its language and words."""
    total = np.full(len(words[0]), lang, np.uint64)
    for own in words:
        total = (total ^ own) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total % np.uint64(FILTER_BITS)


class PhraseTrie:
    """Counts of phrases given as packed word numbers, the first word in the highest bits."""

    def __init__(self) -> None:
        # Each table covers the keys from its start up to the next start.
        self.starts = [0]
        self.tables: list[Counter] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        cuts = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        for i in reversed(range(len(self.tables))):
            if cuts[i] < cuts[i + 1]:
                self.tables[i].update(keys[cuts[i] : cuts[i + 1]].tolist())
                self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a table that is too large where a word changes, the first word if possible."""
        while len(self.tables[i]) > BURST:
            keys = sorted(self.tables[i])
            middle = keys[len(keys) // 2]
            for level in (2, 1, 0):
                cut = middle >> level * WORD_BITS << level * WORD_BITS
                if cut > keys[0]:
                    break
            upper = Counter({k: n for k, n in self.tables[i].items() if k >= cut})
            self.tables[i] = Counter({k: n for k, n in self.tables[i].items() if k < cut})
            self.starts.insert(i + 1, cut)
            self.tables.insert(i + 1, upper)
            self._burst(i + 1)

    def take(self, at_least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the largest tables, ``at_least`` so many phrases; yields sorted keys and counts."""
        taken = 0
        for i in sorted(range(len(self.tables)), key=lambda i: -len(self.tables[i])):
            if taken >= at_least or not self.tables[i]:
                return
            table, self.tables[i] = self.tables[i], Counter()
            taken += len(table)
            keys = np.fromiter(table.keys(), np.int64, len(table))
            counts = np.fromiter(table.values(), np.int64, len(table))
            order = np.argsort(keys)
            yield keys[order], counts[order]


class PhraseCounter:
    """Counts the phrases of ``length`` words in texts, with a trie for each language.

    ``shorter`` is the filter of phrases one word shorter, as 64-bit words.  Beyond
    ``held`` phrases, subtrees are written out.
    """

    def __init__(self, length: int, shorter: np.ndarray | None, held: int = HELD) -> None:
        self.length = length
        self.shorter = shorter
        self.held = held
        self.tries: dict[str, PhraseTrie] = {}
        self.numbers: dict[bytes, int] = {}
        self.hashes = np.zeros(2 * WORDS, np.uint64)

    def _number(self, words: pa.Array) -> np.ndarray:
        """The number of each word, from 1."""
        coded = words.dictionary_encode()
        known, distinct = self.numbers, coded.dictionary.to_pylist()
        own = np.array([known.setdefault(word, len(known) + 1) for word in distinct], np.int64)
        if self.shorter is not None:
            self.hashes[own] = word_hashes(distinct)
        return own[coded.indices.to_numpy()]

    def _may_be_frequent(self, lang: str, numbers: np.ndarray) -> np.ndarray:
        """Whether the filter holds both shorter phrases inside the phrase at each place."""
        hashes, parts = self.hashes[numbers], self.length - 1
        own = [hashes[i : len(hashes) - parts + 1 + i] for i in range(parts)]
        at = filter_places(word_hashes([lang])[0], own)
        held = self.shorter[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1
        return held[:-1] & held[1:]

    def count(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of ``texts``; yields runs when the tries are full."""
        data = np.frombuffer(b"\n".join(texts).translate(LOWER_BYTES), np.uint8)
        in_word = ~_NO_WORD[data]
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        pieces = np.searchsorted(np.flatnonzero(_PIECE_END[data]), starts)
        letters = data[in_word]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        # Windows overlap so that each phrase lies whole in exactly one.
        for first in range(0, len(starts) - self.length + 1, WINDOW_WORDS):
            last = min(first + WINDOW_WORDS + self.length - 1, len(starts))
            own = offsets[first : last + 1]
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), last - first,
                [None, pa.py_buffer(own - own[0]), pa.py_buffer(letters[own[0] : own[-1]])],
            )
            self._add(lang, self._number(words), pieces[first:last])
            if len(self.numbers) > WORDS // 2:
                yield from self.runs(everything=True)
            elif sum(map(len, self.tries.values())) > self.held:
                yield from self.runs(everything=False)

    def _add(self, lang: str, numbers: np.ndarray, pieces: np.ndarray) -> None:
        whole = pieces[: len(pieces) - self.length + 1] == pieces[self.length - 1 :]
        if self.shorter is not None:
            whole &= self._may_be_frequent(lang, numbers)
        places = np.flatnonzero(whole)
        keys = np.zeros(len(places), np.int64)
        for i in range(3):
            keys <<= WORD_BITS
            if i < self.length:
                keys |= numbers[places + i]
        self.tries.setdefault(lang, PhraseTrie()).add(keys)

    def runs(self, everything: bool) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees, half of all phrases or everything."""
        words = pa.array([b"", *self.numbers], pa.binary()).cast(pa.string())
        for lang, trie in self.tries.items():
            for keys, counts in trie.take(len(trie) if everything else len(trie) // 2):
                parts = [
                    words.take(pa.array(keys >> level * WORD_BITS & (1 << WORD_BITS) - 1))
                    for level in (2, 1, 0)[: self.length]
                ]
                phrases = pc.binary_join_element_wise(*parts, " ")
                langs = pa.array([lang] * len(keys), pa.string())
                yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], ["lang", "phrase", "n"])
        if everything:
            self.tries.clear()
            self.numbers.clear()


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, in lists of about ``CHUNK_BYTES``."""
    waiting: dict[str, list[bytes]] = {}
    size: Counter = Counter()
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
        waiting.setdefault(lang, []).append(text)
        size[lang] += len(text)
        if size[lang] > CHUNK_BYTES:
            yield lang, waiting.pop(lang)
            size[lang] = 0
    yield from waiting.items()


def phrase_filter(frequent: DataFrame, length: int) -> np.ndarray:
    """The filter of the phrases in ``frequent``, all of ``length`` words.  Spark puts it
    together; the driver gets at most ``FILTER_BITS`` / 64 numbers."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [phrase.split(" ") for phrase in batch["phrase"].to_pylist()]
            langs = word_hashes(batch["lang"].to_pylist())
            at = filter_places(langs, [word_hashes([own[i] for own in words]) for i in range(length)])
            bits = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits)], ["place", "bits"]
            )

    bits = frequent.select("lang", "phrase").mapInArrow(places, "place bigint, bits bigint")
    filled = bits.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int, least: int, held: int = HELD) -> tuple[list[DataFrame], DataFrame]:
    """Tables of (lang, phrase, n) for phrases of 1, 2, ... words found at least ``least``
    times, and the number of all words per language."""
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    tables: list[DataFrame] = []
    for length in range(1, longest + 1):
        shorter = spark.sparkContext.broadcast(phrase_filter(tables[-1], length - 1) if tables else None)

        def count(batches: Iterator[pa.RecordBatch], length=length, shorter=shorter) -> Iterator[pa.RecordBatch]:
            counter = PhraseCounter(length, shorter.value, held)
            for batch in batches:
                for lang, own in _chunks(batch):
                    yield from counter.count(lang, own)
            yield from counter.runs(everything=True)

        runs = stored(texts.mapInArrow(count, RUN_SCHEMA), "phrase-runs")
        if length == 1:
            totals = runs.groupBy("lang").agg(F.sum("n").alias("n"))
        merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        tables.append(stored(merged.where(F.col("n") >= least), "phrases"))
    return tables, totals


def collocations(
    docs: DataFrame, least: int = 10, best: int = 2000, absorbed_percent: int = 50, held: int = HELD
) -> DataFrame:
    """Each language's ``best`` phrases of two or three words, by how much more often the
    words come together than apart.

    A phrase found ``a`` times is cut in two where that makes its score lowest:
    1,000,000 * a * a / (l * r), rounded down, with ``l`` and ``r`` the counts of the first
    part and the rest.  A phrase is left out if a longer one found ``least`` times holds it
    and makes up ``absorbed_percent`` of its occurrences.  ``held`` bounds the phrases that
    one task keeps in memory.
    """
    (words, pairs, triples), totals = frequent_phrases(docs, 3, least, held)
    candidates = pairs.union(triples).withColumnRenamed("n", "a")
    word = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(word) - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(word, 1, k), " ").alias("first"),
            F.array_join(F.slice(word, k + 1, F.size(word)), " ").alias("rest"),
        ),
    )
    parts = words.union(pairs)
    cut = candidates.select("lang", "phrase", "a", F.inline(cuts))
    cut = join_small(cut, parts.toDF("lang", "first", "l"), ["lang", "first"])
    cut = join_small(cut, parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    scored = cut.select(
        "lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000)).alias("_together"), (left * right).alias("_apart")
    ).withColumn("score", F.expr("_together div _apart"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    triple_word = F.split("phrase", " ")
    inside = triples.select(
        "lang", "n",
        F.explode(F.array(*[F.array_join(F.slice(triple_word, i, 2), " ") for i in (1, 2)])).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
