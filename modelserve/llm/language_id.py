"""The language of a text, by how well samples of each language can spell it.

A text is cut from left to right into phrases, each the longest string that occurs in a
language's sample (cross-parsing).  The fewer phrases, the closer the language.  A phrase
is a place in the sample, so it costs the logarithm of the sample's length; the language
with the lowest cost for the whole text wins.

A suffix automaton of the sample finds longest matches one character at a time.  Its moves
are a table, with each dead end already replaced by the start of the next phrase, so that
NumPy steps through many texts at once.  Texts are parsed in blocks of ``BLOCK``
characters, which adds at most one phrase a block for every language alike.

Only letters count: they are lower-cased, and whatever stands between them is one space.

Each language learns from at most ``SAMPLE_TEXTS`` different texts, those with the smallest
hashes, and ``SAMPLE_CHARS`` characters of each.  All texts are parsed whole.

Defined cases: a null text and one without letters get the language ``und`` and score 0,
and so does every text when there is nothing to learn from.  Equal costs go to the
language first in alphabetical order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS = 150
SAMPLE_CHARS = 400
BLOCK = 1024
UNKNOWN = "und"
# Texts parsed side by side, in characters.
CHUNK_CHARS = 8_000_000
RESULT = "lang_pred string, score double"


def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


class SuffixAutomaton:
    """All substrings of a sample, as a table of moves.

    A move is twice the offset of the next state's row, plus one if a phrase ended before
    this character.  Symbol 0 is any character that the sample does not hold.
    """

    def __init__(self, sample: np.ndarray, symbols: int) -> None:
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in sample.tolist():
            new = len(following)
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            at, last = last, new
            while at >= 0 and symbol not in following[at]:
                following[at][symbol] = new
                at = link[at]
            if at < 0:
                continue
            target = following[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
                continue
            copy = len(following)
            following.append(dict(following[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            link[target] = link[new] = copy
            while at >= 0 and following[at].get(symbol) == target:
                following[at][symbol] = copy
                at = link[at]
        # A last state without moves follows a character that no phrase holds.
        states = len(following) + 1
        moves = np.zeros((states, symbols), np.int32)
        moves[0] = states - 1
        moves[0, list(following[0])] = list(following[0].values())
        moves[:] = moves[0] * symbols * 2 + 1
        for state, known in enumerate(following):
            moves[state, list(known)] = np.fromiter(known.values(), np.int32, len(known)) * symbols * 2
        self.moves = moves.ravel()
        self.start = (states - 1) * symbols  # from here every character starts a phrase
        self.cost = math.log2(len(sample) + 1)

    def phrases(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each block: ``blocks`` has a row for each place and a column for
        each block, the longest first."""
        ended = np.zeros(len(lengths), np.int32)
        state = np.full(len(lengths), self.start, np.int32)
        active = np.searchsorted(-lengths, -np.arange(len(blocks)), side="left")
        for symbols, n in zip(blocks, active.tolist(), strict=True):
            move = self.moves[state[:n] + symbols[:n]]
            ended[:n] += move & 1
            state[:n] = move >> 1
        return ended


class LanguageModel:
    """The automata of all languages, over one alphabet."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.letters = _letters()
        self.languages = sorted(samples)
        texts = [self.clean("\n".join(samples[name])) for name in self.languages]
        alphabet = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint32)
        self.symbol = np.zeros(sys.maxunicode + 1, np.uint16)
        self.symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        self.automata = [SuffixAutomaton(self.symbol[text], len(alphabet) + 1) for text in texts]

    def clean(self, text: str) -> np.ndarray:
        """The letters of a text in lower case, with one space for all else between them."""
        codes = self.letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        gap = codes == ord(" ")
        return codes[~(gap & np.concatenate([[True], gap[:-1]]))]

    def costs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits to spell each text (row) in each language (column)."""
        own, columns = [], []
        for i, text in enumerate(texts):
            for at in range(0, len(text), BLOCK):
                own.append(i)
                columns.append(text[at : at + BLOCK])
        lengths = np.array([len(c) for c in columns])
        order = np.argsort(-lengths, kind="stable")
        blocks = np.zeros((int(lengths.max()), len(columns)), np.int32)
        for place, column in enumerate(order.tolist()):
            blocks[: lengths[column], place] = self.symbol[columns[column]]
        own = np.array(own)[order]
        return np.column_stack([
            np.bincount(own, a.phrases(blocks, lengths[order]), len(texts)) * a.cost for a in self.automata
        ])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The cheapest language of each text, and its share of the probability that the
        costs give to all languages."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        cleaned = [self.clean(text or "") for text in texts]
        spelled = [i for i, text in enumerate(cleaned) if len(text)]
        if self.automata and spelled:
            bits = self.costs([cleaned[i] for i in spelled])
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            for i, language, score in zip(spelled, best.tolist(), share.tolist(), strict=True):
                names[i], scores[i] = self.languages[language], score
        return names, scores


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``CHUNK_CHARS`` characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


_models: dict[int, LanguageModel] = {}


def _samples(known: DataFrame) -> dict[str, list[str]]:
    """The sample texts of each language: few and short, whatever the size of ``known``."""
    hashed = known.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("text").alias("h"), "text")
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("h"))
    chosen = hashed.select("lang", "h").withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS)
    texts = hashed.join(F.broadcast(chosen.select("lang", "h").distinct()), ["lang", "h"])
    short = texts.groupBy("lang", "h").agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in short.orderBy("lang", "h").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return samples


def identify(docs: DataFrame, may_learn: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the languages of the rows that
    ``may_learn`` selects.  Existing columns of these names are replaced."""
    spark = docs.sparkSession
    samples = spark.sparkContext.broadcast(_samples(docs.where(may_learn).select("lang", "text")))

    def model() -> LanguageModel:
        """The model of this worker process, kept from task to task."""
        key = hash(tuple((name, *texts) for name, texts in sorted(samples.value.items())))
        if key not in _models:
            _models.clear()
            _models[key] = LanguageModel(samples.value)
        return _models[key]

    @F.arrow_udf(RESULT)
    def language(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = model()
        for texts in parts:
            found = [own.predict(some) for some in _chunks(texts.to_pylist())]
            names = [name for names, _ in found for name in names]
            scores = [score for _, scores in found for score in scores]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, language("text").alias("_found")).select(*kept, "_found.*")
