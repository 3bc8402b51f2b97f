"""Search for benchmark items inside training documents.

An item counts as contained when at least ``threshold`` of its different
five-word shingles occur in the document.  Items are short and documents long,
so the search is by containment, not by similarity of the two sets:

* items are partitioned by size, a power of two of their shingle count;
* the MinHash sketch of an item holds its smallest shingle hashes, one more than
  the item may miss.  A document that contains the item therefore has at least
  one of them, so no match is lost;
* a document's shingle hashes are looked up among all sketches, and every item
  hit is verified by exact containment of its shingles, word by word.

Items are sent to the tasks in blocks of at most ``BLOCK_BYTES`` of text, one
narrow pass over the documents each, so no document is ever shuffled and what is
broadcast stays bounded for any number of items.

Words are runs of letters and digits (and any non-ASCII character), A to Z
lower-cased, so punctuation does not hide a match.

Defined cases: an item under five words has no shingle and matches nothing; a
null text contains nothing; repeated items and documents each report matches.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelserve.llm.text import LOWER_BYTES

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 16 * 1024 * 1024
HITS = "array<struct<item_id: bigint, containment: double>>"

_WORD_BYTES = bytes(
    b if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in LOWER_BYTES
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _shingles(words: list[bytes]) -> set[bytes]:
    return set(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False)))


def _hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each five-word shingle, mixed from the hashes of its words.

    Python's own hash may differ between processes; a sketch is only ever
    compared with documents of the process that made it.
    """
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - SHINGLE_WORDS + 1
    mixed = each[:n].copy()
    for i in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MULTIPLIER + each[i : i + n]
    return mixed * _MULTIPLIER


class _Sketches:
    """The sketches of a block of items, ready for lookup."""

    def __init__(self, items: list[tuple[int | None, str]], threshold: float) -> None:
        self.threshold = threshold
        self.items = []
        hashes, owners = [], []
        for item_id, text in items:
            words = _words(text)
            if len(words) < SHINGLE_WORDS:
                continue
            shingles, own = _shingles(words), np.unique(_hashes(words))
            # All items of a partition use the sketch size of its largest size.
            largest = 2 ** len(shingles).bit_length() - 1
            # A little more, as 15 * (1 - 0.8) is just under 3 in floating point.
            size = int(largest * (1 - threshold) + 1e-9) + 1
            hashes.append(own[:size])
            owners.append(np.full(len(hashes[-1]), len(self.items)))
            self.items.append((item_id, shingles))
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.owners = np.concatenate(owners) if owners else np.empty(0, np.int64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slots(self.hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def contained(self, text: str | None) -> list[dict]:
        words = _words(text)
        hashes = _hashes(words)
        likely = np.unique(hashes[self.filter[self._slots(hashes)]])
        first = np.searchsorted(self.hashes, likely, "left")
        last = np.searchsorted(self.hashes, likely, "right")
        candidates = {
            int(owner)
            for a, b in zip(first[last > first], last[last > first], strict=True)
            for owner in self.owners[a:b]
        }
        if not candidates:
            return []
        found, inside = [], _shingles(words)
        for owner in sorted(candidates):
            item_id, shingles = self.items[owner]
            containment = len(shingles & inside) / len(shingles)
            if containment >= self.threshold:
                found.append({"item_id": item_id, "containment": containment})
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(spark: SparkSession, block: list, threshold: float, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketches = _Sketches(shared.value, threshold)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        for batch in batches:
            yield pa.array([sketches.contained(t.as_py()) for t in batch], kind)

    return hits(text)


def matches(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row (doc_id, item_id, containment) for each item that a document contains."""
    texts = docs.select("doc_id", "text")
    parts = [
        texts.select("doc_id", F.inline(_search(docs.sparkSession, block, threshold, F.col("text"))))
        for block in _blocks(items)
    ]
    if not parts:
        return texts.select("doc_id", F.inline(F.lit(None).cast(HITS)))
    return functools.reduce(DataFrame.union, parts)


def without_matches(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that contain no item."""
    for block in _blocks(items):
        hits = _search(docs.sparkSession, block, threshold, F.col("text"))
        docs = docs.where(F.size(hits) == 0)
    return docs
