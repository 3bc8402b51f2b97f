"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits.  A bit is 1 when it is set in over half of the hashes
of the text's shingles.  Documents are linked when their fingerprints differ in
at most ``radius`` bits, and groups are what links connect.

Equal fingerprints are collapsed first, so exact copies cost one row.  The others
are routed to shards: two fingerprints within the radius agree on at least one of
``radius + 1`` parts of their bits, and on a part of what remains, so they meet in
at least one shard.  In each shard a BK-tree holds the fingerprints, children keyed
by their distance to the parent, and a search follows only the edges that the
radius allows.  A shard passes on a spanning set of links, never all its pairs.

Trees travel with the shuffle and are not broadcast, because all of them together
grow with the corpus.  A shard over ``SHARD_LIMIT`` is divided into parts, and each
pair of parts is searched on its own, so that no task has to hold a large shard.

Defined cases: a text without words has fingerprint zero and is linked like any
other; one with fewer words than a shingle is a single shingle; documents without
an id get a group only through those that have one.  Where one document of each group
is kept, rows count as documents of their own, whether ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.llm.components import smallest_reachable
from modelserve.llm.groups import whole_groups
from modelserve.llm.storage import stored
from modelserve.llm.text import lower_words

BITS = 64
SEED = 42
SHARD_LIMIT = 20_000
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    words = lower_words(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASH_BLOCK):
        octets = hashes[at : at + HASH_BLOCK].astype("<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def _bits(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return bits(text)


class BKTree:
    """A Burkhard-Keller tree; children are keyed by their distance to the parent."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.children: list[dict[int, int]] = []
        self.pivots: list[int] = []
        waiting = [(np.arange(len(prints)), None, 0)]
        while waiting:
            members, parent, distance = waiting.pop()
            node = len(self.pivots)
            self.pivots.append(int(members[0]))
            self.children.append({})
            if parent is not None:
                self.children[parent][distance] = node
            rest = members[1:]
            if len(rest):
                away = np.bitwise_count(prints[rest] ^ prints[members[0]])
                for d in np.unique(away):
                    waiting.append((rest[away == d], node, int(d)))

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the queries within the radius of it, for all queries at once."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asking = waiting.pop()
            away = np.bitwise_count(queries[asking] ^ self.prints[self.pivots[node]]).astype(np.int16)
            yield self.pivots[node], asking[away <= radius]
            for distance, child in self.children[node].items():
                going = asking[np.abs(away - distance) <= radius]
                if len(going):
                    waiting.append((child, going))


def shard_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a shard, the position of its group's first member."""
    parent = np.arange(len(prints))

    def roots(of: np.ndarray) -> np.ndarray:
        found = parent[of]
        while (parent[found] != found).any():
            found = parent[found]
        return found

    for node, linked in BKTree(prints).near(prints, radius):
        if len(linked) > 1:
            old = roots(np.append(linked, node))
            parent[old] = old.min()
            parent[linked] = old.min()
    return roots(parent)


def _routes(bits: Column, radius: int) -> Column:
    """Shard keys; fingerprints within the radius share at least one."""
    keys = []
    for part in np.array_split(np.arange(BITS), radius + 1):
        rest = np.setdiff1d(np.arange(BITS), part)
        for second in np.array_split(rest, radius + 1):
            mask = sum(1 << int(i) for i in (*part, *second))
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.xxhash64(F.lit(len(keys)), bits.bitwiseAND(F.lit(signed).cast("bigint"))))
    return F.array(*keys)


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) between different fingerprints that span every group."""
    routed = prints.select("bits", F.explode(_routes(F.col("bits"), radius)).alias("shard"))
    large = (
        routed.groupBy("shard").count().where(F.col("count") > SHARD_LIMIT)
        .select("shard", F.ceil(F.col("count") / SHARD_LIMIT).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    dealt = (
        routed.join(large, "shard", "left")
        .select("bits", "shard", F.explode(cells).alias("cell"))
        .select("bits", F.xxhash64("shard", "cell.a", "cell.b").alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", "bits")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            prints, shards = table["bits"].to_numpy(), table["shard"].to_numpy()
            starts = [0, *np.flatnonzero(np.diff(shards)) + 1, len(shards)]
            u, v = [], []
            for first, last in zip(starts[:-1], starts[1:], strict=True):
                if last - first > 1:
                    own = prints[first:last]
                    root = shard_roots(own.view(np.uint64), radius)
                    moved = root != np.arange(len(own))
                    u.append(own[moved])
                    v.append(own[root[moved]])
            if u:
                yield pa.record_batch([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    return dealt.mapInArrow(link, "u bigint, v bigint")


def _first_of_groups(marked: DataFrame, radius: int) -> DataFrame:
    """(bits, first): the smallest ``key`` that links lead to, for rows (key, bits)."""
    distinct = stored(marked.groupBy("bits").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(_links(distinct.select("bits"), radius))
    rooted = stored(
        distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
            "bits", "first", F.coalesce("root", "bits").alias("root")
        ),
        "rooted-fingerprints",
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    return rooted.join(groups, "root").select("bits", F.col("smallest").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id): the smallest id that links lead to, itself included."""
    prints = docs.select(F.col("doc_id").alias("key"), _bits(F.col("text"), shingle_words).alias("bits"))
    marked = stored(prints, "fingerprints")
    return marked.join(_first_of_groups(marked, radius), "bits").select(
        F.col("key").alias("doc_id"), "bits", F.col("first").alias("component_id")
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group, with all its columns: one with the smallest id.

    The documents are stored with a number for each row, as ids may repeat or be null.
    """
    prints = docs.select(F.struct("*").alias("document"), _bits(F.col("text"), shingle_words).alias("bits"))
    numbered = stored(prints.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    doc_id = F.col("document.doc_id")
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    marked = numbered.select(key.alias("key"), "bits")
    others = stored(
        marked.join(_first_of_groups(marked, radius), "bits")
        .where(F.col("key.row") != F.col("first.row"))
        .select("key.row"),
        "near-copies",
    )
    return numbered.join(others, "row", "left_anti").select("document.*")
